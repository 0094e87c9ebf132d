"""Token ids of documents in compressed files from which single documents can be read.

One file is a standard Zstandard stream:

* one frame for each document, holding its ids as little-endian unsigned 32-bit integers;
* a skippable frame with the documents' keys, as an Arrow stream;
* a skippable frame with the seek table of the public "seekable format": for each frame its
  compressed size, its size and the low 32 bits of the XXH64 of its content.

Any Zstandard program decompresses the whole stream; :func:`read_documents` reads the seek
table and then only the frames it is asked for, and checks each one.

A corpus is a folder of such files and a table that lists them in order.  Every attempt of a
task writes a file of its own name and reports it, so an attempt that was lost leaves a file
that the table doesn't list.
"""

from __future__ import annotations

import io
import struct
import sys
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import stage
from ledgerlake.llm.tokens import encode_texts
from ledgerlake.session import new_run_dir

KEYS_MAGIC, TABLE_MAGIC, END_MAGIC, CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY, _FOOTER = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")]), struct.Struct("<IBI")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it, on any storage that Arrow knows."""
    return fs.FileSystem.from_uri(path)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents' ids one after the other to ``out``; :meth:`finish` adds keys and seek table."""

    def __init__(self, out, level: int = 3):
        self._out, self._packer, self._entries = out, zstandard.ZstdCompressor(level=level), []

    def add(self, ids: bytes) -> None:
        packed = self._packer.compress(ids)
        self._out.write(packed)
        self._entries.append((len(packed), len(ids), _checksum(ids)))

    def finish(self, keys: pa.Array) -> None:
        sink = io.BytesIO()
        batch = pa.record_batch([keys], ["key"])
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        packed = sink.getvalue()
        self._out.write(struct.pack("<II", KEYS_MAGIC, len(packed)) + packed)
        table = np.array([*self._entries, (len(packed) + 8, 0, _checksum(b""))], _ENTRY).tobytes()
        self._out.write(struct.pack("<II", TABLE_MAGIC, len(table) + _FOOTER.size) + table
                        + _FOOTER.pack(len(self._entries) + 1, CHECKSUMS, END_MAGIC))


class TokenFileReader:
    """Keys and, on demand, the ids of single documents of a token file that can be read at any place."""

    def __init__(self, source):
        self._source = source
        end = source.seek(0, 2)
        frames, _, magic = _FOOTER.unpack(self._at(end - _FOOTER.size, _FOOTER.size))
        if magic != END_MAGIC:
            raise ValueError("not a token file: it has no seek table at its end")
        start = end - _FOOTER.size - frames * _ENTRY.itemsize
        table = np.frombuffer(self._at(start, frames * _ENTRY.itemsize), _ENTRY)
        self.entries, self.starts = table[:-1], np.r_[0, np.cumsum(table["packed"], dtype=np.int64)]
        keys = self._at(int(self.starts[-2]) + 8, int(table["packed"][-1]) - 8)
        self.keys = pa.ipc.open_stream(keys).read_all()["key"]
        self._unpacker = zstandard.ZstdDecompressor()

    def _at(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return self._source.read(size)

    def ids(self, position: int) -> np.ndarray:
        packed, size, check = self.entries[position].tolist()
        content = self._unpacker.decompress(self._at(int(self.starts[position]), packed), max_output_size=size)
        if len(content) != size or _checksum(content) != check:
            raise ValueError(f"frame {position} is damaged")
        return np.frombuffer(content, "<u4")


def _id_bytes(encoding) -> bytes:
    ids = array("I", getattr(encoding, "ids", encoding))
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


def _write_part(folder: str, definition: str | bytes, end_id: int, key_type: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.zst"
        store, name = _open(path)
        keys, tokens, end = [], 0, struct.pack("<I", end_id)
        with store.open_output_stream(name, compression=None) as out:
            writer = TokenFileWriter(out)
            for batch in batches:
                keys.append(batch["key"])
                for pieces in encode_texts(definition, _id_bytes, (t.as_py() for t in batch["text"])):
                    ids = b"".join(pieces) + end
                    writer.add(ids)
                    tokens += len(ids) // 4
            writer.finish(pa.concat_arrays(keys) if keys else pa.array([], key_type))
        n = sum(map(len, keys))
        if n:
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n], "n_tokens": [tokens]})

    return run


def write_corpus(docs: DataFrame, definition: str | bytes, end_id: int, key: str = "doc_id", text: str = "text",
                 folder: str | None = None) -> DataFrame:
    """Write every text's ids, each followed by ``end_id``, in ascending order of ``key``.

    Returns the table of files: part (their order), path, n_docs, n_tokens and start (the ids in
    the files before).  ``folder`` has to be reachable by all executors; by default it is a new one
    in the shared checkpoint folder.  A NULL text counts as empty; rows with a NULL key come first;
    rows with equal keys all stay, in any order.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "tokens")
    store, name = _open(folder)
    store.create_dir(name, recursive=True)
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = pa.int64() if chosen.schema["key"].dataType.typeName() == "long" else pa.string()
    ordered = chosen.repartitionByRange("key").sortWithinPartitions("key")
    files = stage(ordered.mapInArrow(_write_part(folder, definition, end_id, key_type),
                                     "part long, path string, n_docs long, n_tokens long"), "token-files")
    # One row for each file.
    return files.withColumn("start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens"))


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            store, name = _open(path)
            with store.open_input_file(name) as source:
                reader = TokenFileReader(source)
                sizes = reader.entries["size"].astype(np.int64) // 4
                checks = [zlib.crc32(reader.ids(i)) for i in range(len(sizes))]
            yield from pa.table({"key": reader.keys, "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                                 "ids_crc32": pa.array(checks, pa.int64())}).to_batches(10_000)


def read_summary(files: DataFrame, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """Read all files back: per document its key, start, n_tokens and the crc32 of its ids."""
    # A number of partitions that is asked for stays, however small the table of files is.
    parts = files.select("path", "start").repartition(max(1, files.count()))
    return parts.mapInArrow(_read_parts, "key " + key_type + ", start long, n_tokens long, ids_crc32 long"
                            ).withColumnRenamed("key", key)


def read_documents(path: str, keys: list) -> dict:
    """The ids of the documents with the given keys from one file, decompressing only their frames."""
    store, name = _open(path)
    wanted = set(keys)
    with store.open_input_file(name) as source:
        reader = TokenFileReader(source)
        return {k: reader.ids(i) for i, k in enumerate(reader.keys.to_pylist()) if k in wanted}

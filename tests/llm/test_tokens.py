"""Token counts and files against the tokenizer library applied to whole texts."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import token_files, tokens
from ledgerlake.llm.queries import tokenizer

ODD = [None, "", " ", "Hello, World!", "don't STOP", "a<|endoftext|>B <|ENDOFTEXT|>", "ÀÉ x y é ́",
       "ΑΣ Σ", "x" * 5000, "word " * 5000, "1234 5,6\x1c7\x85 8", "İstanbul ǅ ﬁ"]


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer()


def whole(definition, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_give_the_ids_of_whole_texts(definition):
    got = [np.frombuffer(b"".join(p), "<u4").tolist() for p in tokens.encode_texts(definition, token_files._id_bytes, ODD)]
    assert got == whole(definition, ODD)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aBÉé́Σς'st.,<|> \t\n\x0b\x1c\x85  123İK")))
def test_any_text_has_the_tokens_of_the_library(text):
    if "TOKENIZER_DIR" in os.environ:
        assert sum(next(tokens.encode_texts(tokenizer(), len, [text]))) == len(whole(tokenizer(), [text])[0])


def test_other_tokenizer_files_encode_whole_texts():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    texts = [t for t in ODD if t and "<|" not in t]
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        definition = tokens.load_definition(os.path.join(folder, name))
        expected = [len(e) for e in tokens.encoder(definition)(texts)]
        assert [sum(n) for n in tokens.encode_texts(definition, len, texts)] == expected


def test_counts_replace_columns_of_the_same_name(spark, definition):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id int, text string, N_Tokens string")
    out = tokens.token_counts(rows, definition, 2048).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in out] == [len(i) for i in whole(definition, ODD)]
    assert [r["over_limit"] for r in out] == [len(i) > 2048 for i in whole(definition, ODD)]
    assert [r["n_bytes"] for r in out] == [len((t or "").encode()) for t in ODD]


def test_files_hold_all_ids_in_key_order(spark, definition):
    rows = [(i * 7 % 13, t) for i, t in enumerate(ODD)] + [(3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    files = token_files.write_corpus(docs, definition, 1)
    out = token_files.read_summary(files).orderBy("start").collect()
    assert [r["doc_id"] for r in out] == sorted(k for k, _ in rows)
    start = 0
    by_key = {k: ids + [1] for (k, _), ids in zip(rows, whole(definition, [t for _, t in rows])) if k != 3}
    for r in out:
        assert r["start"] == start
        start += r["n_tokens"]
        if r["doc_id"] != 3:
            ids = by_key[r["doc_id"]]
            assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    found = {}
    for f in files.collect():
        found |= {k: v.tolist() for k, v in token_files.read_documents(f["path"], [0, 7]).items()}
    assert found == {k: by_key[k] for k in (0, 7)}


def test_damaged_frames_are_found_and_standard_readers_work(tmp_path):
    import io

    import pyarrow as pa
    import zstandard

    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    parts = [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 500)]
    for p in parts:
        writer.add(p)
    writer.finish(pa.array(["a", None, "c"]))
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read() == b"".join(parts)
    damaged = bytearray(out.getvalue())
    damaged[8] ^= 255
    reader = token_files.TokenFileReader(io.BytesIO(bytes(damaged)))
    assert reader.ids(2).tolist() == list(range(500)) and reader.keys.to_pylist() == ["a", None, "c"]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader.ids(0)


def test_empty_table_has_no_files(spark, definition):
    files = token_files.write_corpus(spark.createDataFrame([], "doc_id long, text string"), definition, 1)
    assert files.count() == 0 and token_files.read_summary(files).count() == 0

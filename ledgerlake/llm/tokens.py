"""Token ids and token counts of whole texts with a public tokenizer file.

Tokenizers that drop white space never join characters across it, so a text can be
split there and each piece encoded alone with the same result.  That bounds the size
of what the tokenizer library gets at once, however long a text is, and lets a task
encode each distinct piece once.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 1 << 20
#: Distinct pieces that a Python worker remembers before it starts anew.
REMEMBERED = 1_500_000


def load_definition(path: str) -> str | bytes:
    """The content of a tokenizer file: ``.json`` of the tokenizers library or ``.model`` of sentencepiece."""
    with open(path, "rb") as f:
        content = f.read()
    return content if path.endswith(".model") else content.decode()


def _splits_at_space(definition: str) -> bool:
    """Whether the tokenizer looks for its tokens between white space only and drops the rest."""
    steps = json.loads(definition).get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True


def _leaves_plain_text(definition: str) -> bool:
    """Whether normalising changes nothing in lower-case ASCII words, and case makes no difference otherwise."""
    parsed = json.loads(definition)
    normalizer = parsed.get("normalizer") or {}
    steps = [(s["type"], s.get("pattern")) for s in normalizer.get("normalizers", [normalizer]) if s]
    return ("Lowercase", None) in steps and all(
        kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase") or (kind, pattern) == ("Replace", {"Regex": r"\s+"})
        for kind, pattern in steps) and all("<" in t["content"] for t in parsed.get("added_tokens", []))


@functools.cache
def encoder(definition: str | bytes, normalize: bool = True) -> Callable[[list[str]], Iterable]:
    """A function from texts to their encodings (of which ``len`` is the number of tokens)."""
    if isinstance(definition, bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda texts: model.encode(texts, num_threads=1)
    # Spark already runs one task for each core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, normalizers

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not normalize:
        tokenizer.normalizer = normalizers.Sequence([])
    return lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def by_bytes(pieces: Iterable[bytes], limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """Lists of pieces with about ``limit`` bytes each."""
    batch, size = [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


@functools.cache
def _known(definition: str | bytes, keep: Callable) -> dict[bytes, object]:
    """What ``keep`` gave for the pieces so far; it outlives a task, as Spark's Python workers do."""
    return {}


def encode_texts(definition: str | bytes, keep: Callable, texts: Iterable[str | None]) -> Iterator[list]:
    """For each text, ``keep(encoding)`` of its pieces in order; a NULL text has none."""
    split = isinstance(definition, str) and _splits_at_space(definition)
    quick = split and _leaves_plain_text(definition)
    known = _known(definition, keep)

    def pieces_of(content: bytes) -> list[bytes]:
        if not split:
            return [content] if content else []
        # bytes.split() knows ASCII white space only, which every such tokenizer drops.  Texts that may
        # hold special tokens keep their case.
        return (content.lower() if quick and b"<" not in content else content).split()

    def learn(pieces: list[bytes], normalize: bool) -> None:
        encode = encoder(definition, normalize)
        for batch in by_bytes(pieces):
            known.update(zip(batch, map(keep, encode([p.decode() for p in batch]))))

    for contents in by_bytes((text or "").encode() for text in texts):
        pieces = [pieces_of(c) for c in contents]
        new = [p for p in set().union(*pieces) if p not in known]
        plain = {p for p in new if quick and p.isascii() and b"<" not in p and p == p.lower()}
        learn(list(plain), False)
        learn([p for p in new if p not in plain], True)
        for own in pieces:
            yield [known[p] for p in own]
        if len(known) > REMEMBERED or not split:
            known.clear()


def token_count(text: Column, definition: str | bytes) -> Column:
    """The number of tokens of a text column, without added tokens; 0 for NULL."""

    @arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([sum(n) for n in encode_texts(definition, len, (t.as_py() for t in texts))], pa.int64())

    return run(text)


def token_counts(docs, definition: str | bytes, limit: int, text: str = "text"):
    """``docs`` with the columns n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    Columns of these names are replaced.  A NULL or empty text has 0 bytes and 0 tokens.
    """
    counted = docs.withColumn("n_tokens", token_count(F.col(text), definition)) if text != "n_tokens" else docs
    return counted.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                                "over_limit": F.col("n_tokens") > limit})

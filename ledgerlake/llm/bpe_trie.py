"""Token ids of texts by byte-pair merges, working out common beginnings of words once.

Tokens are what the merges give exactly if each two neighbours among them would stay apart if they
stood alone.  So the last token of a beginning of a word follows from the last tokens of its shorter
beginnings.  The distinct words of a batch form a trie; a depth-first walk gives each node its last
token, however many words pass through it, and reads each word's tokens off the way to its node.
Sorted words are in the order of that walk, so only the way to the present node is kept.

Nothing is shuffled: every task encodes the texts it reads and remembers the pieces it has met, up to
a fixed number.  Texts are cut into pieces at white space and, if the tokenizer keeps letters and
punctuation apart, between these too.
"""

from __future__ import annotations

import functools
import json
import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.tokens import _leaves_plain_text, _splits_at_space, by_bytes

#: Pieces of text, and pairs of tokens, that a Python worker remembers.
REMEMBERED = 150_000
#: So many characters of a word's beginning are compared with those of the word before it.
SHARED_CHARS = 32
ROWS_AT_ONCE, PIECES_AT_ONCE = 500, 1000

#: Contractions, letters, single digits and runs of anything else, as a tokenizer's file has them.
WORD_PATTERN = re.compile(r"('[a-z]+\|)*\[\\p\{L\}\]\+\|\[\\p\{N\}\]\|\[\^\\s\\p\{L\}\\p\{N\}\]\+")
# İ isn't among the letters: in lower case its dot is a character of its own.
_SPACE, _LETTER, _MARK = r" \t-\r", "a-zÀ-ÖØ-öø-įı-ɏ", r'!-&(-/:-@\[-`{-~'
#: Latin letters and ASCII punctuation are pieces of their own where no apostrophe, digit or other character touches them.
PIECES = re.compile(f"[{_LETTER}]++(?![^{_SPACE}{_MARK}])|[{_MARK}]++(?![^{_SPACE}{_LETTER}])|[^{_SPACE}]+")


def _parts_letters(definition: str) -> bool:
    """Whether the tokenizer never joins letters with punctuation, and treats both cases of ASCII letters alike."""
    parsed = json.loads(definition)
    steps, normalizer = parsed.get("pre_tokenizer") or {}, parsed.get("normalizer") or {}
    pattern = (steps.get("pretokenizers") or [steps])[0].get("pattern") or {}
    # Other forms than NFC may take letters apart.
    takes_apart = {"NFD", "NFKC", "NFKD"} & {s["type"] for s in normalizer.get("normalizers", [normalizer]) if s}
    return _splits_at_space(definition) and _leaves_plain_text(definition) and not takes_apart and bool(
        WORD_PATTERN.fullmatch(pattern.get("Regex", "")))


def _shared_beginnings(words: list[str]) -> list[int]:
    """How many characters each of the sorted words has in common with the one before, up to a fixed number."""
    starts = np.array(["", *words], f"U{SHARED_CHARS}").view(np.uint32).reshape(-1, SHARED_CHARS)
    differ = (starts[1:] != starts[:-1]) | (starts[1:] == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), SHARED_CHARS).tolist()


class MergeTrie:
    """The merges of a tokenizer definition (``.json`` of the tokenizers library, byte-level BPE)."""

    def __init__(self, definition: str):
        from tokenizers.pre_tokenizers import ByteLevel

        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or any(model.get(k) for k in (
                "dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError("needs a plain BPE tokenizer")
        self._vocab, self._suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        if not all(c + end in self._vocab for c in ByteLevel.alphabet() for end in ("", self._suffix)):
            raise ValueError("needs a vocabulary with every byte")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._ids, self._rank, self._parts = 1 + max(self._vocab.values()), {}, {}
        born = self._born = {}
        for rank, (left, right) in enumerate(pairs):
            pair, whole = (self._vocab[left], self._vocab[right]), self._vocab[left + right]
            if whole in born or max(born.get(t, -1) for t in pair) >= rank:
                raise ValueError("needs merges that make each token once, after its parts")
            self._rank[pair[0] * self._ids + pair[1]] = born[whole] = rank
            self._parts[whole] = pair
        self._longest = max(map(len, self._vocab))
        self._apart, self._first_edges, self._last_edges = {}, {}, {}
        # Tokens that their own characters never become can't occur.
        self._usable = {name: t for name, t in self._vocab.items() if self._arises(t)}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at the left (0) or right (1) end of ``token`` while its characters are being merged.

        Each comes with the rank of the merge that replaces it.
        """
        edge, until = [], math.inf
        while True:
            edge.append((token, until))
            if token not in self._parts:
                return edge[::-1]
            until, token = self._born[token], self._parts[token][side]

    def _joint(self, left: int, right: int) -> tuple[int, int] | None:
        """The first two tokens merged across the border of ``left`` and ``right``; None if they stay apart."""
        a, b = self._last_edges.get(left), self._first_edges.get(right)
        if a is None:
            a = self._last_edges[left] = self._edge(left, 1)
        if b is None:
            b = self._first_edges[right] = self._edge(right, 0)
        i = j = 0
        (x, x_until), (y, y_until) = a[0], b[0]
        while True:
            across = self._rank.get(x * self._ids + y, math.inf)
            # Of equal merges the one further left comes first.
            if across < x_until and across <= y_until:
                return x, y
            if x_until <= y_until:
                if x_until == math.inf:
                    return None
                i += 1
                x, x_until = a[i]
            else:
                j += 1
                y, y_until = b[j]

    def _arises(self, token: int) -> bool:
        """Whether the merges turn the token's own characters into it."""
        parts = self._parts.get(token)
        return parts is None or (self._joint(*parts) == parts and all(map(self._arises, parts)))

    def _extend(self, text: str, end: int, extra: int, sizes: list[int], tokens: list[int]) -> None:
        """Add the last token of each further beginning of ``text``, up to ``end``, and how many characters it has.

        ``sizes`` and ``tokens`` have the answers for the shorter beginnings.  The last ``extra`` characters
        of ``text`` belong to the one before them.  Only one token fits, so the order of the search is free:
        usually the last token grows or a new one begins.
        """
        usable, apart, ids = self._usable, self._apart, self._ids
        for depth in range(len(sizes), end + 1):
            size = likely = sizes[-1] + 1
            while True:
                token = usable.get(text[depth - size:depth + extra])
                if token is not None:
                    if size == depth:
                        break
                    before = tokens[depth - size]
                    fits = apart.get(before * ids + token)
                    if fits is None:
                        fits = apart[before * ids + token] = self._joint(before, token) is None
                    if fits:
                        break
                # After the likely size come 1, 2, 3 and so on without it.
                size = 1 if size == likely and size != 1 else size + 1
                if size == likely:
                    size += 1
                if size > depth or size > self._longest:
                    raise ValueError(f"no token ends {text[max(0, depth - self._longest):depth + extra]!r}")
            sizes.append(size)
            tokens.append(token)

    @staticmethod
    def _read_off(sizes: list[int], tokens: list[int]) -> bytes:
        ids, depth = array("i"), len(sizes) - 1
        while depth:
            ids.append(tokens[depth])
            depth -= sizes[depth]
        ids.reverse()
        return ids.tobytes()

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word as 32-bit integers; words consist of the characters that stand for bytes."""
        found, in_order, sizes, tokens = {}, sorted(words), [0], [0]
        for word, shared in zip(in_order, _shared_beginnings(in_order)):
            # The last character has a node of its own, as it carries the end of the word.
            inner = len(word) - 1
            known = min(shared, inner)
            del sizes[known + 1:], tokens[known + 1:]
            self._extend(word, inner, 0, sizes, tokens)
            self._extend(word + self._suffix, inner + 1, len(self._suffix), sizes, tokens)
            found[word] = self._read_off(sizes, tokens)
            sizes.pop()
            tokens.pop()
        if len(self._apart) > REMEMBERED:
            self._apart.clear()
        return found


class TextEncoder:
    """Encodes whole texts; keeps the ids of pieces it has met as bytes of 32-bit integers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._merges, self._at_space, self._known = MergeTrie(definition), _splits_at_space(definition), {}
        self._parts_letters = _parts_letters(definition)
        added = json.loads(definition)["added_tokens"]
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("needs added tokens that are looked for as they are written")
        self._added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None

    def _words(self, piece: str) -> list[str | int]:
        """The words of a piece, and the ids of added tokens written in it."""
        words = []
        for part in self._added_pattern.split(piece) if self._added_pattern else [piece]:
            if part in self._added:
                words.append(self._added[part])
            elif part:
                plain = self._normalizer.normalize_str(part) if self._normalizer else part
                words += [w for w, _ in self._splitter.pre_tokenize_str(plain)]
        return words

    def _words_together(self, pieces: list[str]) -> list[list[str]] | None:
        """The words of pieces without white space or added tokens, split in one go; None if that isn't possible."""
        joined = " ".join(pieces)
        plain = self._normalizer.normalize_str(joined) if self._normalizer else joined
        ends = list(accumulate(len(p) + 1 for p in plain.split(" ")))
        if len(ends) != len(pieces):
            return None
        words, at = [[] for _ in pieces], 0
        for word, (start, _) in self._splitter.pre_tokenize_str(plain):
            while start >= ends[at]:
                at += 1
            words[at].append(word)
        return words

    def _pieces(self, content: bytes) -> list[str]:
        # Tokenizers that drop white space never join characters across it.
        if self._parts_letters and b"<" not in content:
            # Added tokens, which keep their case, have a "<".
            return PIECES.findall(content.lower().decode())
        # bytes.split() knows ASCII white space only, which every such tokenizer drops.
        return [p.decode() for p in content.split()] if self._at_space else [content.decode()]

    def _split(self, pieces: list[str]) -> Iterator[tuple[str, list[str | int]]]:
        together = []
        for piece in pieces:
            if self._parts_letters and piece.isascii() and piece.isalpha() and piece.islower():
                yield piece, [piece]
            elif self._at_space and piece.split() == [piece] and not (
                    self._added_pattern and self._added_pattern.search(piece)):
                together.append(piece)
            else:
                yield piece, self._words(piece)
        for i in range(0, len(together), PIECES_AT_ONCE):
            some = together[i:i + PIECES_AT_ONCE]
            yield from zip(some, self._words_together(some) or map(self._words, some))

    def _learn(self, pieces: list[str]) -> None:
        split = dict(self._split(pieces))
        ids = self._merges.encode({w for words in split.values() for w in words if isinstance(w, str)})
        for piece, words in split.items():
            self._known[piece] = ids[words[0]] if len(words) == 1 and isinstance(words[0], str) else b"".join(
                [ids[w] if isinstance(w, str) else array("i", [w]).tobytes() for w in words])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids, as the bytes of 32-bit integers; a NULL text has none."""
        for contents in by_bytes((text or "").encode() for text in texts):
            pieces = list(map(self._pieces, contents))
            self._learn([p for p in set().union(*pieces) if p not in self._known])
            for own in pieces:
                yield b"".join(map(self._known.__getitem__, own))
            if len(self._known) > REMEMBERED or not self._at_space:
                # Common words are in the last texts, too.
                self._known = {p: self._known[p] for p in set().union(*pieces)} if self._at_space else {}


@functools.cache
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for each worker process, which outlives a task."""
    return TextEncoder(definition)


def encode(text: Column, definition: str) -> Column:
    """The token ids of a text column as ``array<int>``, as the tokenizers library gives them without
    added begin and end tokens.  NULL and empty texts have no ids."""

    @arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, ends = bytearray(), [0]
            for ids in text_encoder(definition).encode(t.as_py() for t in texts):
                found += ids
                ends.append(len(found) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, np.int32)))

    return run(text)


@functools.cache
def _decoder(definition: str) -> tuple[pa.Array, Callable[[list[str]], str] | None]:
    """The text of each token id, and the function that joins them if it isn't just a space."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    names = {i: name for name, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return pa.array([names.get(i) for i in range(max(names) + 1)]), tokenizer.decoder and tokenizer.decoder.decode


def _texts(ids: pa.ListArray, definition: str) -> pa.Array:
    names, join = _decoder(definition)
    values, sizes = ids.flatten(), pc.fill_null(pc.list_value_length(ids), 0)
    values = pc.if_else(pc.and_(pc.greater_equal(values, 0), pc.less(values, len(names))), values, None)
    ends = np.r_[0, np.cumsum(sizes.to_numpy(zero_copy_only=False))]
    tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(values))
    if join:
        return pa.array([join([t for t in own if t is not None]) for own in tokens.to_pylist()], pa.string())
    return pc.binary_join(tokens, " ") if not tokens.values.null_count else pa.array(
        [" ".join([t for t in own if t is not None]) for own in tokens.to_pylist()], pa.string())


def decode(ids: Column, definition: str) -> Column:
    """The text of an ``array<int>`` column of token ids, special tokens included.

    Tokenizers without a decoder give their tokens with a space between them.  Unknown and NULL ids
    are left out; a NULL array gives an empty text.
    """

    @arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            parts = [_texts(lists[i:i + ROWS_AT_ONCE], definition) for i in range(0, len(lists), ROWS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return run(ids)

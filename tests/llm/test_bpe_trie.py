"""Encoding with merges and a trie against the tokenizers library, and decoding back."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.llm import bpe_trie
from ledgerlake.llm.tokens import load_definition

ODD = [None, "", " ", "Hello, World!", "don't STOP", "a<|endoftext|>B <|ENDOFTEXT|>", "ÀÉ x y é ́", "ΑΣ Σ", "x" * 5000,
       "=-" * 700, "word " * 500, "1234 5,6\x1c7\x85 8", "a b   c", "İstanbul ǅ ﬁ 🙂日本"]
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(scope="module", params=FILES)
def definition(request):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return load_definition(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def library(definition):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def test_ids_and_texts_are_those_of_the_library(spark, definition):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD * 2)], "ids int, text string")
    encoded = docs.select("ids", bpe_trie.encode(F.col("text"), definition).alias("found"))
    rows = encoded.select("ids", "found", bpe_trie.decode(F.col("found"), definition).alias("decoded")).collect()
    whole = library(definition)
    for row in rows:
        expected = whole.encode((ODD * 2)[row["ids"]] or "", add_special_tokens=False).ids
        assert row["found"] == expected
        assert row["decoded"] == whole.decode(expected, skip_special_tokens=False)
    assert len(rows) == 2 * len(ODD)
    assert docs.where("false").select(bpe_trie.encode(F.col("text"), definition)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aabnithereé'Ñß.=-<|> \n19"), max_size=30), max_size=5), st.sampled_from(FILES))
def test_any_text_has_the_ids_of_the_library(texts, name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    content = load_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found = [memoryview(ids).cast("i").tolist() for ids in bpe_trie.text_encoder(content).encode(texts)]
    assert found == [e.ids for e in library(content).encode_batch(texts, add_special_tokens=False)]


def test_unknown_ids_are_left_out(spark, definition):
    ids = spark.createDataFrame([([5, -1, None, 10 ** 8, 5],), (None,), ([],)], "ids array<int>")
    decoded = [r[0] for r in ids.select(bpe_trie.decode(F.col("ids"), definition)).collect()]
    assert decoded == [library(definition).decode([5, 5]), "", ""]


def test_a_word_is_worked_out_once_whatever_case_and_punctuation_it_has():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    content = load_definition(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    encoder = bpe_trie.TextEncoder(content)
    texts = ["Über über, (über) ÜBER.", "Word word; word! word's (WORD)", "i. İ. é… ½. x×. 'tis", "word<|endoftext|>.Word"]
    found = [memoryview(ids).cast("i").tolist() for ids in encoder.encode(texts[:2])]
    assert len(encoder._known) == 10
    found += [memoryview(ids).cast("i").tolist() for ids in encoder.encode(texts[2:])]
    assert found == [e.ids for e in library(content).encode_batch(texts, add_special_tokens=False)]

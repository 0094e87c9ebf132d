"""Language, line rules, passages, page text, pseudonyms, benchmark items and mixing on small made-up texts."""

import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, html_text, language, line_dedup, line_rules, mixing, pseudonyms, queries
from ledgerlake.sources.tables import read_table

KEY = bytes(range(32))
WORDS = "the river turned slowly past old houses while people watched boats carry grain and timber towards town".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


# ---------------------------------------------------------------- language

def test_languages_of_held_out_documents(spark, medium_dir):
    labels = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    found = queries.identify_language(spark, medium_dir).join(labels, "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_texts_without_letters_and_models_without_languages(spark):
    model = language.fit(spark.createDataFrame(
        [(1, "hello there my friend", "en", 0), (2, "guten tag mein freund", "de", 0), (3, None, "fr", 0), (4, "x", None, 0)],
        "doc_id int, text string, lang string, score int"))
    assert model.languages == ["de", "en"]
    assert model.predict("my friend") == ("en", pytest.approx(1, abs=0.5)) and model.predict("mein freund")[0] == "de"
    assert [model.predict(t) for t in (None, "", "12 3!")] == [("und", 0.0)] * 3
    long = "guten tag mein freund " * 100_000
    assert model.predict(long)[0] == "de"
    out = language.identify(spark.createDataFrame([(1, "my friend", 7)], "doc_id int, text string, score int"), model)
    assert out.columns == ["doc_id", "text", "score", "lang_pred"] and 0 <= out.first()["score"] <= 1
    none = language.fit(spark.createDataFrame([], "doc_id int, text string, lang string"))
    assert none.predict("my friend") == ("und", 0.0)


# ---------------------------------------------------------------- line rules

def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines, earlier = text.split("\n"), set()
    repeated = 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in earlier
            earlier.add(line)
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": repeated, "n_repeat_words": len(covered)}


def test_measures_match_their_definition():
    texts = [None, "", "\n\n", "a b", prose(1, 60) + " " + prose(1, 60), "x " * 30, "a b\x1cc\x85 d\x0be\n a\na\na",
             "é # <b> $$ |\n" * 3, " ".join("abcdefgh") * 2, "a b c d e f g h i " * 2]
    for text in texts:
        got = line_rules.report(text)
        assert {k: got[k] for k in plain_measures(text)} == plain_measures(text), text


def test_lines_that_fail_go_and_documents_that_lose_too_much(spark):
    good = "\n".join(prose(i, 30) + "." for i in range(4))
    menu = "Home | About | News | Contact | Help"
    texts = [good, good + "\n" + menu, "\n".join([" | ".join(prose(60 + i, 5).split()) for i in range(9)] + [prose(9, 12)]),
             " ".join(w + "$$$" for w in prose(3, 40).split()), "short", None]
    rows = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id int, text string, Kept boolean")
    out = line_rules.clean_lines(rows).orderBy("doc_id").collect()
    assert [r["kept"] for r in out] == [True, True, False, False, False, False]
    assert [r["base_failed"] for r in out] == [False] * 4 + [True] * 2
    assert [out[0]["clean_text"], out[1]["clean_text"], out[5]["clean_text"]] == [good, good, None]


# ---------------------------------------------------------------- repeated passages

def test_repeated_passages_stay_in_one_document(spark):
    passage = "\n".join(prose(100 + i, 12) for i in range(12))
    lines = lambda seed: "\n".join(prose(seed + i, 9) for i in range(6))
    texts = {1: lines(200) + "\n" + passage + "\n" + lines(300), 2: passage + "\n" + lines(400), 3: lines(500),
             4: prose(1, 80), 5: prose(1, 80) + "\n" + prose(2, 10), 6: None, 7: ""}
    rows = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id int, text string, own string")
    out = {r["doc_id"]: r for r in line_dedup.drop_repeated_passages(rows).collect()}
    assert {k for k, r in out.items() if r["text"] == texts[k]} == {1, 3, 4, 6, 7}
    assert out[2]["removed_lines"] == 12 and out[2]["text"] == lines(400)
    assert out[5]["text"] == prose(2, 10) and out[5]["own"] == "x"


@pytest.mark.parametrize("n", [2, 3, 4, 5])
def test_short_passages_go_whole_whatever_surrounds_them(spark, n):
    passage = [prose(700 + i, 41) for i in range(n)]
    around = lambda seed: [prose(seed + i, 9) for i in range(3)]
    texts = {i: "\n".join(around(1000 + 10 * i) + passage + around(2000 + 10 * i)) for i in range(20)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    out = {r["doc_id"]: r for r in line_dedup.drop_repeated_passages(rows).collect()}
    assert out[0]["text"] == texts[0]
    for i in range(1, 20):
        assert out[i]["text"] == "\n".join(around(1000 + 10 * i) + around(2000 + 10 * i)) and out[i]["removed_lines"] == n


def test_shortest_passages_cover_what_all_shared_runs_cover():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.choice(["", "p", "q r s", "t u v w x y", "z " * 12, "long " * 50]) for _ in range(9)] for _ in range(2))
        runs = {tuple(a[i:j]) for i in range(9) for j in range(i + 1, 10)}
        wanted = set()
        for i in range(9):
            for j in range(i + 1, 10):
                sizes = [len(x.split()) for x in b[i:j]]
                if tuple(b[i:j]) in runs and (sum(sizes) >= 10 and sum(n > 0 for n in sizes) > 1 or sizes[0] >= 50 and j == i + 1):
                    wanted.update(range(i, j))
        keys = {key for _, _, key in line_dedup.passages("\n".join(a), 10)}
        found = [(i, j) for i, j, key in line_dedup.passages("\n".join(b), 10) if key in keys]
        assert {k for i, j in found for k in range(i, j + 1)} == wanted


def test_chunks_of_equal_hash_but_different_text_both_stay(monkeypatch):
    monkeypatch.setattr(line_dedup.RollingHash, "key", lambda self, first, last: 7)
    pairs = [prose(40 + i, 12) + "\n" + prose(50 + i, 12) for i in range(2)]
    assert line_dedup.chunks(pairs[1], {7: (1, False)}, 10) == [{"first": 0, "last": 1, "key": 7, "body": None}]
    assert line_dedup.remove_chunks(pairs[1], [{"first": 0, "last": 1, "body": pairs[0]}]) == (pairs[1], 0)
    assert line_dedup.remove_chunks(pairs[0], [{"first": 0, "last": 1, "body": pairs[0]}]) == ("", 2)


def test_edited_copies_lose_every_line_that_they_share(spark):
    """Each copy of a long text has another line changed, so that every pair of copies shares other stretches."""
    lines = [prose(3000 + i, 11) for i in range(60)]
    texts = {0: lines} | {i: lines[:5 * i] + [prose(4000 + i, 11)] + lines[5 * i + 1:] for i in range(1, 11)}
    rows = spark.createDataFrame([(i, "\n".join(t), 1, 2) for i, t in texts.items()], "doc_id int, text string, own int, New int")
    out = {r["doc_id"]: r for r in line_dedup.drop_repeated_passages(rows).collect()}
    assert out[0]["text"] == "\n".join(lines)
    assert all(out[i]["text"] == prose(4000 + i, 11) and out[i]["New"] == 2 for i in range(1, 11))


def test_repeated_rows_and_empty_tables_of_passages(spark):
    text = prose(60, 12) + "\n" + prose(61, 12)
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (2, text), (None, text), (3, None)], "doc_id int, text string")
    out = sorted(((r["doc_id"] or 0, r["text"]) for r in line_dedup.drop_repeated_passages(rows).collect()), key=str)
    assert out == sorted([(0, text), (1, text), (1, text), (2, ""), (2, ""), (3, None)], key=str)
    assert line_dedup.drop_repeated_passages(rows.limit(0)).collect() == []


# ---------------------------------------------------------------- pages

PAGE = """<html><head><title>No</title><script>if (a < b) "</p>"</script></head><body><nav><a href=x>Home</a></nav>
<div class="cookie-notice"><p>We store things here to be nice to you.</div><article><h1>Title &amp; more</h1><p>First
 <b>bold</b>   word,<br>next.<p>Second &eacute;<aside>See also this</aside></p><!-- <p>no</p> --><form>Name?</form>
<ul><li>One</li><li>Two</li></ul></article><section id=comments><p>I liked it a lot, thank you for this.</p></section>
<footer>All of it</footer></body></html>"""


def test_the_article_of_a_page(spark):
    text = "Title & more\n\nFirst bold word, next.\n\nSecond é\n\nOne\n\nTwo"
    rows = spark.createDataFrame([(1, PAGE, 0), (2, None, 0), (3, "", 0), (4, "<p", 0), (5, "just text", 0)],
                                 "page_id int, html string, text int")
    out = html_text.extract_text(rows, html_text.fit(rows)).orderBy("page_id").collect()
    assert [r["text"] for r in out] == [text, "", "", "<p", "just text"] and out[0]["n_chars"] == len(text)
    plain = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert html_text.main_text(plain, html_text.Weights()) == text


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><article>{}</article></body>', '<body><main class="has-sidebar">{}</main></body>',
    '<body id="search"><article class="post comments-open">{}</article></body>', '<div class="no-sidebar">{}</div>',
    '<div class="sidebar"><div class="related"><main>{}</main></div></div>', '<div class="menu"><article>{}</article></div>',
    '<p class="ad">Buy this{}'])
def test_names_around_an_article_do_not_hide_it(page):
    article = "<h1>Boats</h1><p>They carry grain and timber to the old town.</p>"
    hidden = '<div class="comment-list"><p>I liked it a lot, thank you for this.</p></div>'
    assert html_text.main_text(page.format(article + hidden), html_text.Weights()) == (
        "Boats\n\nThey carry grain and timber to the old town.")


@pytest.mark.parametrize("page", [  # valid pages that leave out end tags
    "<html><head><title>x</title><meta charset=utf-8><body><article>{}</article></body></html>",
    '<body><svg class="i"/><div>{}</div></body>',
    '<body><p class="ad">Buy now<div>{}</div></body>',
    '<body><ul><li class="ad">Buy now<li>{}</ul></body>',
    '<body><dl><dt class="ad">Buy<dd>{}</dl>'])
def test_elements_end_by_the_rules_of_html(page):
    article = "<h1>Boats</h1><p>They carry grain and timber to the old town.<p>They return with salt."
    assert html_text.main_text(page.format(article), html_text.Weights()) == (
        "Boats\n\nThey carry grain and timber to the old town.\n\nThey return with salt.")


@pytest.mark.parametrize("part", ["<a ", '<a "', "<p class='", "<svg", "<li>", "<!-", "</"])
def test_pages_of_broken_tags_take_little_time(part):
    began = time.process_time()
    html_text.main_text("<p>One two three.</p>" + part * 30_000, html_text.Weights())
    assert time.process_time() - began < 5


# ---------------------------------------------------------------- personal data

@pytest.mark.parametrize("text", ["0123456789abcdef" * 6_000, "x" * 100_000, "a.b-" * 25_000, "ab1" * 30_000 + "@example.com",
                                  "1 " * 50_000, "a@" * 50_000])
def test_long_unbroken_text_takes_little_time(text):
    began = time.process_time()
    new, _ = pseudonyms.hide(text, KEY)
    assert len(new) == len(text) and time.process_time() - began < 5


def test_only_valid_card_numbers_change():
    text = "ISBN 9780306406157 and order 4111 1111 1111 1112"  # both made up, with wrong check digits for a card
    assert pseudonyms.hide(text, KEY) == (text, {})


def test_hiding_keeps_other_columns_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ann@example.com", "kept"), (2, None, None)], "id int, text string, hidden string")
    rows = pseudonyms.hide_personal_data(docs, KEY).orderBy("id").collect()
    assert [(r["hidden"], r["n_email"]) for r in rows] == [("kept", 1), (None, 0)] and "ann" not in rows[0]["text"]
    assert pseudonyms.hide_personal_data(docs.where("false"), KEY).count() == 0


def test_pseudonyms_keep_format_and_links():
    # All values are made up for this test.
    text = ("Mail ann.lee@example.com or +1 (212) 555-0147, card 4111 1111 1111 1111, from 10.20.30.40 on 2024-02-29 "
            "or 31/12/1999; not 999.1.1.1, 2023-02-30 or 12345.")
    new, counts = pseudonyms.hide(text, KEY)
    assert counts == {"email": 1, "phone": 1, "card": 1, "ip": 1, "date": 2}
    assert re.sub("[a-z]", "a", re.sub(r"\d+", "0", new)) == re.sub("[a-z]", "a", re.sub(r"\d+", "0", text))
    assert not any(x in new for x in ("ann.lee", "555-0147", "1111 1111", "10.20.30.40", "2024-02-29", "31/12/1999"))
    assert all(x in new for x in ("999.1.1.1", "2023-02-30", "12345"))
    card = re.search(r"card ([\d ]+),", new)[1]
    assert pseudonyms.luhn(card.replace(" ", "")) == 0
    assert card.replace(" ", "") in pseudonyms.hide("x 4111111111111111", KEY)[0]
    assert pseudonyms.hide(text, KEY[::-1])[0] != new and pseudonyms.hide(None, KEY) == (None, {})


@pytest.mark.parametrize("kind, number", [  # all made up for this test
    ("phone", "+33612345678"), ("phone", "+33 (0)6 12 34 56 78"), ("phone", "+4930123456"), ("phone", "+1 212.555.0147"),
    ("phone", "+49 30 12 34 56 7"), ("phone", "06 12 34 56 78"), ("phone", "06.12.34.56.78"), ("phone", "0612345678"),
    ("phone", "06\u00a012\u00a034\u00a056\u00a078"), ("phone", "+1 (212) 555-0147"), ("identity", "123-45-6789")])
def test_phone_and_identity_numbers_in_common_forms(kind, number):
    new, counts = pseudonyms.hide(f"Call {number}, or write.", KEY)
    assert counts == {kind: 1} and number not in new
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {number}, or write.")


def test_other_numbers_stay():
    text = "000-12-3456, 123-00-4567, +1234, 06 12 34, 1 000 000, 3.14159265 and 12 34 56 78 90"
    assert pseudonyms.hide(text, KEY) == (text, {})


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1000])
def test_permutations_use_every_value_once(size):
    assert sorted(pseudonyms.permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


# ---------------------------------------------------------------- benchmark items

def plain_alignment(a, b):
    best, row = 0, [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(max(0, row[j] + (1 if x == y else -1), row[j + 1] - 1, new[j] - 1))
        row, best = new, max(best, *new)
    return best


def test_alignment_scores_match_the_recurrence():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 20))
        assert decontaminate.align(a, b)[0] == plain_alignment(a.tolist(), b.tolist())


def test_copies_and_edited_copies_of_test_items(spark):
    item = prose(50, 40)
    edited = item.split()
    edited[8:9], edited[20], edited[30:30] = [], "changed", ["more"]
    docs = {1: prose(51, 90), 2: f"{prose(52, 30)} {item.upper()}! {prose(53, 30)}", 3: " ".join(edited),
            4: " ".join(item.split()[:12]), 5: None, 6: ""}
    rows = spark.createDataFrame([(k, t, 1) for k, t in docs.items()], "doc_id int, text string, matches int")
    items = spark.createDataFrame([(7, item), (8, "the"), (9, None), (None, item)], "item_id long, text string")
    out = {r["doc_id"]: r for r in decontaminate.contaminated(rows, items).collect()}
    assert {k: r["item_id"] for k, r in out.items()} == {2: 7, 3: 7} and out[2]["score"] == 1
    assert (out[2]["first_word"], out[2]["last_word"]) == (30, 69)
    clean = decontaminate.without_benchmark(rows, items)
    assert sorted(r["doc_id"] for r in clean.collect()) == [1, 4, 5, 6] and clean.columns == rows.columns
    assert decontaminate.contaminated(rows, items.limit(0)).count() == 0


def test_an_edited_copy_is_found_however_often_it_occurs(spark):
    item = prose(50, 40)
    edited = " ".join("changed" if i % 5 == 2 else w for i, w in enumerate(item.split()))
    rows = spark.createDataFrame([(i, f"{prose(3000 + i, 30)} {edited} {prose(4000 + i, 30)}") for i in range(30)],
                                 "doc_id int, text string")
    out = decontaminate.contaminated(rows, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in out) == list(range(30)) and {r["score"] for r in out} == {0.6}


@pytest.mark.parametrize("places", [range(2, 34, 2), [20] * 16])
def test_copies_with_many_inserted_words_are_found(places):
    words = prose(50, 40).split()
    copy = [x for i, w in enumerate(words) for x in ["inserted"] * list(places).count(i) + [w]]
    items = decontaminate.Items([(7, " ".join(words))], 0.5)
    assert [m["score"] for m in items.matches(" ".join(copy))] == [0.6]


# ---------------------------------------------------------------- mixing

def test_copies_follow_the_poisson_distribution(spark):
    rates = spark.createDataFrame([("a", 0.3), ("b", 2.5), (None, 900.0)], "source string, rate double")
    n = 5000
    places = mixing.poisson_steps(rates).withColumn("id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    counts = places.select("source", mixing.copies(F.col("steps"), (F.col("id") + 0.5) / n).alias("n"))
    found = {r[0]: r[1:] for r in counts.groupBy("source").agg(F.avg("n"), F.var_pop("n")).collect()}
    for source, rate in (("a", 0.3), ("b", 2.5), (None, 900.0)):
        assert math.isclose(found[source][0], rate, rel_tol=0.01) and math.isclose(found[source][1], rate, rel_tol=0.05)


def test_sources_get_their_share(spark):
    rows = [(i, "x" * 50, "big") for i in range(6000)] + [(i, "y" * 50, None) for i in range(6000, 8000)] + [
        (9000, "z", "off"), (9001, None, "big"), (9002, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").withColumn("copy", F.lit(1))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("off", 0.0)], "source string, weight double")
    out = mixing.mix_sources(docs, weights)
    sizes = {r["source"]: r["n"] for r in out.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert out.columns == docs.columns and set(sizes) == {"big", None}
    assert math.isclose(sizes["big"], 100_000, rel_tol=0.1) and math.isclose(sizes[None], 300_000, rel_tol=0.05)
    assert out.exceptAll(mixing.mix_sources(docs.repartition(7), weights)).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- the whole pipeline

def test_pipeline_stages_keep_the_columns(spark, small_dir):
    import corpus_pipeline

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = read_table(spark, small_dir, "documents")
    for name, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs, small_dir).columns == docs.columns, name
    assert corpus_pipeline.run(spark, small_dir).count() > 100


def test_short_items_need_more_than_a_common_phrase(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Kathmandu is the capital of Nepal."), (2, "Quiz: what is the capital of France? Paris.")],
                                 "doc_id long, text string")
    assert [r["doc_id"] for r in decontaminate.contaminated(docs, items).collect()] == [2]
    assert [r["doc_id"] for r in decontaminate.without_benchmark(docs, items).collect()] == [1]

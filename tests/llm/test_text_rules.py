"""Quality, secrets, pseudonyms, page text, URL verdicts, mixing and toxicity on small rows made up for the tests."""

from __future__ import annotations

import collections
import math
import re
import time

import pytest
from pyspark.sql import functions as F

from fidelis.llm import html_text, mixing, pseudonyms, quality, secrets, toxicity, url_filter

ODD = [None, "", " \t\n", "one", "a b a b a b", "x\n\nx\ny\nx", "É #*$%&|<> !", "w " * 3000 + "end"]


def test_measures_equal_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id int, text string").withColumn("lang", F.lit(None).cast("string"))
    for row in quality.measures(docs).collect():
        text = ODD[row.id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)))


def test_binomial_bound_is_exact(spark):
    rows = spark.createDataFrame([(0, 100), (3, 400), (9, 400), (50, 400)], "k bigint, n bigint")
    for k, n, found in rows.select("k", "n", quality.at_most(F.col("k"), F.col("n"), 0.05)).collect():
        exact = sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        assert math.isclose(found, exact if k < n * 0.05 else 1.0, rel_tol=1e-9)


def test_no_cutoffs_without_enough_labels(spark):
    docs = spark.createDataFrame([(i, f"w{i} " + " ".join(f"{i}-{j}#" for j in range(60)), "en") for i in range(20)], "doc_id int, text string, lang string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert {r.kept for r in quality.judge(docs, labels).collect()} == {True}
    assert quality.judge(docs.limit(0), labels).count() == 0


def test_weak_values_need_both_other_parts(spark):
    """Invented credentials: a random word counts only beside an identifier and an endpoint."""
    value = "aB3dE5gH7jK9mN1pQ3sT"
    texts = [None, f"x {value} y", f"client_id=me {value} at https://api.example.com", f"client_id=me {value}" + " z" * 400 + " https://api.example.com", 'password: "abc" token = secret99']
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).select("doc_id", secrets.listed("spans")).collect()
    assert dict(map(tuple, found)) == {0: "", 1: "", 2: "value:13:33", 3: "", 4: "assign:16:32"}


def test_pseudonyms_link_and_stay_valid(spark):
    """Invented personal data."""
    text = "4539 1488 0343 6467, +1 (499) 555-6503, 2021-02-28, 31/02/2020, 9.8.7.6, a.b@example.com"
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(text,), (f"again {text}",), (None,), ("12 plain",)], "text string"), "key").collect()
    new = rows[0].text
    assert rows[1].text == f"again {new}" and rows[2].text is None and rows[3].text == "12 plain"
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}, \+1 \(\d{3}\) \d{3}-\d{4}, \d{4}-\d\d-\d\d, 31/02/2020, [\d.]+, \S+@\S+", new)
    digits = [int(c) for c in new[:19] if c != " "][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    pairs = spark.range(30 * 31).select(pseudonyms.feistel(F.floor(F.col("id") / 31), F.col("id") % 31, F.lit(30), F.lit(31), F.lit("k"), F.lit("f")).alias("p"))
    assert pairs.distinct().count() == 30 * 31


def test_only_valid_card_numbers_are_replaced(spark):
    """Invented numbers: a card keeps its pseudonym whatever digits stand beside it; others stay."""
    card, grouped = "4539148803436467", "4539 1488 0343 6467"
    texts = [card, f"{card} 123", f"12 {card} 555-123-4567", f"12 {grouped} 123", "9807915762804490 123", "1234-5678-9012-3456", f"{card}1234", "4 5 3 9 1 4 8 8 0 3 4 3 6 4 6 7"]
    rows = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "key").orderBy("id").collect()
    new = rows[0].text
    parted = " ".join(new[i : i + 4] for i in range(0, 16, 4))
    assert new != card and [r.text for r in rows[1:2] + rows[3:7]] == [f"{new} 123", f"12 {parted} 123", *texts[4:7]]
    assert re.fullmatch(rf"12 {new} \d{{3}}-\d{{3}}-\d{{4}}", rows[2].text) and "555-123-4567" not in rows[2].text
    assert [r.n_found for r in rows[:7]] == [1, 1, 2, 1, 0, 0, 0] and rows[7].text != texts[7]


def test_dates_of_any_form_and_year_are_replaced(spark):
    """Invented dates: different ones stay different, and the month stays first where it was."""
    dates = ["12/25/1985", "5/3/1985", "05/03/1985", "1985-3-5", "04/07/1776", "0001-01-01", "9999-12-31", "31/12/2150", *(f"{m}/{d}/1990" for m in (1, 10) for d in range(13, 29))]
    rows = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate([*dates, "13/32/1985", "0000-01-01"])), "id int, text string"), "key").orderBy("id").collect()
    new = [r.text for r in rows]
    assert all(a != b for a, b in zip(dates, new, strict=False)) and new[-2:] == ["13/32/1985", "0000-01-01"] and len(set(new[8:])) == len(new[8:])
    numbers = [[int(n) for n in re.split("[/-]", t)] for t in new]
    assert numbers[1] == numbers[2] == numbers[3][::-1]
    assert all(m <= 12 < d for m, d, _ in [numbers[0], *numbers[8:-2]]) and all(re.fullmatch(r"[1-9]\d?/[1-9]\d?/\d{4}", t) for t in new[8:24])


def test_main_text():
    page = """<body><div class="cookie-notice"><p>We use cookies, as all do, for long.</p></div><div><h1>A &amp; B</h1><p>First, with
      text.<p>Second <b>bold</b>er.<ul><li>one<li>two</ul><script>"<p>no</p>"</script></div><div id="comments"><p>Nice, very nice, indeed.</p></div></body>"""
    assert html_text.main_text(page) == "A & B\n\nFirst, with text.\n\nSecond bolder.\n\none\n\ntwo"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "a<b", "<div>" * 5000 + "x")] == ["", "", "", "a<b", "x"]


def test_wrappers_with_telling_names_keep_their_article():
    text, comment = "<p>First, a long sentence, with commas.</p><p>Second, another one, as long.</p>", "<p>Nice, very nice, indeed, I say.</p>"
    wanted = "First, a long sentence, with commas.\n\nSecond, another one, as long."
    for start, end in (
        ('<div class="content has-sidebar">', "</div>"),
        ('<div id="page" class="no-comments"><article>', "</article></div>"),
        ('<div class="layout-sidebar"><div class="social-page">', "</div></div>"),
        ('<div class="search-page"><main>', "</main></div>"),
    ):
        inner = f'{start}{text}<div id="comments">{comment}</div><div class="sidebar">{comment}</div>{end}'
        assert html_text.main_text(f"<body><nav>Menu</nav>{inner}<footer>Us</footer></body>") == wanted


def test_url_verdicts(spark):
    urls = [None, "no scheme", "http://X.example.NET/en/1", "http://a.net/", "https://www.bad.example.com/p/?utm_source=a#top", "http://good.example.com/p", "http://q.org/fr/x"]
    listed = spark.createDataFrame([("http://bad.example.com/p",), (None,), ("http://bad.example.com/p/",)], "url string")
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), listed).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {
        0: (None, "allow"), 1: (None, "allow"), 2: ("example.net/en/", "allow"), 3: ("net/", "block"), 4: (None, "block"), 5: (None, "allow"), 6: ("org/fr/", "allow")
    }


def test_mix_meets_targets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), (F.col("id") % 7).cast("string"))).alias("source"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"))
    mix = mixing.FairMix(docs)
    rows = mix.shares().join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("times").alias("times")).collect()
    assert all(abs(r.taken - r.target) <= 8 and r.times <= 3 for r in rows)
    assert mix.documents(docs).count() == mix.shares().agg(F.sum("times")).first()[0]
    assert mixing.FairMix(docs.limit(0)).shares().count() == 0


def test_toxicity_separates_held_out_rows(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some words"), (F.col("id") * 7919 % 97).cast("string"), F.when(F.col("id") % 5 == 0, F.lit("zargle zargled"))).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    index = toxicity.fit(labels.where("doc_id < 400"), docs)
    rows = toxicity.score_documents(docs.where("doc_id >= 400"), index).collect()
    assert all((r.toxicity.score >= 0.5) == (r.doc_id % 5 == 0) for r in rows)
    assert toxicity.fit(labels.limit(0), docs).score([])[0] == 0.5


@pytest.mark.parametrize("text", ["x@" + "a." * 50_000 + "com", "x" * 300_000, "aB3" * 100_000, "word " * 60_000], ids=["domain", "letters", "mixed", "words"])
def test_very_long_texts_take_seconds(spark, text):
    """Made-up texts on which a search from every character, or one that recurses, would stall or fail."""
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    start = time.monotonic()
    assert secrets.find_secrets(docs).count() == 1 and len(secrets.find_secrets(docs).first().base_spans) == 0
    found = pseudonyms.pseudonymise(docs, "made-up key").first()
    assert found.n_found == text.startswith("x@") and (found.text == text) == (found.n_found == 0)
    assert time.monotonic() - start < 40


@pytest.mark.parametrize("page", ["<x" * 200_000, "<!" * 200_000, "<script></script " * 20_000, '<a "' * 100_001], ids=["tags", "marks", "scripts", "quotes"])
def test_pages_of_open_tags_take_seconds(page):
    start = time.monotonic()
    html_text.blocks(f"<p>first</p>{page}")
    assert time.monotonic() - start < 10

"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule rejects documents in which some share (of symbols, repeated words, repeated lines, capitals)
reaches a cutoff. Cutoffs come from documents labelled good, separately in each stratum: a ladder of
candidates is tried from the loosest on. A candidate passes if, were its true false-rejection rate above
the limit, so few rejections among the labelled documents would be too unlikely by the exact binomial
distribution. The first failure ends the ladder, so a ladder costs one test; the significance level is
shared among all rules and strata, and the limit among the rules. With probability 1 - ``DOUBT`` no
stratum therefore loses more than ``LIMIT`` of its good documents. A stratum with too few labels to
show that gets no cutoffs and loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fidelis.llm.matches import let
from fidelis.llm.text import SPACE_PATTERN, WORD_PATTERN, text_or_empty
from fidelis.operators.materialize import materialize

#: Share of a stratum's good documents that all rules together may reject, and the chance to be wrong.
LIMIT, DOUBT = 0.05, 0.05
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"
#: Candidate cutoffs of every rule, the loosest first.
LADDER = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.075, 0.05)


def measures(docs: DataFrame, id_column: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Counts over each whole text: words, characters in words, symbols, capitals, and what is repeated.

    A null text has no words and a count of 0 everywhere. ``n_repeat_words`` counts the words that lie
    in a window of three words found twice or more, ``n_dup_lines`` the lines equal to an earlier one.
    """
    content = text_or_empty(text)
    count = lambda column: column.cast("bigint")
    read = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.array_remove(F.split(content, SPACE_PATTERN, -1), "").alias("words"),
        F.filter(F.split(content, "\n", -1), lambda line: line.rlike(WORD_PATTERN)).alias("lines"),
        count(F.regexp_count(content, F.lit(SYMBOLS))).alias("n_symbols"),
        count(F.regexp_count(content, F.lit(CAPITALS))).alias("n_capitals"),
    )
    return read.withColumn("windows", _windows(F.col("words"))).select(
        "id",
        "stratum",
        count(F.size("words")).alias("n_words"),
        count(F.length(F.array_join("words", ""))).alias("word_chars"),
        "n_symbols",
        "n_capitals",
        count(F.size("lines")).alias("n_lines"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count(_repeated_words(F.col("windows"))).alias("n_repeat_words"),
    )


def _windows(words: Column) -> Column:
    """A hash of every three words in a row."""
    several = F.greatest(F.size(words) - 2, F.lit(0))
    return F.transform(F.arrays_zip(*(F.slice(words, first, several) for first in (1, 2, 3))), lambda three: F.xxhash64(three))


def _repeated_words(windows: Column) -> Column:
    """How many words the windows found twice or more cover. Sorted by hash, equal ones are neighbours."""

    def covered(s: Column) -> Column:
        again = F.filter(s, lambda x, k: (F.get(s, k - 1).h == x.h) | F.coalesce(F.get(s, k + 1).h == x.h, F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x.i, x.i + 1, x.i + 2)))))

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(F.sort_array(placed), covered)).otherwise(F.lit(0))


def shares() -> dict[str, Column]:
    """What each rule looks at, from 0 to 1; 0 in a document without words."""
    part = lambda some, of: F.coalesce(F.try_divide(F.col(some), F.col(of)), F.lit(0.0))
    return {
        "symbols": part("n_symbols", "word_chars"),
        "repeated_words": part("n_repeat_words", "n_words"),
        "repeated_lines": part("n_dup_lines", "n_lines"),
        "capitals": part("n_capitals", "word_chars"),
    }


def at_most(rejected: Column, of: Column, rate: float) -> Column:
    """Exact binomial probability of at most ``rejected`` of ``of`` events at ``rate``; 1 from the mean on."""
    first = of * F.log1p(F.lit(-rate))
    start = F.struct(first.cast("double").alias("log"), F.exp(first).cast("double").alias("sum"))

    def add(state: Column, i: Column) -> Column:
        log = state["log"] + F.log((of - i + 1) / i * F.lit(rate / (1 - rate)))
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("bigint"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.when(rejected >= of * rate, F.lit(1.0)).otherwise(F.aggregate(steps, start, add)["sum"])


def certified_cutoffs(good: DataFrame, limit: float = LIMIT, doubt: float = DOUBT) -> DataFrame:
    """For each stratum a map from rule to its cutoff; ``good`` has the measures of good documents."""
    rules = shares()
    strata = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy()) * len(rules))
    steps = F.array(*(F.struct(F.lit(i).alias("step"), F.lit(c).alias("cutoff")) for i, c in enumerate(LADDER)))
    values = good.select("stratum", F.explode(F.map_from_arrays(F.array(*map(F.lit, rules)), F.array(*rules.values()))).alias("rule", "share"))
    # the loosest candidate that rejects a document; all stricter ones do too
    met = values.withColumn("step", F.size(F.filter(steps, lambda s: F.col("share") < s.cutoff)))
    counts = met.groupBy("stratum", "rule", "step").agg(F.count(F.lit(1)).alias("rejected"))
    ladder = strata.select("stratum", "n", "tests", F.explode(F.array(*map(F.lit, rules))).alias("rule")).select("*", F.inline(steps))
    upward = Window.partitionBy("stratum", "rule").orderBy("step")
    tried = ladder.join(counts, ["stratum", "rule", "step"], "left").withColumn("rejected", F.sum(F.coalesce("rejected", F.lit(0))).over(upward))
    passed = at_most(F.col("rejected"), F.col("n"), limit / len(rules)) <= F.lit(doubt) / F.col("tests")
    sound = tried.withColumn("passed", F.min(passed).over(upward)).where("passed")
    best = sound.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """For each row: id, the measures, base_failed, rejected_by (rules) and kept.

    ``labels`` has ids and a label that is 1 for good documents; null and other labels are left out.
    Documents with fewer than 50 words, or more than half of them repeated, fail before the rules.
    """
    measured = materialize(measures(docs, id_column, text, stratum), "text-measures")
    good = labels.where(F.col(label) == 1).select(F.col(id_column).alias("id")).distinct()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    cutoffs = certified_cutoffs(measured.where(~failed).join(good, "id", "left_semi"))
    broken = F.array_compact(F.array(*(F.when(share >= F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule)) for rule, share in shares().items())))
    return (
        measured.join(F.broadcast(cutoffs), "stratum", "left")  # one row for each stratum with hundreds of labels
        .withColumns({"base_failed": failed, "rejected_by": broken})
        .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
        .withColumnRenamed("id", id_column)
        .drop("cutoffs")
    )

"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a fixed random order, served again from the start when
it runs out, up to a number of rounds. A document's virtual finish time is the source's words up to
and including it, divided by the source's weight. Serving all queues by finish time until the budget
of words is spent gives every source its weighted share at any point of the mix. The end of the mix
falls inside one document of each source; that one is served if at least half of it lies before the end.

No source passes through one task: documents are dealt into (source, slice of the random order)
groups, whose sums give each document's place in its queue.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fidelis.llm.text import fresh_name, word_count
from fidelis.operators.materialize import materialize

DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)
#: Documents of a source that are put in order in one task, about.
SLICE_ROWS = 20_000
#: A mix of at most so many sources is applied to the documents by a broadcast of one row a source.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, rounds: int = 3) -> DataFrame:
    """For each source: source_size, weight, rows and target, the words it should give to the mix.

    ``sizes`` has columns source and size. Sources ordered by code point, null last, take the
    weights in turn. Together the targets are the size of all documents; a target above ``rounds``
    times its source's size stops there, and the other sources share the rest by weight.
    """
    given = F.array(*map(F.lit, map(float, weights)))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    return (
        totals.withColumn("weight", F.get(given, (place % len(weights)).cast("int")))
        .withColumn("limit", F.col("source_size") * float(rounds))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("full", F.col("limit") / F.col("weight") <= F.col("level"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("level")))
        .select("source", "source_size", "rows", "weight", "target")
    )


class FairMix:
    """The mix of ``docs`` by source: how often each document is served, and when.

    ``docs`` needs an id, a text and a source column; a null text has no words. The random order
    depends on the ids and ``seed`` alone, so reruns agree. Rows with the same id and source are
    served alike. An empty table gives an empty mix; the documents of a source without words take none.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] = DEFAULT_WEIGHTS,
        rounds: int = 3,
        seed: int = 17,
        id_column: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ):
        self.rounds, self.seed, self.id_column, self.source = rounds, seed, id_column, source
        self.sizes = materialize(
            docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"), self._order(F.col(id_column)).alias("order")),
            "mix-sizes",
        )
        self.targets = materialize(source_targets(self.sizes, weights, rounds), "mix-targets")
        found = self.targets.agg(F.max("rows"), F.sum("source_size"), F.max(F.col("target") / F.col("weight")), F.count(F.lit(1)), F.sum("rows")).first()
        self.slices = 1 << max(0, math.ceil(math.log2((found[0] or 1) / SLICE_ROWS)))
        self.budget, self.level, self.sources, rows = found[1] or 0, found[2] or 0.0, found[3], found[4] or 0
        self.queue = materialize(self._queue(), "mix-queue")
        self.end = self._end(max(256, rows // SLICE_ROWS))

    def _order(self, doc_id: Column) -> Column:
        """A random place from 0 to 1 in the source's queue."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), doc_id), 11) / float(1 << 53)

    def _targets(self) -> DataFrame:
        of_source = self.targets.withColumnRenamed("source", "of_source")
        return F.broadcast(of_source) if self.sources <= BROADCAST_SOURCES else of_source

    def _queue(self) -> DataFrame:
        """Each document with the words of its source up to and including it, in column place."""
        sliced = self.sizes.withColumn("slice", F.floor(F.col("order") * self.slices))
        sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
        earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        starts = sums.select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
        within = Window.partitionBy("source", "slice").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, 0)
        placed = sliced.withColumn("within", F.sum("size").over(within))
        same = F.col("source").eqNullSafe(F.col("of_source"))
        return (
            placed.join(starts, same & (F.col("slice") == F.col("of_slice")))
            .withColumn("place", F.col("start") + F.col("within"))
            .drop("of_source", "of_slice", "start", "within", "slice")
            .join(self._targets().drop("rows"), same)
            .drop("of_source")
        )

    def served(self) -> DataFrame:
        """One row for each time that a document could be served, with its virtual finish time."""
        turns = self.queue.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(self.rounds - 1))))
        return turns.withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("place")) / F.col("weight"))

    def _end(self, spans: int) -> float:
        """The last finish time within the budget.

        Finish times are sorted by range: sums over spans of virtual time find the span in which
        the budget ends, and only that span is put in order.
        """
        if not self.budget:
            return math.inf
        span = F.least(F.floor(F.col("finish") * (spans / self.level)), F.lit(4 * spans))
        served = self.served().select("finish", "size", span.alias("span"))
        running = F.sum("size").over(Window.orderBy("span"))
        sums = served.groupBy("span").agg(F.sum("size").alias("size")).withColumn("until", running)
        cut = sums.where(F.col("until") > self.budget).orderBy("span").select("span", F.col("until") - F.col("size")).first()
        if cut is None:
            return math.inf
        within = F.sum("size").over(Window.orderBy("finish")) + cut[1]
        last = served.where(F.col("span") == cut[0]).groupBy("finish").agg(F.sum("size").alias("size")).withColumn("until", within)
        end = last.where(F.col("until") <= self.budget).agg(F.max("finish")).first()[0]
        return end if end is not None else math.nextafter(cut[0] * self.level / spans, 0)

    @staticmethod
    def _middle() -> Column:
        """The place of a document's middle in its queue."""
        return F.col("place") - F.col("size") / 2

    def shares(self) -> DataFrame:
        """For each document: id, size, source_size, target, times served, and taken, the words it gives."""
        finished = F.floor(F.try_divide(F.lit(self.end) * F.col("weight") - self._middle(), F.col("source_size"))) + 1
        times = F.lit(self.rounds) if math.isinf(self.end) else F.greatest(F.lit(0), F.least(F.lit(self.rounds), F.coalesce(finished, F.lit(0))))
        return self.queue.withColumn("times", times.cast("long")).select(
            F.col("id").alias(self.id_column), "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "times"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """``docs`` in the order of the mix, each as often as it is served, sorted over all files.

        A row's time is its place in the random order times the size of its source, its expected
        finish time. What each source serves in its last round ends at one place of that order, so
        the texts are matched with one row a source and move once, to their place in the mix.
        """
        words = F.lit(self.end if math.isfinite(self.end) else 0.0) * F.col("weight")
        full = F.lit(self.rounds) if math.isinf(self.end) else F.least(F.lit(self.rounds), F.coalesce(F.floor(F.try_divide(words, F.col("source_size"))), F.lit(0)))
        rest = words - F.col("full") * F.col("source_size")
        last = F.max(F.when(self._middle() <= rest, F.struct("order", "id")))
        ends = self.queue.withColumn("full", full).groupBy(F.col("source").alias("of_source"), "weight", "source_size", "full").agg(last.alias("last"))
        ends = ends.select(F.struct("of_source", "weight", "source_size", "full", "last").alias("mix_end"))
        ends = F.broadcast(ends) if self.sources <= BROADCAST_SOURCES else ends
        end, time = (fresh_name(docs.columns, n) for n in ("mix_end", "mix_time"))
        ends, order = ends.withColumnRenamed("mix_end", end), self._order(docs[self.id_column])
        more = F.coalesce((F.struct(order.alias("order"), docs[self.id_column].alias("id")) <= F.col(f"{end}.last")).cast("int"), F.lit(0))
        times = F.least(F.lit(self.rounds), F.coalesce(F.col(f"{end}.full"), F.lit(0)) + more).cast("int")
        turns = F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>")))
        return (
            docs.join(ends, docs[self.source].eqNullSafe(F.col(f"{end}.of_source")))
            .withColumn(time, turns)
            .withColumn(time, (F.col(time) + order) * F.col(f"{end}.source_size") / F.col(f"{end}.weight"))
            .repartitionByRange(F.col(time), F.col(self.id_column))
            .sortWithinPartitions(time, self.id_column)
            .select(docs.columns)
        )

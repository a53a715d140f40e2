"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.operators.materialize import materialize


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a, b): columns node and component, its smallest reachable node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked with its
    smallest neighbour, then its smaller ones. Either keeps the components and the number of links
    doesn't grow, so a hub's neighbours are never gathered; the smallest neighbour is found by
    partial aggregation. Each round is written out, which also cuts the lineage.
    """
    links = materialize(_smaller_second(links.select("a", "b")), "links")
    size = _fingerprint(links)
    while True:
        turned = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_smallest(turned).where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        links = _smaller_second(larger)
        joined = _with_smallest(links)
        links = materialize(_smaller_second(joined.select("b", "smallest").toDF("a", "b").unionByName(joined.select("a", "smallest").toDF("a", "b"))), "links")
        if (now := _fingerprint(links)) == size:
            break
        size = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _smaller_second(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` with the smallest of each a and its neighbours b."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("smallest"))
    return links.join(smallest, F.col("a") == F.col("node")).withColumn("smallest", F.least("a", "smallest")).drop("node")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

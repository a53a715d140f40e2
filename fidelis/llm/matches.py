"""Where a pattern matches in a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def found_in(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a Java pattern, as text."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def spans(text: Column, pattern: str) -> Column:
    """The matches as array<struct<start, end, found>>, in code points, the end exclusive.

    The text between the matches gives their places. Texts without a match are told apart first.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state.at + F.length(part.gap)
        end = begin + F.length(part.found)
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(F.struct(begin.alias("start"), end.alias("end"), part.found.alias("found")))).alias("spans"))

    parts = F.zip_with(F.split(text, pattern, -1), found_in(text, pattern), lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    located = F.aggregate(F.filter(parts, lambda p: p.found.isNotNull()), start, add).spans
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))

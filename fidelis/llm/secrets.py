"""Secrets in texts, with the parts of a credential linked where they occur together.

Three kinds of text are secrets by themselves: a value assigned to a password-like name (``assign``),
a cloud access key id (``access``) and a long run of hexadecimal digits (``hex``). A random-looking word
(``value``) is only a weak sign. It is reported if the two other parts of a credential, an identifier
of who signs in and an endpoint to sign in to, both lie within the same scope, :data:`SCOPE` characters
around it. Only documents with all three parts take part in that interval join, which a window over
each document's parts by place carries out without forming pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fidelis.llm.matches import spans
from fidelis.llm.text import text_or_empty

#: Secrets by themselves, in the order in which spans with the same start are listed.
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
#: Parts of a credential that say little alone.
VALUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"""AKIA[A-Z0-9]{16,}|((?i)user(name|_id)?|login|account|client_?id|access_?key(_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@=-]+"""
#: A scheme is short, so long runs of letters aren't read again from each of them.
ENDPOINT = r"""(?i)[a-z][a-z0-9+.-]{0,30}+://[a-z0-9.-]+|(host|server|endpoint|url)["']?\x20*[:=]\x20*["']?[a-z0-9.-]+"""
SCOPE = 300
KINDS = ("assign", "access", "hex", "value")

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _kind(found: Column, kind: int, keep=None) -> Column:
    kept = F.filter(found, keep) if keep else found
    return F.transform(kept, lambda s: F.struct(s.start.alias("start"), F.lit(kind).alias("kind"), s.end.alias("end")))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: id, base_spans and spans, arrays of (start, kind, end) in order.

    ``kind`` is a place in :data:`KINDS`; places are code points, the end exclusive. ``spans`` has the
    base spans and the linked values. A null text counts as empty and has none. Rows with a repeated id
    share their linked values only if their texts hold the same ones. Other columns are ignored.
    """
    content = text_or_empty(text)
    secret = F.concat(
        _kind(spans(content, ASSIGN), 0, lambda s: F.length(F.regexp_extract(s.found, ASSIGN, 2)) >= 6),
        _kind(spans(content, ACCESS), 1, lambda s: s.end - s.start >= 20),
        _kind(spans(content, HEX), 2),
    )
    # Without all three parts there is nothing to link, so most texts are searched for one of them only.
    parts = F.when(
        content.rlike(ENDPOINT) & content.rlike(IDENTIFIER) & content.rlike(VALUE),
        F.concat(_kind(spans(content, VALUE), 3), _kind(spans(content, IDENTIFIER), 4), _kind(spans(content, ENDPOINT), 5)),
    ).otherwise(F.array().cast(_SPANS))
    found = docs.select(F.col(id_column).alias("id"), F.array_sort(secret).cast(_SPANS).alias("base_spans"), parts.alias("parts"))
    return found.join(_linked(found), found["id"].eqNullSafe(F.col("of_id")), "left").select(
        F.col("id").alias(id_column), "base_spans", F.array_sort(F.concat("base_spans", F.coalesce("linked", F.array().cast(_SPANS)))).alias("spans")
    )


def _linked(found: DataFrame) -> DataFrame:
    """The values of each document that have an identifier and an endpoint in their scope and aren't secrets already."""
    parts = found.where(F.size("parts") > 0).select(F.col("id").alias("of_id"), "base_spans", F.explode("parts").alias("part"))
    scope = Window.partitionBy("of_id").orderBy("part.start").rangeBetween(-SCOPE, SCOPE)
    near = [F.count(F.when(F.col("part.kind") == kind, 1)).over(scope) > 0 for kind in (4, 5)]
    alone = ~F.exists("base_spans", lambda s: (s.start < F.col("part.end")) & (s.end > F.col("part.start")))
    linked = parts.withColumn("linked", near[0] & near[1]).where(F.col("linked") & (F.col("part.kind") == 3) & alone)
    return linked.groupBy("of_id").agg(F.collect_set("part").alias("linked"))


def listed(spans_column: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans_column, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def count_of(spans_column: str, kind: str) -> Column:
    """The number of spans of a kind."""
    return F.size(F.filter(spans_column, lambda s: s.kind == KINDS.index(kind))).cast("bigint")

"""Judging web addresses by rules and by a list of blocked ones.

Rules name a host and the start of a path; they hold for the host and its subdomains, and the longest
that fits an address decides. Addresses that no rule fits are looked up in the list. Both sides are
compared in a canonical form. The list is turned into a blocked Bloom filter: each address sets a few
bits within one 256-bit block, so a lookup reads one small row. Only addresses that may be listed go on
to an exact join with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.operators.materialize import materialize

#: Bits of the filter for each listed address; about one other address in a hundred passes.
BITS_PER_URL = 12
BITS_SET, WORDS = 6, 4
#: The filter has at most so many blocks (64 MB), so that it can be broadcast; for a list beyond
#: 44 million addresses more false positives go on to the exact join.
MOST_BLOCKS = 1 << 21
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*(?:&|$)"


@dataclass(frozen=True)
class Rule:
    """A verdict (allow or block) for addresses by ``place``, a host and the start of a path."""

    place: str
    verdict: str

    @property
    def host(self) -> str:
        return self.place.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.place.partition("/")[2]


#: Used where a job isn't given others.
DEFAULT_RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise(F.lit(""))


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question or number sign, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to a question or number sign."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, www., port 80 or 443, fragment, tracking
    parameters, or slash at the end. Null or no ``://`` gives an empty text, which is never listed."""
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    place = F.concat(F.regexp_replace(host(url), r"^www\.|:(?:80|443)$", ""), F.regexp_replace(path(url), "/+$", ""))
    return F.coalesce(F.concat(place, F.regexp_replace(query, "[?&]+$", "")), F.lit(""))


def longest_rule(host_column: Column, path_column: Column, rules: Sequence[Rule]) -> Column:
    """The place of the longest rule that fits, or null."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        own = (host_column == rule.host) | host_column.endswith(f".{rule.host}")
        choice = F.when(own & path_column.startswith(rule.path), F.lit(rule.place)).otherwise(choice)
    return choice


def _hashed(urls: DataFrame, url: str) -> DataFrame:
    """``urls`` with two hashes of a column, computed once for all bits that follow from them."""
    return urls.withColumns({"first_hash": F.xxhash64(url), "second_hash": F.xxhash64(F.lit("bits"), url)})


def _bits(blocks: int) -> dict[str, Column]:
    """The block of a hashed address and its bits in that block's words."""
    first, second = F.col("first_hash"), F.col("second_hash")
    places = [F.pmod(F.shiftrightunsigned(second, 8 * i), F.lit(64 * WORDS)).cast("int") for i in range(BITS_SET)]
    none = F.lit(0).cast("bigint")
    words = {}
    for w in range(WORDS):
        word = none
        for place in places:
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)
            word = word.bitwiseOR(F.when(F.floor(place / 64) == w, bit).otherwise(none))
        words[f"word_{w}"] = word
    return {"block": F.pmod(first, F.lit(blocks))} | words


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """The filter of the column ``url``: one row (block, word_0 to word_3) for each block with bits set."""
    return _hashed(urls, "url").select(*(c.alias(n) for n, c in _bits(blocks).items())).groupBy("block").agg(*(F.bit_or(f"word_{w}").alias(f"word_{w}") for w in range(WORDS)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, id_column: str = "page_id", url: str = "url") -> DataFrame:
    """For each row: id, host, path, rule and verdict (allow or block).

    ``listed`` has a column ``url`` of blocked addresses in any form; null ones and repeats do no harm.
    Rows without an address are allowed. Other columns are ignored.
    """
    blocked = materialize(listed.select(canonical(F.col("url")).alias("url")).where("url <> ''").distinct(), "listed-urls")
    blocks = min(MOST_BLOCKS, blocked.count() * BITS_PER_URL // (64 * WORDS) + 1)
    bloom = F.broadcast(bloom_filter(blocked, blocks).withColumnRenamed("block", "of_block"))

    placed = pages.select(F.col(id_column), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), canonical(F.col(url)).alias("canonical"))
    ruled = placed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    own = _hashed(ruled, "canonical").select(*ruled.columns, *(c.alias(f"own_{n}") for n, c in _bits(blocks).items()))
    found = own.join(bloom, F.col("own_block") == F.col("of_block"), "left")
    has_bits = F.lit(True)
    for w in range(WORDS):
        has_bits = has_bits & (F.col(f"own_word_{w}").bitwiseAND(F.col(f"word_{w}")) == F.col(f"own_word_{w}"))
    may_be_listed = F.col("rule").isNull() & F.coalesce(has_bits, F.lit(False))
    tested = found.select(*ruled.columns, may_be_listed.alias("maybe"))

    by_rule = F.lit(None).cast("string")
    for rule in rules:
        by_rule = F.when(F.col("rule") == rule.place, F.lit(rule.verdict)).otherwise(by_rule)
    exact = tested.where("maybe").join(blocked.select(F.col("url").alias("canonical"), F.lit("block").alias("listed")), "canonical", "left")
    return (
        tested.where("not maybe").withColumn("listed", F.lit(None).cast("string")).unionByName(exact)
        .select(id_column, "host", "path", "rule", F.coalesce(by_rule, F.col("listed"), F.lit("allow")).alias("verdict"))
    )

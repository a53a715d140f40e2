"""What the text operators share: the definition of a word, and text columns that may be null."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the space and the five ASCII control characters that are white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes of rows that go to a Python worker at once.
BATCH_BYTES = 4 << 20
#: What parts words.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def word_count(column: str | Column) -> Column:
    """Number of words as a long; 0 for a null or empty text."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("long")


def fresh_name(columns: list[str], name: str) -> str:
    """``name``, or ``name`` with underscores, so that it differs from every column whatever its case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def send_small_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python workers in batches of at most :data:`BATCH_BYTES`.

    A batch is held several times over, by the executor and by the worker. Texts are long, so the
    usual batches of 64 MB would take much of an executor's memory beside its heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


_HELD: dict[Hashable, Any] = {}


def held_by_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returns for ``key``, kept by this Python worker until it is asked for another key.

    Workers live on from stage to stage. One that encodes texts has no need of the examples and words that
    it scored them with before.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = build()
    return _HELD[key]

"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents. All but the last return the columns of the documents they got.
Stages work on every row and whole text: a null text counts as empty, an empty table gives an empty
result, and columns that a stage doesn't know pass through.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm import bpe, exact_dedup, jobs, mixing, near_duplicates, toxicity
from fidelis.llm.text import fresh_name, text_or_empty
from fidelis.operators.materialize import materialize
from fidelis.session import shared_dir
from fidelis.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, judged by the nearest labelled documents."""
    found = fresh_name(docs.columns, "toxicity")
    scored = toxicity.score_documents(docs, jobs.toxicity_index(spark, data_dir), into=found)
    return scored.where(F.col(f"{found}.score") < jobs.TOXIC_FROM).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id."""
    return exact_dedup.drop_copies(docs, jobs.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by shingles of five words."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed by weight: documents come in the order of the mix, up to three times."""
    return mixing.FairMix(docs).documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, checked by decoding them: round_trip tells whether the text came back.

    The ids are written in between, since a task that encodes and decodes at once keeps two Python workers.
    Beside them stands each text's digest, so that the texts aren't written once more.
    """
    tokens = jobs.tokenizer(spark)
    encoded = bpe.encode_documents(docs.select("doc_id", "source", "text"), tokens)
    encoded = materialize(encoded.select("doc_id", "source", "token_ids", _digest("text").alias("digest")), "token-ids")
    decoded = bpe.decode_documents(encoded, tokens, into="decoded")
    same = _digest("decoded") == F.col("digest")
    return decoded.select("doc_id", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", same.alias("round_trip"))


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(text), 256))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

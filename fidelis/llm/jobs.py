"""The corpus operators applied to the tables of a data folder.

Each job takes (spark, data_dir), works on all rows and whole texts of its table, and returns one
row per document or page.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm import alignment, bpe, exact_dedup, html_text, mixing, near_duplicates, packing, pseudonyms, quality, secrets, toxicity, vector_codes
from fidelis.llm.word_tokens import WordTokenizer
from fidelis.session import shared_dir
from fidelis.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXIC_FROM = 0.5


def tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """The byte-level BPE tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.Tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def new_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty digest index in the cluster's shared folder."""
    return exact_dedup.DigestIndex(spark, f"{shared_dir(spark)}/digest-index-{uuid.uuid4().hex}")


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that decoding them gives back."""
    tokens = tokenizer(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_documents(bpe.encode_documents(docs, tokens), tokens, into="decoded")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of four words."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document gives to a mix of all sources by weight."""
    return mixing.FairMix(read_table(spark, data_dir, "documents")).shares()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays for its text, found through a new digest index."""
    return exact_dedup.deduplicate(read_table(spark, data_dir, "documents"), new_index(spark))


def toxicity_index(spark: SparkSession, data_dir: str) -> toxicity.ExampleIndex:
    """An index of the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~toxicity.in_fold(F.col("doc_id")))
    return toxicity.fit(labels, read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, with the labelled documents nearest to it as evidence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_documents(docs, toxicity_index(spark, data_dir)).select(
        "doc_id",
        toxicity.in_fold(F.col("doc_id")).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxicity.evidence",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether it is kept, by cutoffs certified on the labelled documents."""
    judged = quality.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "rejected_by")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format.

    Whoever knows the key can undo them, so there is none by default: give one here or in the setting
    fidelis.pseudonym.key.
    """
    key = key or spark.conf.get("fidelis.pseudonym.key", None)
    if not key:
        raise ValueError("pseudonyms need a secret key: set fidelis.pseudonym.key")
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets: their number by kind, and the places as text."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    counts = [secrets.count_of("base_spans", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secrets.listed("base_spans"), 256).alias("base_sha256"), secrets.listed("spans").alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def vector_codes_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's code and error, with its label's total error and a digest of the codebooks."""
    found = vector_codes.encode_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    return vector_codes.with_group_error(found.rows).select("vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, folder: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where the pieces of every document lie in training sequences of ``capacity`` tokens."""
    tokenizer = WordTokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE))
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer, capacity)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), capacity)


def aligned_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common their pairs are in all of them."""
    paths = (os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_FILE, PIECE_MODEL_FILE))
    found = alignment.align_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", *alignment.FIGURES, digest.alias("groups_sha256"))

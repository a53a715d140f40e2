"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words and their first four to eight letters, each also as "used twice", so that inflected
and compound insults are met as well. Of these, the terms whose presence goes with the label are kept;
over them each labelled example is a TF-IDF vector in an inverted index. The index is cut into blocks
of examples and knows each term's largest weight in every block. For a document, these give an upper
bound on its cosine with any example of a block, so blocks are searched from the highest bound down
until none can hold a nearer example: the neighbours found are exact.

The neighbours vote with their cosine as weight. A monotone fit of the labels to the votes that the
examples get from each other turns votes into probabilities. A document without any of the terms has
no neighbour and gets the share of toxic ones among such examples.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.llm.cover_tree import joined_ranges
from fidelis.llm.text import held_by_worker, send_small_batches
from fidelis.operators.materialize import materialize

#: Labelled rows that the index is fitted on, at most; taken in the order of a hash of their ids.
MAX_EXAMPLES = 12_000
#: Terms kept, at most, and the least chi-square statistic of a term with the label.
MAX_TERMS, LEAST_CHI_SQUARE = 1_000, 40.0
NEIGHBOURS = 15
BLOCK = 64
PREFIXES = range(4, 9)
TWICE = "*2"
#: Words, and sets of terms with their scores, that a Python worker remembers.
REMEMBERED_WORDS, REMEMBERED_SCORES = 50_000, 10_000

_words = regex.compile(r"[^\W\d_]+").findall


def _terms_of_word(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in PREFIXES if n < len(word))]


def terms(text: str | None) -> list[str]:
    """The distinct terms of a text."""
    counts: Counter[str] = Counter()
    for word, n in Counter(_words((text or "").lower())).items():
        for term in _terms_of_word(word):
            counts[term] += n
    return [*counts, *(f"{t}{TWICE}" for t, n in counts.items() if n > 1)]


def _terms_column(text: Column) -> Column:
    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([terms(t.as_py()) for t in texts], pa.list_(pa.string()))

    return found(text)


@dataclass
class ExampleIndex:
    """Labelled examples as TF-IDF vectors over the chosen terms, in blocks, with their votes' calibration."""

    term_ids: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    #: For each term of each block (block * terms + term, ascending) the examples that have it, with its weight.
    postings: tuple[np.ndarray, np.ndarray, np.ndarray]
    block_max: np.ndarray
    base_rate: float
    votes: np.ndarray
    rates: np.ndarray

    @classmethod
    def build(cls, chosen: list[str], examples: list[tuple[int, int, list[str]]], others: int, toxic_others: int) -> ExampleIndex:
        """``examples`` are (id, label, chosen terms); ``others`` counts those without any, which have no vector."""
        term_ids = {t: i for i, t in enumerate(chosen)}
        examples = sorted(examples, key=lambda e: (sorted(term_ids[t] for t in e[2]), e[0]))  # alike ones share a block
        term = np.array([term_ids[t] for e in examples for t in e[2]], np.int64)
        row = np.repeat(np.arange(len(examples)), [len(e[2]) for e in examples])
        idf = np.log((1 + others + len(examples)) / (1 + np.bincount(term, minlength=len(chosen)))) + 1
        weight = idf[term] / np.sqrt(np.bincount(row, idf[term] ** 2, len(examples)))[row]
        block_max = np.zeros((-(-len(examples) // BLOCK), len(chosen)), np.float32)
        np.maximum.at(block_max, (row // BLOCK, term), weight)
        slot = row // BLOCK * len(chosen) + term
        order = np.argsort(slot, kind="stable")
        postings = slot[order], row[order].astype(np.int32), weight[order].astype(np.float32)
        index = cls(term_ids, idf, np.array([e[0] for e in examples], np.int64), np.array([e[1] for e in examples], float), postings, block_max, (toxic_others + 0.5) / (others + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
        votes = np.array([index.vote(example[2], row)[0] for row, example in enumerate(examples)])
        if len(votes):
            index.votes, index.rates = _monotone_fit(votes, index.labels)
        return index

    def _cosines(self, block: int, terms: np.ndarray, query: np.ndarray) -> np.ndarray:
        """The cosine of a query with every example of a block, from the postings of the query's terms."""
        slots, rows, weights = self.postings
        wanted = block * len(self.term_ids) + terms
        start, end = np.searchsorted(slots, wanted), np.searchsorted(slots, wanted, "right")
        at = joined_ranges(start, end)
        return np.bincount(rows[at] - block * BLOCK, weights[at] * np.repeat(query, end - start), BLOCK)

    def nearest(self, found: list[str], without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the nearest examples that share a term, nearest first; ties by row."""
        at = np.array([self.term_ids[t] for t in found])
        query = self.idf[at] / np.linalg.norm(self.idf[at])
        bounds = self.block_max[:, at] @ query
        rows, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(rows) == NEIGHBOURS and bounds[block] < cosines[-1] - 1e-6:
                break
            own = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.ids)))
            near = self._cosines(block, at, query)[: len(own)]
            rows, cosines = np.concatenate([rows, own]), np.concatenate([cosines, near])
            use = (cosines > 0) & (rows != without)
            rows, cosines = rows[use], cosines[use]
            best = np.lexsort((rows, -np.round(cosines, 6)))[:NEIGHBOURS]
            rows, cosines = rows[best], cosines[best]
        return rows, cosines

    def vote(self, found: list[str], without: int = -1) -> tuple[float, np.ndarray]:
        """The neighbours' labels weighted by cosine, with the base rate as one weak vote; the neighbours' ids."""
        rows, cosines = self.nearest(found, without)
        weak = 0.1
        return float((cosines @ self.labels[rows] + weak * self.base_rate) / (cosines.sum() + weak)), self.ids[rows]

    def score(self, found: list[str]) -> tuple[float, list[int]]:
        """Probability of the label and the ids of the examples that speak for it or against it."""
        if not found or not len(self.ids):
            return self.base_rate, []
        vote, ids = self.vote(found)
        return float(np.interp(vote, self.votes, self.rates)), ids.tolist()


def _monotone_fit(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising label rates over votes (pooling adjacent violators), each pool with half a row of either label."""
    order = np.argsort(votes, kind="stable")
    pools: list[list[float]] = []
    for vote, label in zip(votes[order], labels[order], strict=True):
        pools.append([label, 1.0, vote])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            label_sum, n, vote_sum = pools.pop()
            pools[-1] = [pools[-1][0] + label_sum, pools[-1][1] + n, pools[-1][2] + vote_sum]
    return np.array([p[2] / p[1] for p in pools]), np.maximum.accumulate([(p[0] + 0.5) / (p[1] + 1) for p in pools])


def fit(labelled: DataFrame, docs: DataFrame, label: str = "toxic", id_column: str = "doc_id", text: str = "text") -> ExampleIndex:
    """Fit an index on up to :data:`MAX_EXAMPLES` labelled rows of ``docs``.

    ``labelled`` has an id and a 0/1 label; rows where either is null are left out. The sample's size
    is bounded, so its terms' counts and its vectors are too, and only these reach the driver.
    """
    send_small_batches(docs.sparkSession)
    rows = labelled.select(F.col(id_column).cast("bigint").alias("id"), F.col(label).cast("int").alias("label")).dropna()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES)
    examples = materialize(
        docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id").select("id", "label", _terms_column(F.col("text")).alias("terms")),
        "labelled-terms",
    )
    sizes = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    toxic_terms = examples.where("label = 1").select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("toxic")).where("toxic >= 3")
    clean_terms = examples.where("label = 0").select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("clean"))
    n, positive = float(sizes[0]), float(sizes[1])
    both = toxic_terms.join(clean_terms, "term", "left").fillna(0, ["clean"])
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    gap = a * (n - positive) - b * positive
    chi_square = n * gap * gap / ((a + b) * F.lit(positive * (n - positive)) * F.greatest(n - a - b, F.lit(1.0)))
    chosen = [r[0] for r in both.where((gap > 0) & (chi_square >= LEAST_CHI_SQUARE)).orderBy(chi_square.desc(), "term").limit(MAX_TERMS).select("term").collect()] if 0 < positive < n else []
    found = examples.select("id", "label", F.array_intersect("terms", F.lit(chosen) if chosen else F.array().cast("array<string>")).alias("terms"))
    with_terms = [(r[0], r[1], r[2]) for r in found.where(F.size("terms") > 0).collect()]
    toxic_with = sum(e[1] for e in with_terms)
    return ExampleIndex.build(chosen, with_terms, int(n) - len(with_terms), int(positive) - toxic_with)


class _ChosenTerms(dict):
    """The chosen terms that a word has; remembers words."""

    def __init__(self, chosen: dict[str, int]):
        super().__init__()
        self.chosen = chosen

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        known = self.chosen
        found = self[word] = tuple(t for t in _terms_of_word(word) if t in known or t + TWICE in known)
        return found


def _remembered(shared) -> tuple[ExampleIndex, _ChosenTerms, dict[tuple[str, ...], tuple[float, list[int]]]]:
    """The broadcast index with what a worker has found out so far: the terms of words, the scores of terms."""
    return held_by_worker(shared, lambda: (shared.value, _ChosenTerms(shared.value.term_ids), {}))


def score_documents(docs: DataFrame, index: ExampleIndex, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into`` of score (0 to 1) and evidence, the ids of the nearest labelled examples.

    Every text is read whole; null and empty ones have no terms. The index is bounded by
    :data:`MAX_EXAMPLES` and :data:`MAX_TERMS` and is broadcast.
    """
    send_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score double, evidence array<bigint>>")
    def scored(texts: pa.Array) -> pa.Array:
        index, of_word, known = _remembered(shared)
        results = []
        for text in texts:
            counts: Counter[str] = Counter()
            for word in _words((text.as_py() or "").lower()):
                if own := of_word[word]:
                    counts.update(own)
            found = tuple(sorted(t for term, n in counts.items() for t in ((term, term + TWICE) if n > 1 else (term,)) if t in index.term_ids))
            if len(known) > REMEMBERED_SCORES:
                known.clear()
            if found not in known:
                known[found] = index.score(list(found))
            results.append(known[found])
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in results], pa.float64()), pa.array([r[1] for r in results], pa.list_(pa.int64()))], ["score", "evidence"]
        )

    return docs.withColumn(into, scored(F.col(text)))


def in_fold(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether the CRC-32 of the id as text falls in a fold; that fold is held out from fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold

"""Customer segmentation: z-scored recency, frequency and spend, k-means, named segments.

Scaling statistics are one global aggregate (a single row, broadcast).
k-means runs all of its starts side by side (see :mod:`fidelis.operators.kmeans`);
only sums per start and centre travel to the driver each round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.operators import kmeans
from fidelis.operators.joins import broadcast_if_small
from fidelis.operators.materialize import materialize
from fidelis.operators.quantiles import approx_quantiles, exact_quantiles

FEATURES = ["recency_days", "frequency", "total_spend"]
Z_FEATURES = ["z_recency", "z_frequency", "z_spend"]

# Reference segment centres in (recency_days, frequency, total_spend), by cluster number.
SEGMENT_CENTRES = {
    1: (10.0, 30.0, 5000.0),
    2: (30.0, 20.0, 800.0),
    3: (90.0, 3.0, 150.0),
    4: (700.0, 1.0, 40.0),
}

# Business names of clusters 1 to 4.
SEGMENT_NAMES = {1: "Premium", 2: "Frequent", 3: "Potential", 4: "Dormant"}


def feature_stats(features: DataFrame) -> DataFrame:
    """One row: mean and sample standard deviation of each feature over complete customers."""
    complete = features.dropna(subset=FEATURES)
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"_mean_{f}"), F.stddev_samp(f).alias(f"_sd_{f}")]
    return complete.agg(*aggs)


def _z(value: F.Column, f: str) -> F.Column:
    sd = F.col(f"_sd_{f}")
    return F.when(sd.isNotNull() & (sd != 0), (value - F.col(f"_mean_{f}")) / sd)


def scale_features(features: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """z-scores of recency, frequency and spend for customers with all three present."""
    stats = stats if stats is not None else feature_stats(features)
    complete = features.dropna(subset=FEATURES)
    joined = complete.crossJoin(F.broadcast(stats))
    return joined.select(
        "customer_id", *[_z(F.col(f).cast("double"), f).alias(z) for f, z in zip(FEATURES, Z_FEATURES)]
    )


@dataclass
class SegmentationModel:
    """Fitted centres with the scaling they were fitted on and, if they have any, their clusters' names.

    ``centres`` has a row per cluster: its number from 1 and the centre's coordinates, as in :func:`standardised_centres`.
    """

    centres: DataFrame
    stats: DataFrame
    cost: float | None = None
    names: DataFrame | None = None

    def save(self, folder: str) -> None:
        """Write all that scoring needs to a new ``folder``."""
        self.centres.write.parquet(f"{folder}/centres")
        self.stats.write.parquet(f"{folder}/scaling")
        if self.names:
            self.names.write.parquet(f"{folder}/names")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SegmentationModel:
        """A model with named clusters, as :meth:`save` wrote it."""
        centres, scaling, names = (spark.read.parquet(f"{folder}/{part}") for part in ("centres", "scaling", "names"))
        return cls(centres, scaling, names=names)

    def segments_of(self, features: DataFrame) -> DataFrame:
        """(customer_id, segment) of customers, new ones too, with all features present."""
        clustered = assign_clusters(scale_features(features, self.stats).dropna(subset=Z_FEATURES), self.centres)
        return clustered.join(F.broadcast(self.names), "cluster").select("customer_id", "segment")


#: Starts of the k-means fit, of which the best is kept: single starts often end in a poor local optimum.
SEEDS = (7, 11, 42, 101, 202, 303, 404, 505, 606, 707)


def kmeans_fit(scaled: DataFrame, k: int = 4, seeds: tuple[int, ...] = SEEDS) -> tuple[DataFrame, float]:
    """The best of several seeded k-means fits on the z-vectors: its centres (see :class:`SegmentationModel`) and cost."""
    found = kmeans.fit(scaled.dropna(subset=Z_FEATURES), Z_FEATURES, k, seeds)
    columns = ", ".join(f"c_{z} double" for z in Z_FEATURES)
    rows = [(i + 1, *centre) for i, centre in enumerate(found.centres)]
    return scaled.sparkSession.createDataFrame(rows, f"cluster int, {columns}"), found.cost


def kmeans_centres(scaled: DataFrame, centres: DataFrame) -> DataFrame:
    """Centre coordinates and sizes, as the mean z-vector of each cluster's customers."""
    assigned = assign_clusters(scaled.dropna(subset=Z_FEATURES), centres, keep=Z_FEATURES)
    return assigned.groupBy("cluster").agg(
        *[F.avg(z).alias(z) for z in Z_FEATURES], F.count(F.lit(1)).alias("customers")
    )


def standardised_centres(stats: DataFrame, centres: dict[int, tuple[float, float, float]] = SEGMENT_CENTRES) -> DataFrame:
    """Fixed centres in feature units, moved into z-space with ``stats``: (cluster, c_z...)."""
    spark = stats.sparkSession
    rows = [(c, *map(float, v)) for c, v in centres.items()]
    raw = spark.createDataFrame(rows, "cluster int, " + ", ".join(f"{f} double" for f in FEATURES))
    return raw.crossJoin(F.broadcast(stats)).select(
        "cluster", *[_z(F.col(f), f).alias(f"c_{z}") for f, z in zip(FEATURES, Z_FEATURES)]
    )


def assign_clusters(scaled: DataFrame, centres_z: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Nearest centre by Euclidean distance in z-space, with the columns ``keep``; ties go to the lower number.

    The centres (k rows) are gathered into one array column and broadcast,
    so each customer is scored in a single projection.
    """
    packed = centres_z.agg(
        F.array_sort(F.collect_list(F.struct("cluster", *[f"c_{z}" for z in Z_FEATURES]))).alias("_centres")
    )
    joined = scaled.crossJoin(F.broadcast(packed))
    dist = F.transform(
        "_centres",
        lambda c: F.struct(
            (
                F.pow(F.col("z_recency") - c["c_z_recency"], 2)
                + F.pow(F.col("z_frequency") - c["c_z_frequency"], 2)
                + F.pow(F.col("z_spend") - c["c_z_spend"], 2)
            ).alias("d"),
            c["cluster"].alias("cluster"),
        ),
    )
    best = F.array_min(dist)
    return joined.select("customer_id", best["cluster"].cast("int").alias("cluster"), *keep)


def label_segments(clustered: DataFrame, names: dict[int, str] = SEGMENT_NAMES) -> DataFrame:
    """Add the business ``segment`` name of each cluster number."""
    spark = clustered.sparkSession
    labels = spark.createDataFrame(list(names.items()), "cluster int, segment string")
    return clustered.join(broadcast_if_small(labels), "cluster", "left").select("customer_id", "cluster", "segment")


def name_clusters(features_by_cluster: DataFrame) -> DataFrame:
    """Segment names from cluster means: top spend Premium, then top recency Dormant,
    then higher frequency Frequent and the other Potential. Input: one row per
    cluster with mean recency_days, frequency and total_spend; exactly four rows."""
    rows = features_by_cluster.collect()
    remaining = {r["cluster"]: r for r in rows}
    names: dict[int, str] = {}
    if len(remaining) != 4:
        raise ValueError("naming needs exactly four clusters")
    premium = max(remaining.values(), key=lambda r: (r["total_spend"], -r["cluster"]))
    names[premium["cluster"]] = "Premium"
    del remaining[premium["cluster"]]
    dormant = max(remaining.values(), key=lambda r: (r["recency_days"], -r["cluster"]))
    names[dormant["cluster"]] = "Dormant"
    del remaining[dormant["cluster"]]
    a, b = sorted(remaining.values(), key=lambda r: (-r["frequency"], r["cluster"]))
    names[a["cluster"]] = "Frequent"
    names[b["cluster"]] = "Potential"
    spark = features_by_cluster.sparkSession
    return spark.createDataFrame(list(names.items()), "cluster int, segment string")


def customer_segmentation(features: DataFrame, seeds: tuple[int, ...] = SEEDS) -> tuple[DataFrame, SegmentationModel]:
    """Segment per complete customer, with features, and the fitted model.

    Returns (customer_id, segment, recency_days, frequency, total_spend, cltv)
    and the model with its scaling statistics.
    """
    features = materialize(features, "segment-features")
    stats = feature_stats(features)
    scaled = materialize(scale_features(features, stats), "segment-scaled")
    centres, cost = kmeans_fit(scaled, 4, seeds)
    clustered = assign_clusters(scaled, centres).join(features, "customer_id")
    means = clustered.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES])
    names = name_clusters(means)
    out = clustered.join(F.broadcast(names), "cluster").select("customer_id", "segment", *FEATURES, "cltv")
    return out, SegmentationModel(centres, stats, cost, names)


def segment_median_cltv(labelled: DataFrame, features: DataFrame) -> DataFrame:
    """Exact median CLTV per segment with customers; NULL when none is known."""
    rows = labelled.select("customer_id", "segment").join(features.select("customer_id", "cltv"), "customer_id", "left")
    present = rows.select("segment").distinct()
    med = exact_quantiles(rows, "cltv", {"median_cltv": 0.5}, ["segment"])
    return present.join(med, "segment", "left")


def approx_segment_median_cltv(labelled: DataFrame, features: DataFrame) -> DataFrame:
    """Sketch estimate of :func:`segment_median_cltv`."""
    rows = labelled.select("customer_id", "segment").join(features.select("customer_id", "cltv"), "customer_id", "left")
    med = approx_quantiles(rows, "cltv", {"median_cltv": 0.5}, ["segment"])
    return rows.select("segment").distinct().join(med, "segment", "left")


def segment_sizes(labelled: DataFrame) -> DataFrame:
    """Customers per segment and their share of all labelled customers, in percent at 1 place."""
    counts = labelled.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = labelled.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "segment", "customers", F.bround(F.col("customers") * 100.0 / F.col("_total"), 1).alias("share")
    )


def segment_points(labelled: DataFrame, features: DataFrame, lo: float = 0.0, hi: float = 1000.0) -> DataFrame:
    """Scatter points: recency, total spend and log frequency of customers with spend in ``[lo, hi]``."""
    rows = labelled.select("customer_id", "segment").join(features, "customer_id")
    return rows.filter(F.col("total_spend").between(lo, hi)).select(
        "customer_id", "segment", "recency_days", "total_spend", F.log(F.col("frequency")).alias("log_frequency")
    )


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Size and mean features of each named segment: the figures behind the names."""
    means = {"mean_recency": "recency_days", "mean_frequency": "frequency", "mean_spend": "total_spend", "mean_cltv": "cltv"}
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), *(F.avg(c).alias(name) for name, c in means.items()))


def segment_count_scan(features: DataFrame, ks: tuple[int, ...] = tuple(range(2, 11)), seeds: tuple[int, ...] = SEEDS) -> DataFrame:
    """How well each number of segments fits the customers: (k, within, explained, smallest, separation).

    ``within`` is the sum of squared distances to the own segment's mean and ``explained`` the share of all
    spread that it leaves out. ``separation`` is the mean of 1 - a / b over customers, with their distances a to the
    own and b to the nearest other mean. Numbers above that of distinct customers in z-space have no row.
    """
    features = materialize(features, "segment-features")
    scaled = materialize(scale_features(features, feature_stats(features)).dropna(subset=Z_FEATURES).select(*Z_FEATURES), "segment-scaled")
    distinct = scaled.distinct().limit(max(ks)).count()
    ks = tuple(k for k in ks if k <= distinct)
    spark, columns = features.sparkSession, "k int, within double, explained double, smallest bigint, separation double"
    if not ks:
        return spark.createDataFrame([], columns)
    fits = kmeans.fit_each(scaled, Z_FEATURES, ks, seeds)
    centres = F.broadcast(spark.createDataFrame([(k, fits[k].centres) for k in ks], "k int, centres array<array<double>>"))
    squared = F.transform("centres", lambda c: sum(F.pow(F.col(z) - c[i], 2) for i, z in enumerate(Z_FEATURES)))
    near = scaled.crossJoin(centres).select("k", squared.alias("far")).select("k", F.array_sort("far").alias("near"), F.array_position("far", F.array_min("far")).alias("own"))
    apart = 1 - F.sqrt(F.col("near")[0] / F.col("near")[1])
    sizes = near.groupBy("k", "own").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("near")[0]).alias("within"), F.sum(apart).alias("apart"))
    total = scaled.agg(sum(F.var_pop(z) for z in Z_FEATURES).alias("spread"))
    fitted = sizes.groupBy("k").agg(F.sum("within").alias("within"), F.min("n").alias("smallest"), F.sum("n").alias("n"), F.sum("apart").alias("apart"))
    explained = 1 - F.col("within") / (F.col("spread") * F.col("n"))
    return fitted.crossJoin(F.broadcast(total)).select("k", "within", explained.alias("explained"), "smallest", (F.col("apart") / F.col("n")).alias("separation"))


def rescore(fit_on: DataFrame, fit_as_of: str, later: DataFrame, later_as_of: str, folder: str) -> DataFrame:
    """Segments of two sets of features by one model, which is fitted on the first and kept in ``folder``.

    The later set is scored with the stored scaling, centres and names; nothing is fitted again. Returns one
    row per customer and set with its as-of date.
    """
    segmented, fitted = customer_segmentation(fit_on)
    fitted.save(folder)
    later = materialize(later, "later-features")
    scored = SegmentationModel.load(fit_on.sparkSession, folder).segments_of(later).join(later, "customer_id")
    sets = [df.select("customer_id", F.lit(day).cast("date").alias("as_of"), "segment", *FEATURES) for df, day in ((segmented, fit_as_of), (scored, later_as_of))]
    return sets[0].unionByName(sets[1])

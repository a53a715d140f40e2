"""Materialising an intermediate result to cut its lineage.

Multi-pass operators (exact quantiles, box plots, histograms) read their
input more than once. Instead of recomputing the upstream joins and windows
for every pass, they first write only the narrow columns they need as
parquet into the cluster's shared checkpoint folder and read that back. A
lost executor then costs at most the stage that reads the written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fidelis.session import shared_dir


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/fidelis-stages/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

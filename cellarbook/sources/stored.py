"""Intermediate results on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellarbook.session import new_run_id, shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage, so later steps neither repeat the work nor depend on
    executors that may be lost.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stored-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

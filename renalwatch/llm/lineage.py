"""Cutting a plan's lineage in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from renalwatch.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later stages read the stored rows, so neither a second use nor a lost
    executor computes them again.
    """
    spark = df.sparkSession
    if not spark.conf.get("spark.checkpoint.dir", None):
        work_dir(spark)
    return df.checkpoint()

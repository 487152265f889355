"""Reading the input tables of a job from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.session import ship_package


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (and make the package importable in Python workers)."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))

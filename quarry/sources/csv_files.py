"""Single-file CSV reports: written in order, read back with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` (already sorted) as one CSV file with a header, replacing earlier output.

    ``coalesce(1)`` after a global sort concatenates the sorted partitions in
    order without another shuffle.
    """
    (df.coalesce(1).write.mode("overwrite").option("header", True)
     .option("quoteAll", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def number_rows(df: DataFrame) -> DataFrame:
    """Add a 1-based ``line`` column in read order.

    Each partition's rows are numbered locally from the monotonically
    increasing id; a tiny per-partition count table gives the offsets.
    """
    tagged = df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = counts.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__off"))
    numbered = tagged.join(F.broadcast(offsets), "__pid")
    return numbered.withColumn("line", (F.col("__off") + F.col("__local") + 1).cast("int")).drop(
        "__pid", "__local", "__off")


def read_csv_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV written by ``write_single_csv`` as strings, with 1-based data line numbers."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)
    return number_rows(df).select("line", *columns)

"""Reading the location catalog from its text files, line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxrisk.session import checkpoint


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the catalog files under ``path``: line_id, file_name,
    line_no and line.

    Lines are numbered from 1 within their file, and by ``line_id`` over all
    files in order of name. Large files are read in parallel splits: a line's
    number is its place in its split plus the lines of the splits before. A
    folder ``file_name=NAME`` names the file in it; otherwise its own name counts.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name").cast("string") if "file_name" in text.columns else F.col("_metadata.file_name")
    lines = checkpoint(text.select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.orderBy("file_name", "split").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", "first", *[
        F.coalesce(F.sum("lines").over(w), F.lit(0)).alias(n) for n, w in (("earlier", earlier), ("above", above))])
    place = F.col("place") - F.col("first") + 1
    return lines.join(starts, ["file_name", "split"]).select(
        (place + F.col("earlier")).alias("line_id"), "file_name", (place + F.col("above")).cast("int").alias("line_no"), "line")

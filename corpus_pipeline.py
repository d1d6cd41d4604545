"""Prepares a text corpus for training, stage by stage.

Each stage takes all that the one before it kept: texts of no known language
go, one text of each group of near duplicates stays, texts that hold benchmark
items go, personal data is masked, and what is left is packed into sequences.
Every stage's output is written to the session's shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrisk.llm import contamination, language, packing, privacy, similar
from wxrisk.llm.storage import stored
from wxrisk.llm.tokens import default_ranks

#: A text whose likeliest language has a lower chance is in none.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in one of the labelled languages."""
    judged = language.predicted(docs, language.learned(docs, F.lit(True)))
    kept = judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, with the smallest id there is.

    Rows are told apart by id and text, as ids may be missing or stand for
    several texts. Blank texts are nobody's duplicates and stay.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    blank = ~F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    written = keyed.where(~blank)
    groups = stored(similar.near_duplicates(written.select(F.col("row_key").alias("doc_id"), "text")), "groups-of-duplicates")
    ids = written.select("row_key", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).getField("row_key")
    kept = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct().join(ids, "row_key").groupBy("component_id").agg(first.alias("row_key"))
    rows = written.join(kept.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return rows.unionByName(keyed.where(blank)).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return contamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data; every document stays."""
    return privacy.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.packed(docs, default_ranks())


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

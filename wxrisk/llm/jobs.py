"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)``.

Each applies one operator of this package, with the parameters a production
run would use, to the whole of the table it is for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrisk.llm import contamination, language, packing, privacy, quality, repeats, scoring, sharding, similar, urls, whitening
from wxrisk.llm.tokens import default_ranks

#: Sites to block or allow, with their subdomains; the longest rule that fits wins.
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents say nearly the same, so that one of each group can stay."""
    return similar.near_duplicates(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages' URLs a crawl should keep or skip."""
    return urls.judged(_table(spark, tables_dir, "pages"), "page_id", urls.site_rules(spark, SITE_RULES), urls.general_rules(spark))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed(_table(spark, tables_dir, "documents"), default_ranks())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document on 40 shards, and after one more joins."""
    root = sharding.tree(regions=2, racks=4, shards=5)
    return sharding.shards(_table(spark, tables_dir, "documents"), root, sharding.joined(root, 40))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the documents hold personal data."""
    return privacy.personal_data(_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identified(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return contamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are prose worth training on."""
    return quality.judged(_table(spark, tables_dir, "documents"), quality.default_model())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without the long passages that occur more than once."""
    return repeats.without_repeats(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place along the four main components."""
    rows = whitening.whitened(_table(spark, tables_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, going by labelled ones."""
    return scoring.judged(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))

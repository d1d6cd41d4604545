"""Answering city lookups continuously against the current risk snapshot.

A stream-static left join: each arriving lookup meets the static snapshot
(one row per city) and the answer is appended to a Parquet table. The file
sink and the checkpoint together make the output exactly once: after a
restart, no lookup is answered twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wxrisk.operators.lookups import answer_lookups
from wxrisk.schemas import CITY_LOOKUPS, LOOKUP_ANSWER
from wxrisk.streaming.landing import file_stream


def lookup_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, CITY_LOOKUPS, source, max_files)


def start_lookup_answers(lookups: DataFrame, snapshot: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    answers = answer_lookups(lookups, snapshot)
    writer = (
        answers.writeStream.outputMode("append").format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(LOOKUP_ANSWER).parquet(output)

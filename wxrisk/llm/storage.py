"""Intermediate tables of the corpus jobs, and what goes into their shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.session import fresh_dir

#: Bits of the filter that keeps most unwanted texts out of a shuffle. It bounds
#: the broadcast to one row for 64 bits; a fuller filter lets more texts through.
FILTER_BITS = 1 << 24


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into the session's shared folder and read
    it from there: later steps neither recompute it nor depend on the
    executors that made it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bits(documents: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``documents`` with the place of their key in the filter, and the filter of ``wanted``."""
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word, place = F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")
    own = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = wanted.groupBy(word.alias("word")).agg(F.bit_or(own).alias("held"))
    return documents.withColumns({"word": word, "place": place}), F.broadcast(words)


def perhaps_in(documents: DataFrame, wanted: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` whose key is in ``wanted``, and a few others."""
    rows, words = _bits(documents, wanted, key)
    return rows.join(words, "word").where(F.getbit("held", "place") == 1).select(*documents.columns)


def surely_not_in(documents: DataFrame, wanted: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` that ``perhaps_in`` leaves out."""
    rows, words = _bits(documents, wanted, key)
    return rows.join(words, "word", "left").where(F.coalesce(F.getbit("held", "place"), F.lit(0)) == 0).select(*documents.columns)

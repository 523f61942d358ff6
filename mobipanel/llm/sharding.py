"""Dealing documents into shards by jump consistent hashing.

The shard follows from the key and the number of shards alone, without a ring
or any other table.  When a shard is appended, only the share of keys that
belongs there moves, and all of it moves into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.llm.storage import stored

SHARDS = 40
# Bytes that a stored record takes besides its text.
RECORD_OVERHEAD = 16
_ROW_BITS = 33


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit key."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    open_ = np.arange(len(state))
    jump = np.zeros(len(state), np.int64)
    while len(open_):
        shard[open_] = jump
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        jump = ((jump + 1) * (float(1 << 31) / ((state >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        more = jump < shards
        open_, state, jump = open_[more], state[more], jump[more]
    return shard.astype(np.int32)


def shard_of(key: Column | str, shards: int) -> Column:
    """Column with the shard of ``key`` (any type; all null keys share one shard)."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return jump(F.xxhash64(key))


def deal(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, and ``grown_shard``: the shard if there were one more.

    Columns of those names are replaced.  Rows of equal keys, repeated rows
    among them, go to one shard.  No row moves between tasks.
    """
    return docs.withColumns({"shard": shard_of(key, shards), "grown_shard": shard_of(key, shards + 1)})


def with_slots(rows: DataFrame, group: str = "shard") -> DataFrame:
    """Number the rows of each group from 0 without gaps, as ``slot``.

    The rows are stored once with their place in the partition that wrote them.
    A group is numbered in each of these parts by itself, so a task sorts no
    more of a group than one part holds; the parts' row counts give the offsets.
    """
    # The caller's columns travel as one, so that none can clash with those used here.
    rows = rows.drop("slot").select(F.struct("*").alias("row"), F.col(group).alias("group"), F.monotonically_increasing_id().alias("place"))
    rows = stored(rows, "slots").withColumn("part", F.shiftright("place", _ROW_BITS))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("group", "part").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("group").alias("of"), F.col("part").alias("of_part"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("group", "part").orderBy("place")) - 1
    numbered = rows.withColumn("inside", inside).join(offsets, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    return numbered.select("row.*", (F.col("offset") + F.col("inside")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with its stored size and checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    digests = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"))
    return with_slots(deal(digests)).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

"""A training corpus from raw documents, in five stages.

Each stage takes what the one before kept, does its work on all of it and gives
rows with the columns of ``documents``; the last adds the shard.  Stages are
written as Parquet and read again, so no stage repeats the work of another.  A
run that was stopped goes on after its last finished stage, if its tables are
still the same; any other run starts anew and replaces what the last one left.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from mobipanel.llm import decontamination, mixing, quality, sharding, shingle_join
from mobipanel.sources.storage import file_list, job_folder, read_text, store_and_reread, write_text
from mobipanel.sources.tables import read_table, table_path


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shingle_join.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.take(docs, mixing.mix_sources(docs))


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sharding.deal(docs)


STAGES = [
    ("quality", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = job_folder(spark, "corpus", sf_dir)
    progress, source = f"{folder}/progress", file_list(spark, [table_path(sf_dir, t) for t in ("documents", "labels", "benchmark")])
    made_from = hashlib.sha256(repr(source).encode()).hexdigest()
    last, _, done = (read_text(spark, progress) or "").partition(" ")
    done = int(done) % len(STAGES) if last == made_from else 0
    docs = read_table(spark, f"{folder}/{done - 1}" if done else table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES[done:], done):
        docs = store_and_reread(stage(spark, docs, sf_dir), f"{folder}/{number}")
        write_text(spark, progress, f"{made_from} {number + 1}")
    return docs

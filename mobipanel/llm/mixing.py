"""Mixing sources to target weights by cube-method balanced sampling.

A source whose target is r times its size keeps each document floor(r) times
and once more with probability r - floor(r).  Which documents get the extra copy
is drawn by the cube method: probabilities move along directions that change
neither their sum nor the sum of probability times size, until all but a few
are 0 or 1.  So the drawn documents match the target both in number and in
words, and only those last few have to be rounded.

Documents are drawn in blocks of bounded size, so a source of any size spreads
over many tasks; what each block leaves open meets in the next round.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.llm.storage import stored
from mobipanel.llm.words import WORD_PATTERN

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
# Documents that one task balances at a time.
BLOCK_DOCS = 4096
SEED = 7
_SURE = 1e-9
# Units of a source that the last round decides together.
_LANDING = 12


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share the size of all sources by weight.

    ``sources`` has one row per source: ``source``, ``source_size``.  In
    ascending order, null last, the sources take the ``weights`` in turn.  A
    target above ``max_repeats`` times its source's size is cut to that, and the
    excess is shared among the others by weight until none is above.  Adds
    ``target``.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    ranked = sources.withColumns({"_weight": weight, "_cap": cap}).withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    # Sources reach their cap in the order of cap / weight: at each, what is
    # left for it and all later ones gives the share per unit of weight.
    before = Window.orderBy("_ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weights_left = F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    shared = ranked.withColumn("_share", left / weights_left)
    fits = F.when(F.col("_share") <= F.col("_ratio"), F.struct("_ratio", "_share"))
    share = F.coalesce(F.min(fits).over(everyone)["_share"], F.max("_ratio").over(everyone))
    return shared.withColumn("target", F.least("_cap", share * F.col("_weight"))).drop("_weight", "_cap", "_ratio", "_share")


def fly(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """The cube method's flight: move ``chances`` until at most two lie between
    0 and 1, keeping their sum and their sum weighted by ``sizes``."""
    chances = chances.astype(float).tolist()
    sizes = sizes.astype(float).tolist()
    draws = iter(random.random(2 * len(chances) + 8).tolist())
    open_: list[int] = []
    for i in range(len(chances)):
        if not _SURE < chances[i] < 1 - _SURE:
            chances[i] = float(round(chances[i]))
            continue
        open_.append(i)
        while len(open_) == 3:
            a, b, c = open_
            step = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if step == (0.0, 0.0, 0.0):
                step = (1.0, -1.0, 0.0)
            up = min((1 - chances[k]) / s if s > 0 else chances[k] / -s for k, s in zip(open_, step) if s)
            down = min(chances[k] / s if s > 0 else (1 - chances[k]) / -s for k, s in zip(open_, step) if s)
            move = up if next(draws, 0.5) * (up + down) < down else -down
            for k, s in zip((a, b, c), step):
                chances[k] += move * s
                if not _SURE < chances[k] < 1 - _SURE:
                    chances[k] = float(round(chances[k]))
            open_ = [k for k in open_ if 0.0 < chances[k] < 1.0]
    return np.array(chances)


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few open ``chances`` so that the words kept change least, and
    among equal choices the number of documents."""
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    choices = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_)) & 1).astype(float)
    words = np.abs((choices - chances[open_]) @ sizes[open_])
    docs = np.abs((choices - chances[open_]).sum(axis=1))
    chances = chances.copy()
    chances[open_] = choices[np.lexsort((docs, words.round(6)))[0]]
    return chances


def settle(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Decide all units: a flight for all but a few of every size, which then
    land together with what the flight left open."""
    held = np.unique(np.linspace(0, len(chances) - 1, _LANDING).astype(int)) if len(chances) else []
    flying = np.ones(len(chances), bool)
    flying[held] = False
    chances = chances.copy()
    chances[flying] = fly(chances[flying], sizes[flying], random)
    chances[held] = np.where(np.abs(chances[held] - 0.5) < 0.5 - _SURE, chances[held], chances[held].round())
    return land(chances, sizes)


def draw(units: DataFrame, largest: int, seed: int = SEED) -> DataFrame:
    """Decide every unit: ``chance`` becomes 0 or 1.

    ``units`` has ``source``, ``doc_id``, ``size``, ``chance``; ``largest`` is
    the number of units of the largest source and fixes the number of rounds.
    """
    def balance(last: bool):
        def block(rows: pd.DataFrame) -> pd.DataFrame:
            # Large documents first, so that the open ones at the end are small.
            rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
            sizes = rows["size"].to_numpy(float)
            start = [seed, len(rows), int(rows["size"].sum()) & 0xFFFFFFFF, zlib.crc32(str(rows["doc_id"].iloc[0]).encode())]
            return rows.assign(chance=(settle if last else fly)(rows["chance"].to_numpy(float), sizes, np.random.default_rng(start)))
        return block

    columns, kind = units.columns, units.schema["doc_id"].dataType
    # Ids travel as text: pandas would round large numbers in a column with a null.
    decided, open_ = None, units.withColumn("doc_id", F.col("doc_id").cast("string"))
    while True:
        blocks = -(-largest // BLOCK_DOCS)
        placed = open_.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit(blocks)), F.lit(max(1, blocks))))
        done = placed.groupBy("source", "_block").applyInPandas(balance(blocks <= 1), placed.schema).select(*columns)
        if blocks <= 1:
            done = done if decided is None else decided.unionByName(done)
            return done.withColumn("doc_id", F.col("doc_id").cast(kind))
        done = stored(done, "mixing round")
        sure = done.where("chance in (0, 1)")
        decided = sure if decided is None else decided.unionByName(sure)
        open_, largest = done.where("chance not in (0, 1)"), 2 * blocks


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document: one row per source and doc_id.

    Returns ``doc_id``, ``source``, ``size`` (words, 0 for a null text),
    ``source_size``, ``target`` and ``copies``, at most ``max_repeats`` rounded up.
    Rows that repeat a source and doc_id are one unit with their sizes summed.
    Null sources are a source of their own; documents without words add nothing
    and follow their source's rate.  The same rows give the same mix.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
    units = stored(sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), "document sizes")
    totals = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_units"))
    totals = stored(targets(totals, weights, max_repeats), "source targets")
    largest = totals.agg(F.max("_units")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    rates = totals.select(F.col("source").alias("_source"), "source_size", "target", F.floor(rate).alias("_whole"), (rate - F.floor(rate)).alias("_part"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    chances = units.join(rates, same).select("source", "doc_id", "size", F.col("_part").alias("chance"))
    drawn = draw(chances, largest)
    return drawn.join(rates, same).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("_whole") + F.col("chance").cast("long")).alias("copies"))


def take(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``copies`` says."""
    decided = copies.where("copies > 0").select(F.col("source").alias("_source"), F.col("doc_id").alias("_doc_id"), F.col("copies").alias("_copies"))
    rows = docs.select(F.struct("*").alias("row"))
    kept = rows.join(decided, F.col("row.source").eqNullSafe(F.col("_source")) & F.col("row.doc_id").eqNullSafe(F.col("_doc_id")))
    return kept.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")

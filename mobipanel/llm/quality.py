"""Scoring text quality with a generalised additive model.

A document is described by a few measures of its bytes and words.  Boosting
goes through the measures in turn and adds a shallow tree over each one's bins;
the trees of a measure add up to one lookup table.  Tables over pairs of
measures then take up what single ones cannot explain.  A score is a sum of
looked-up values, so every decision can be read from the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.llm.words import raw_bytes, slices, split_words

# Labelled documents that a model is fitted on, at most; they are drawn by the
# hash of their id, and their measures (not their texts) go to the driver.
FIT_DOCS = 20_000
THRESHOLD = 0.3

MEASURES = [
    "log_bytes", "word_bytes", "upper", "digits", "punctuation", "symbols", "bars", "not_ascii",
    "repeated_words", "marked_words", "line_words", "long_words",
]
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "punctuation": b".,;:!?'\"()-", "symbols": b"#$%&*+/<=>@\\^_`{}~[]", "bars": b"|", "lines": b"\n", "not_ascii": bytes(range(128, 256))}
_CLASS = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(_CLASSES.values(), 1):
    _CLASS[list(_bytes)] = _number


def measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text; a null or empty text has zeros."""
    data, starts = raw_bytes(texts)
    count = len(starts) - 1
    size = np.diff(starts)
    owner = np.repeat(np.arange(count, dtype=np.int64) * 8, size)
    found = np.bincount(owner + _CLASS[data], minlength=count * 8).reshape(count, 8)
    classes = {name: found[:, k] for k, name in enumerate(_CLASSES, 1)}
    words = split_words(texts)
    n = np.diff(words.first)
    hashes, lengths = words.hashes(), words.lengths()
    again = np.append(False, hashes[1:] == hashes[:-1])
    again[words.first[:-1][n > 0]] = False
    last = words.letters[words.starts[1:] - 1] if len(lengths) else np.zeros(0, np.uint8)
    marked = np.isin(_CLASS[last], (3, 4, 5)) & ~np.isin(last, list(b".,"))

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags))
        return total[words.first[1:]] - total[words.first[:-1]]

    letters, some = np.maximum(size, 1), np.maximum(n, 1)
    return np.column_stack([
        np.log1p(size), per_text(lengths) / some,
        *(classes[c] / letters for c in ("upper", "digits", "punctuation", "symbols", "bars", "not_ascii")),
        per_text(again) / some, per_text(marked) / some, n / (classes["lines"] + 1), per_text(lengths > 12) / some,
    ]).astype(np.float64)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """A shallow tree over a grid of bins: the value of each cell, and how much
    the cuts gain.  ``slope`` and ``weight`` are sums of the loss's derivatives."""
    def worth(s, w):
        return s * s / (w + 1.0)

    s, w = slope.sum(), weight.sum()
    best = (1e-6, 0, 0)
    if depth:
        for axis in (0, 1):
            left_s = slope.sum(axis=1 - axis).cumsum()[:-1]
            left_w = weight.sum(axis=1 - axis).cumsum()[:-1]
            if len(left_s):
                gain = worth(left_s, left_w) + worth(s - left_s, w - left_w) - worth(s, w)
                at = int(gain.argmax())
                best = max(best, (float(gain[at]), axis, at + 1))
    gain, axis, at = best
    if not at:
        return np.full(slope.shape, -s / (w + 1.0)), 0.0
    parts = [_tree(a, b, depth - 1) for a, b in zip(np.split(slope, [at], axis), np.split(weight, [at], axis), strict=True)]
    return np.concatenate([p[0] for p in parts], axis), gain + sum(p[1] for p in parts)


@dataclass
class AdditiveModel:
    """edges: of each measure's bins; tables: (measure, other measure or -1,
    value of each bin or pair of bins)."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total = np.full(len(x), self.intercept)
        if self.tables:
            bins = self.bins(x)
            for a, b, table in self.tables:
                total += table[bins[:, a], bins[:, b] if b >= 0 else 0]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, bins: int = 24, rounds: int = 40, pairs: int = 5, rate: float = 0.3) -> AdditiveModel:
    """Fit the tables to labels 0 and 1; without rows every score is 0.5."""
    if not len(y):
        return AdditiveModel()
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    model = AdditiveModel(float(np.log(share / (1 - share))), [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T])
    binned = model.bins(x)
    shape = [len(e) + 1 for e in model.edges]
    total = np.full(len(y), model.intercept)

    def grown(a: int, b: int) -> tuple[np.ndarray, float]:
        p = 1 / (1 + np.exp(-total))
        size = (shape[a], shape[b] if b >= 0 else 1)
        cell = binned[:, a] * size[1] + (binned[:, b] if b >= 0 else 0)
        sums = [np.bincount(cell, w, size[0] * size[1]).reshape(size) for w in (p - y, p * (1 - p))]
        return _tree(*sums, depth=2)

    def boost(terms: list[tuple[int, int]]) -> None:
        nonlocal total
        tables = {t: 0.0 for t in terms}
        for _ in range(rounds):
            for a, b in terms:
                step = rate * grown(a, b)[0]
                tables[a, b] = tables[a, b] + step
                total = total + step[binned[:, a], binned[:, b] if b >= 0 else 0]
        model.tables += [(a, b, t) for (a, b), t in tables.items()]

    boost([(a, -1) for a in range(len(shape))])
    gains = {(a, b): grown(a, b)[1] for a in range(len(shape)) for b in range(a)}
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return model


def _per_slice(texts: pa.Array, function) -> np.ndarray:
    batch = pa.record_batch([texts], ["text"])
    return np.concatenate([function(part.column("text")) for part in slices([batch])] or [function(texts)])


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = FIT_DOCS) -> AdditiveModel:
    """Fit on the labelled documents: ``labels`` has ``doc_id`` and ``quality``.

    Null labels don't count; of a document labelled twice, the lower label holds.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = _per_slice(texts, measures)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))

    # At most max_docs ids and labels are broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", measured("text").alias("x"), "quality")
    found = sorted(rows.collect())
    return fit(np.array([r.x for r in found], float).reshape(-1, len(MEASURES)), np.array([r.quality for r in found], float))


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Probability, 0 to 1, that the text is of good quality; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_per_slice(texts, lambda part: model.score(measures(part))))

    return score(text)


def training_labels(labels: DataFrame, folds: int = 5) -> DataFrame:
    """The labels outside the held-out fold."""
    return labels.where(~held_out(folds))


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Whether a document's id puts it into the held-out fold."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, unchanged."""
    model = fit_quality(docs, training_labels(labels))
    return docs.where(quality_score("text", model) >= threshold)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

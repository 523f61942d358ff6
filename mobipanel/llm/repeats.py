"""Removing long byte strings that occur more than once in a corpus.

A byte goes if a 200-byte string over it also starts anywhere else.  The strings are
found by refining buckets, as in sorting suffixes, but from a few places only:

1. In each run of 200 bytes the smallest of its 73-grams, by hash, is the anchor, so
   equal strings have equal anchors.  Anchors with the same gram are a bucket; it
   stands for all strings that hold the gram at the same place.  A bucket of one
   repeats nothing.
2. A crowded bucket is refined before anything is moved: the strings of its anchors
   are halved, and the text that all strings of a half share is longer, so it gives a
   finer bucket.  This goes on until no bucket is crowded.
3. Anchors whose strings together are the same text are repeated as a whole.
4. What remains are anchors at the edges of repeated passages.  Their buckets are
   refined by the bytes at later and at earlier offsets, one after the other.  Each
   step sorts by the bucket ids of the step before and the next byte, and drops
   buckets of one.  Two strings are equal if both their sides share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.llm.storage import stored
from mobipanel.llm.words import BYTE_KEYS, mix, raw_bytes, slices

REPEAT_BYTES = 200
# A bucket is refined early if it has this share of a slice's anchors, and of all anchors.
CROWDED = 1 / 500, 1 / 10_000
_SLICE_BYTES = 2 << 20
# Strings that a task compares at a time; a bucket stays together.
_STRINGS = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Two documents are only taken for one if they have the same id and the same text.
_DOC = "struct<doc_id: long, version: long>"
_RUNS = "array<struct<start: int, stop: int>>"


class Spans:
    """Hashes of any part of some bytes, from sums of powers."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = max(len(data) + 1, _SLICE_BYTES + 1)
            Spans.powers = np.cumprod(np.append(np.uint64(1), np.full(size, _BASE, np.uint64)))
            Spans.inverses = np.cumprod(np.append(np.uint64(1), np.full(size, _INVERSE, np.uint64)))
        self.sums = np.append(np.uint64(0), np.cumsum(BYTE_KEYS[data] * self.powers[: len(data)]))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def all(self, size: int) -> np.ndarray:
        """Of every part of ``size`` bytes."""
        count = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:count]) * self.inverses[:count])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


@dataclass
class Anchors:
    """Anchors of some texts, with the strings that belong to each.

    text: index of the text
    first, last: where its first and last string start, in the bytes of all texts
    gram: where the anchor's gram starts
    low, high: bounds of the distance from a string's start to the gram, ``high`` excluded
    bucket: hash of the text that all strings within these bounds share
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray
    low: np.ndarray
    high: np.ndarray
    bucket: np.ndarray

    def take(self, which: np.ndarray) -> Anchors:
        return Anchors(*(column[which] for column in vars(self).values()))

    def halves(self, spans: Spans, size: int) -> Anchors:
        """The same strings in finer buckets."""
        middle, parts = (self.low + self.high) // 2, []
        for low, high in ((self.low, middle), (middle, self.high)):
            first, last = np.maximum(self.first, self.gram - high + 1), np.minimum(self.last, self.gram - low)
            kept = np.flatnonzero(first <= last)
            part = Anchors(self.text, first, last, self.gram, low, high, self.bucket).take(kept)
            part.bucket = mix(spans.hashes(part.gram - part.low, part.gram - part.high + 1 + size) + part.low.astype(np.uint64))
            parts.append(part)
        return Anchors(*(np.concatenate(columns) for columns in zip(*(vars(p).values() for p in parts), strict=True)))


def gram_size(size: int) -> int:
    return size - (1 << ((size * 2 // 3).bit_length() - 1)) + 1


def anchors(spans: Spans, text_starts: np.ndarray, size: int) -> Anchors:
    """The anchors of all strings of ``size`` bytes within the texts."""
    gram, count = gram_size(size), len(spans.sums) - 1
    if count < size:
        return Anchors(*(np.zeros(0, np.int64) for _ in range(6)), np.zeros(0, np.uint64))
    grams = spans.all(gram)
    low = np.uint64((1 << count.bit_length()) - 1)
    anchor = (_least(grams & ~low | np.arange(len(grams), dtype=np.uint64), size - gram + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(text_starts) - 1), np.diff(text_starts))[: len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + size <= text_starts[1:][text])
    anchor, text = anchor[inside], text[inside]
    head = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(inside)])
    at = anchor[head]
    return Anchors(text[head], inside[head], inside[np.append(head[1:], len(inside)) - 1] if len(head) else head, at,
                   np.zeros_like(at), np.full_like(at, size - gram + 1), grams[at])


def _crowded(found: Anchors, spans: Spans, size: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with more than a share of the anchors, and how many each has; anchors
    with the same text count once.  A bucket of single strings can't be refined."""
    found = found.take(found.high - found.low > 1)
    _, one = np.unique(found.bucket + mix(spans.hashes(found.first, found.last + size)), return_index=True)
    buckets, counts = np.unique(found.bucket[one], return_counts=True)
    return buckets[counts > share], counts[counts > share]


def _crowded_rows(batches: Iterable[pa.RecordBatch], size: int, share: float) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, size=_SLICE_BYTES):
        data, starts = raw_bytes(part.column("text"))
        spans = Spans(data)
        found = anchors(spans, starts, size)
        total = len(found.bucket)
        yield pa.record_batch([pa.array([None], pa.int64()), [total]], ["bucket", "anchors"])
        while len(found.bucket):
            buckets, counts = _crowded(found, spans, size, max(1.0, total * share))
            yield pa.record_batch([buckets.view(np.int64), counts], ["bucket", "anchors"])
            found = found.take(np.isin(found.bucket, buckets)).halves(spans, size)


def crowded_buckets(texts: DataFrame, size: int = REPEAT_BYTES, shares: tuple[float, float] = CROWDED) -> np.ndarray:
    """Buckets with too many anchors for one task.  There are few, for each has more
    than the second share of all anchors."""
    rows = texts.mapInArrow(lambda batches: _crowded_rows(batches, size, shares[0]), "bucket long, anchors long")
    counts = stored(rows.groupBy("bucket").agg(F.sum("anchors").alias("anchors")), "crowded buckets")
    total = counts.where("bucket is null").agg(F.sum("anchors")).first()[0] or 0
    found = counts.where(F.col("bucket").isNotNull() & (F.col("anchors") > total * shares[1])).select("bucket").collect()
    return np.array([r.bucket for r in found], np.int64).view(np.uint64)


def maximal(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs merged where they meet or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    heads = np.flatnonzero(np.append(True, starts[1:] > stops[:-1])[: len(starts)])
    return starts[heads], stops[np.append(heads[1:], len(starts)) - 1] if len(heads) else stops


def _anchor_rows(batches: Iterable[pa.RecordBatch], size: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Anchors of a slice of texts.  Strings that the slice itself has again are
    repeated whatever the others hold: one row (``times`` 2) tells the others, and the
    runs under all of them are decided (``times`` 0)."""
    for part in slices(batches, size=_SLICE_BYTES):
        data, starts = raw_bytes(part.column("text"))
        spans = Spans(data)
        found, settled = anchors(spans, starts, size), []
        while len(found.bucket):
            full = np.isin(found.bucket, crowded) & (found.high - found.low > 1)
            settled.append(found.take(~full))
            found = found.take(full).halves(spans, size)
        if not settled:
            continue
        found = Anchors(*(np.concatenate(columns) for columns in zip(*(vars(s).values() for s in settled), strict=True)))
        span = spans.hashes(found.first, found.last + size)
        order = np.lexsort((span, found.bucket))
        found, span = found.take(order), span[order]
        heads = np.flatnonzero(np.append(True, (found.bucket[1:] != found.bucket[:-1]) | (span[1:] != span[:-1])))
        times = np.minimum(np.diff(np.append(heads, len(span))), 2)
        again = np.isin(np.cumsum(np.isin(np.arange(len(span)), heads)) - 1, np.flatnonzero(times > 1))
        # One byte between the texts keeps their runs apart.
        first, stop = maximal(found.first[again] + found.text[again], found.last[again] + size + found.text[again])
        text = np.searchsorted(starts[:-1] + np.arange(len(starts) - 1), first, side="right") - 1
        own = found.take(heads)
        text, zeros = np.append(own.text, text), np.zeros(len(first), np.int64)
        columns = (np.append(own.first, first - text[len(heads) :]), np.append(own.last, stop - text[len(heads) :] - size), np.append(own.gram, first))
        yield pa.record_batch(
            [np.append(own.bucket.view(np.int64), mix(first.astype(np.uint64)).view(np.int64)), np.append(span[heads].view(np.int64), zeros),
             pa.array(np.append(times, zeros), pa.int32()), part.column("doc").take(pa.array(text)), *(pa.array(c - starts[text], pa.int32()) for c in columns)],
            ["bucket", "span", "times", "doc", "first", "last", "gram"])


def _refined(ids: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray, at: np.ndarray, step: int, steps: int) -> np.ndarray:
    """The bucket of each member after 0, 1, 2, ... further bytes from ``at`` on, in the
    direction of ``step``; -1 once it is alone or its bytes end."""
    found = np.full((steps + 1, len(ids)), -1, np.int32)
    found[0], member = ids, np.arange(len(ids))
    for k in range(steps):
        place = at[member] + step * k
        member, place = (x[(place >= begins[member]) & (place < ends[member])] for x in (member, place))
        # The ids of the last step and the next byte give those of this one.
        _, finer, counts = np.unique(found[k, member].astype(np.int64) << 8 | data[place], return_inverse=True, return_counts=True)
        shared = counts[finer] > 1
        member = member[shared]
        found[k + 1, member] = finer[shared]
    return found


def repeated_strings(bucket: np.ndarray, texts: pa.Array, gram: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of some anchors occur again among them.

    ``texts`` has the bytes under each anchor's strings and ``gram`` the place of its
    gram there.  Returns runs of string starts: anchor, first and last.
    """
    data, starts = raw_bytes(texts)
    begins, ends, at = starts[:-1], starts[1:], starts[:-1] + gram
    beyond = size - gram_size(size)
    ids = np.unique(bucket, return_inverse=True)[1]
    left = _refined(ids, data, begins, ends, at - 1, -1, beyond)
    right = _refined(ids, data, begins, ends, at + gram_size(size), 1, beyond)
    again = np.zeros((len(ids), beyond + 2), bool)
    for before in range(beyond + 1):
        member = np.flatnonzero((left[before] >= 0) & (right[beyond - before] >= 0))
        _, same, counts = np.unique(left[before, member].astype(np.int64) << 32 | right[beyond - before, member], return_inverse=True, return_counts=True)
        member = member[counts[same] > 1]
        again[member, gram[member] - before] = True
    edges = np.diff(again.astype(np.int8), axis=1, prepend=0)
    anchor, first = np.nonzero(edges > 0)
    return anchor, first, np.nonzero(edges < 0)[1] - 1


def _edge_texts(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bytes under the strings of each anchor in ``edges``."""
    for part in slices(batches, size=_SLICE_BYTES):
        edges, (data, starts) = part.column("edges"), raw_bytes(part.column("text"))
        text = np.repeat(np.arange(part.num_rows), edges.value_lengths().to_numpy())
        edge = edges.flatten()
        first, last, gram = (edge.field(name).to_numpy() for name in ("first", "last", "gram"))
        begins = first + starts[text]
        cut = [data[a:b].tobytes() for a, b in zip(begins, begins + (last - first + size), strict=True)]
        yield pa.record_batch(
            [edge.field("bucket"), part.column("doc").take(pa.array(text)), edge.field("first"), pa.array(gram - first, pa.int32()), pa.array(cut, pa.binary())],
            ["bucket", "doc", "first", "gram", "text"])


def _edge_runs(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Repeated runs among anchors that come in the order of their buckets."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        first = rows.column("first").to_numpy()
        anchor, a, b = repeated_strings(rows.column("bucket").to_numpy(), rows.column("text").combine_chunks(), rows.column("gram").to_numpy().astype(np.int64), size)
        doc = rows.column("doc").combine_chunks().take(pa.array(anchor))
        return pa.record_batch([doc, pa.array(first[anchor] + a, pa.int32()), pa.array(first[anchor] + b + size, pa.int32())], ["doc", "start", "stop"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) * size > _STRINGS:
            rows = pa.Table.from_batches(held)
            bucket = rows.column("bucket").to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            if whole:
                yield compare(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held:
        yield compare(pa.Table.from_batches(held))


def cut(text: bytes, runs: list[dict] | None) -> tuple[list[dict], bytes]:
    """The maximal runs that cover ``runs``, and the bytes outside them."""
    whole: list[dict] = []
    for run in sorted(runs or [], key=lambda r: r["start"]):
        if whole and run["start"] <= whole[-1]["stop"]:
            whole[-1]["stop"] = max(whole[-1]["stop"], run["stop"])
        else:
            whole.append(dict(run))
    edges = [0, *(e for r in whole for e in (r["start"], r["stop"])), len(text)]
    return whole, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _cut_all(texts: pa.Array, runs: pa.Array) -> pa.Array:
    done = [cut(t.as_buffer().to_pybytes(), r) for t, r in zip(texts, runs.to_pylist(), strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array([d[0] for d in done], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), pa.array([d[1] for d in done], pa.binary())],
        ["removed", "kept"])


def _merged_all(runs: pa.Array) -> pa.Array:
    """Each list of runs as its maximal ones."""
    flat, lengths = runs.flatten(), runs.value_lengths().fill_null(0).to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths).astype(np.int64) << 32
    starts, stops = maximal(*(flat.field(name).to_numpy().astype(np.int64) + row for name in ("start", "stop")))
    kept = np.append(0, np.cumsum(np.bincount(starts >> 32, minlength=len(lengths)))).astype(np.int32)
    places = [pa.array(x & 0xFFFFFFFF, pa.int32()) for x in (starts, stops)]
    return pa.ListArray.from_arrays(pa.array(kept), pa.StructArray.from_arrays(places, ["start", "stop"]))


def repeated_spans(texts: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """What the buckets tell about each document of ``texts`` (``doc``, ``text``):
    ``runs`` under strings that are repeated, and ``edges``, anchors whose strings are
    still to be compared."""
    crowded = crowded_buckets(texts, size)
    rows = texts.mapInArrow(lambda batches: _anchor_rows(batches, size, crowded), f"bucket long, span long, times int, doc {_DOC}, first int, last int, gram int")
    bucket, same = Window.partitionBy("bucket"), Window.partitionBy("bucket", "span")
    # All windows use this one shuffle.
    found = rows.repartition("bucket").withColumns({"_same": F.sum("times").over(same), "_number": F.row_number().over(same.orderBy("first"))})
    found = found.withColumns({"_all": F.sum("times").over(bucket), "_edges": F.max(F.col("_same") == 1).over(bucket)})
    found = found.where("times = 0 or _all > 1")
    run = F.when((F.col("times") == 0) | (F.col("_same") > 1), F.struct(F.col("first").alias("start"), (F.col("last") + size).alias("stop")))
    # One anchor for each text is enough to compare with.
    edge = F.when((F.col("times") > 0) & F.col("_edges") & (F.col("_number") == 1), F.struct("bucket", "first", "last", "gram"))
    by_doc = found.select("doc", run.alias("_run"), edge.alias("_edge")).groupBy("doc").agg(F.collect_list("_run").alias("_runs"), F.collect_list("_edge").alias("edges"))
    return by_doc.select("doc", F.arrow_udf(_merged_all, _RUNS)("_runs").alias("runs"), "edges")


def without_repeats(docs: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """Each row's text without repeated strings: ``doc_id``, ``n_bytes``,
    ``removed`` (maximal runs of removed bytes, ``start`` and ``stop``) and
    ``kept`` (the other bytes; a cut may fall inside a character).

    A null text is empty; texts under ``size`` bytes stay whole.  A string that
    occurs twice in one text is repeated as well, and so is all of a repeated row.
    """
    text = F.coalesce("text", F.lit(""))
    # The cast gives the key the very type that tasks return, or joins would shuffle the texts again to convert it.
    named = docs.select(F.struct("doc_id", F.xxhash64(text)).cast(_DOC).alias("doc"), text.alias("text"))
    found = stored(repeated_spans(named, size), "repeated spans")
    # Both joins below read the texts from this one shuffle.
    texts = named.repartition("doc")
    edges = texts.join(found.where(F.size("edges") > 0).select("doc", "edges"), "doc").mapInArrow(
        lambda batches: _edge_texts(batches, size), f"bucket long, doc {_DOC}, first int, gram int, text binary")
    more = edges.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda batches: _edge_runs(batches, size), f"doc {_DOC}, start int, stop int")
    runs = found.select("doc", F.inline("runs")).union(more).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    cut_all = F.arrow_udf(_cut_all, f"removed {_RUNS}, kept binary")
    done = texts.join(runs, "doc", "left").select("doc.doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut_all(F.col("text").cast("binary"), "runs").alias("_done"))
    return done.select("doc_id", "n_bytes", "_done.removed", "_done.kept")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated, and a checksum of the rest."""
    cleaned = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    removed = F.expr("aggregate(removed, 0L, (n, r) -> n + r.stop - r.start)")
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Linking near-duplicate documents by the Jaccard similarity of word shingles.

Two documents link when their sets of five-word shingles share at least 80 % of
their union.  The join is exact and goes from cheap to dear:

1. *Which shingles recur.*  Slices of documents count their own shingles first;
   the counts meet by ranges of the hash, so a shingle in every document is one
   number per slice.  Only the answer, which of its shingles recur and which are
   frequent, returns to a slice.
2. *Who can have a partner.*  A partner lacks at most a fifth of a document's
   shingles.  A document with more than that of its own links with nothing.
3. *Candidates.*  Shingles are ordered: unique, rare, frequent.  Partners share a
   shingle within the first ones, the prefix.  Rare shingles of the prefix are
   index keys.  Frequent ones would gather long lists, so the prefix is extended
   by r places, in which partners then share r + 1 shingles; dealt by hash into r
   buckets, two of them meet in one bucket.  So pairs of frequent shingles within
   a bucket are keys as well, a number linear in the document's size.
4. *Verification.*  The members of a key are compared with one of them first,
   which connects most of a large group of copies.  Only members that remain
   apart are compared with all others, block by block.  So no link between
   groups is lost, and few pairs of a large group are ever written out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.llm.components import components
from mobipanel.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from mobipanel.llm.storage import stored
from mobipanel.llm.words import mix, shingles, slices, split_words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# A shingle in so many documents or more is frequent.
FREQUENT = 64
# Text whose shingles meet in one task.
RANGE_BYTES = 12 << 20
# Text that one task takes apart at a time.
_SLICE_BYTES = 4 << 20
# Sets on either side of a block that one task compares, on average.
_BLOCK_SETS = 256
_UNIQUE, _RARE, _FREQUENT = 0, 1, 2
_SETS = "doc_id long, n_shingles long, digest long, own long, rare array<long>, frequent array<long>"


def _slice_rows(batches: Iterable[pa.RecordBatch], ranges: int, size: int) -> Iterator[pa.RecordBatch]:
    """Each slice of documents as one row for each range of its shingles, and one
    row (with a negative range) of what it has to remember."""
    for part in slices(batches, size=_SLICE_BYTES):
        for at in range(0, part.num_rows, 65_535):
            docs = part.slice(at, 65_535)
            ids = docs.column("doc_id")
            known = ids.fill_null(0).to_numpy()
            grams, owner = shingles(split_words(docs.column("text")), size)
            order = np.argsort(grams, kind="stable")
            grams, owner = grams[order], owner[order]
            first = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))[: len(grams)]
            grams, owner = grams[first], owner[first]
            counts = np.bincount(owner, minlength=len(docs)).astype(np.int64)
            digests = np.zeros(len(docs), np.uint64)
            by_doc = np.argsort(owner, kind="stable")
            if some := np.flatnonzero(counts).tolist():
                starts = (np.cumsum(counts) - counts)[some]
                digests[some] = mix(np.add.reduceat(mix(grams[by_doc] + np.uint64(1)), starts) + counts[some].astype(np.uint64))
            heads = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
            times = np.diff(np.append(heads, len(grams)))
            once = heads[times == 1]
            more, more_times = grams[heads[times > 1]], times[times > 1].astype(np.uint32)
            several = np.repeat(times > 1, times)
            name = int(mix(digests.sum(keepdims=True) + mix(known.view(np.uint64) + np.arange(len(known), dtype=np.uint64)).sum()).view(np.int64)[0])
            bounds = (np.arange(1, ranges, dtype=object) * (1 << 64) // ranges).astype(np.uint64) if ranges > 1 else np.zeros(0, np.uint64)
            cut_once = np.append(np.append(0, np.searchsorted(grams[once], bounds)), len(once))
            cut_more = np.append(np.append(0, np.searchsorted(more, bounds)), len(more))
            rows = [pack(counts, digests, grams[several], owner[several].astype(np.uint16), ids.is_valid().to_numpy(zero_copy_only=False), known)]
            for k in range(ranges):
                own = once[cut_once[k] : cut_once[k + 1]]
                both = slice(cut_more[k], cut_more[k + 1])
                rows.append(pack(pack_sorted(grams[own]), owner[own].astype(np.uint16), more[both], more_times[both]))
            yield pa.record_batch(
                [pa.array([name] * len(rows)), pa.array([-1 - name % ranges, *range(ranges)], pa.int32()), pa.array(rows, pa.binary())],
                ["slice", "range", "data"])


def _recurring(rows: pa.Table) -> pa.Table:
    """What each slice has to know about its shingles of one range."""
    if not rows.num_rows or rows.column("range")[0].as_py() < 0:
        return rows.select(["slice", "range", "data"])
    parts = [unpack(d, np.uint8, np.uint16, np.uint64, np.uint32) for d in rows.column("data").to_pylist()]
    parts = [(unpack_sorted(once), *rest) for once, *rest in parts]
    grams = np.concatenate([a for once, _, more, _ in parts for a in (once, more)])
    times = np.concatenate([a for once, _, _, n in parts for a in (np.ones(len(once), np.uint32), n)])
    order = np.argsort(grams, kind="stable")
    kinds = np.zeros(len(grams), np.uint8)
    if len(grams):
        ordered = grams[order]
        heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        total = np.add.reduceat(times[order], heads, dtype=np.int64)
        kind = np.where(total >= FREQUENT, _FREQUENT, np.where(total > 1, _RARE, _UNIQUE)).astype(np.uint8)
        kinds[order] = np.repeat(kind, np.diff(np.append(heads, len(grams))))
    answers, at = [], 0
    for once, owner, more, _ in parts:
        own, at = kinds[at : at + len(once)], at + len(once)
        both, at = kinds[at : at + len(more)], at + len(more)
        kept = own > _UNIQUE
        answers.append(pack(once[kept], owner[kept], own[kept], more, both))
    return pa.table({"slice": rows.column("slice"), "range": rows.column("range"), "data": pa.array(answers, pa.binary())})


def _most_missing(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a partner of a set of ``n`` can lack."""
    return n - -(-n * percent // 100)


def _set_rows(rows: pa.Table, percent: int) -> pa.Table:
    """The documents of one slice with the shingles that recur."""
    head, answers = None, []
    for number, data in zip(rows.column("range").to_pylist(), rows.column("data").to_pylist(), strict=True):
        if number < 0:
            head = unpack(data, np.int64, np.uint64, np.uint64, np.uint16, np.bool_, np.int64)
        else:
            answers.append(unpack(data, np.uint64, np.uint16, np.uint8, np.uint64, np.uint8))
    counts, digests, several, several_owner, valid, ids = head
    more = np.concatenate([a[3] for a in answers])
    order = np.argsort(more)
    kinds = np.concatenate([a[4] for a in answers])[order]
    grams = np.concatenate([*(a[0] for a in answers), several])
    owner = np.concatenate([*(a[1] for a in answers), several_owner]).astype(np.int64)
    kind = np.concatenate([*(a[2] for a in answers), kinds[np.searchsorted(more[order], several)] if len(several) else np.zeros(0, np.uint8)])
    own = counts - np.bincount(owner, minlength=len(counts))
    open_ = (counts > 0) & (own <= _most_missing(counts, percent))
    kept = open_[owner]
    grams, owner, kind = grams[kept], owner[kept], kind[kept]
    order = np.lexsort((grams, kind, owner))
    grams, owner, kind = grams[order], owner[order], kind[order]

    def lists(which: int) -> pa.Array:
        mine = kind == which
        sizes = np.bincount(owner[mine], minlength=len(counts))
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams[mine].view(np.int64)))

    return pa.table({
        "doc_id": pa.array(ids, mask=~valid), "n_shingles": pa.array(counts), "digest": pa.array(digests.view(np.int64)),
        "own": pa.array(own), "rare": lists(_RARE), "frequent": lists(_FREQUENT)})


def shingle_sets(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``docs``: the number of its distinct shingles, a digest
    of the set, how many of them no other document has (``own``), and the others,
    where the document can have a partner at all."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, -(-total // RANGE_BYTES))
    kinds = "slice long, range int, data binary"
    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _slice_rows(batches, ranges, size), kinds)
    answers = parts.groupBy("range").applyInArrow(_recurring, kinds)
    return answers.groupBy("slice").applyInArrow(lambda rows: _set_rows(rows, percent), _SETS)


def _buckets(n: int) -> int:
    """Places by which the prefix of a set of ``n`` is extended."""
    return 0 if n < 16 else 1 << (n.bit_length() - 4)


def index_keys(n: int, own: int, rare: np.ndarray, frequent: np.ndarray, percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """The keys under which a set meets every possible partner."""
    missing = n - -(-n * percent // 100)
    smallest, largest = -(-n * percent // 100), n * 100 // percent
    keys = []
    for extension in {_buckets(smallest), _buckets(n), _buckets(largest)}:
        length = max(0, missing + extension + 1 - own)
        keys.append(rare[:length])
        often = frequent[: max(0, length - len(rare))]
        if not extension:
            keys.append(mix(often + np.uint64(1)))
            continue
        bucket = (often >> np.uint64(40)) % np.uint64(extension)
        order = np.lexsort((often, bucket))
        often, bucket = often[order], bucket[order]
        for apart in range(1, len(often)):
            together = bucket[apart:] == bucket[:-apart]
            if not together.any():
                break
            keys.append(mix(mix(often[:-apart][together]) + often[apart:][together] + np.uint64(extension)))
    return np.unique(np.concatenate(keys))


def _key_rows(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            rare, frequent = (np.array(row[c], np.int64).view(np.uint64) for c in ("rare", "frequent"))
            keys = index_keys(row["n"], row["own"], rare, frequent, percent).view(np.int64)
            yield pa.record_batch([pa.array(keys), pa.array(np.full(len(keys), row["node"])), pa.array(np.full(len(keys), row["n"])), pa.array(np.full(len(keys), row["own"]))],
                ["key", "node", "n", "own"])


def _alike(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.concat("rare", "frequent").alias(f"set_{name}"))

    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        both * 100 >= (F.col("n_a") + F.col("n_b") - both) * percent).select("a", "b")


def similar_sets(sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets connected by similar pairs.

    ``sets`` has one row per distinct set: ``node``, ``n``, ``own``, ``rare``,
    ``frequent``.  Between members of one connected group not every link is
    listed.
    """
    keys = sets.mapInArrow(lambda batches: _key_rows(batches, percent), "key long, node long, n long, own long")
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    placed = stored(keys.join(shared, "key").withColumn("hub", F.col("node")), "shared index keys")
    near = _main_hubs(placed)
    pairs = near.where((F.col("node") != F.col("head.node")) & _alike(F.col("n"), F.col("head.n"), percent))
    pairs = pairs.select(F.col("head.node").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_verified(pairs, sets, percent), "links to heads")
    # What links to one head is one hub; the head itself belongs to it as well.
    hubs = links.select(F.col("b").alias("_node"), F.col("a").alias("_hub")).union(links.select("a", "a")).groupBy("_node").agg(F.min("_hub").alias("_hub"))
    placed = placed.drop("hub").join(hubs, F.col("node") == F.col("_node"), "left").withColumn("hub", F.coalesce("_hub", "node"))
    members = _main_hubs(placed).select("main", "node", (F.col("hub") != F.col("main")).alias("apart")).distinct()
    return links.union(_compared(stored(members, "sets apart from their hub"), sets, percent))


def _main_hubs(placed: DataFrame) -> DataFrame:
    """The rows of keys with several hubs, with the key's largest hub (``main``)
    and a member of it: the one with the fewest shingles of its own, which is
    nearest to the others (``head``)."""
    hubs = placed.groupBy("key", "hub").agg(F.count(F.lit(1)).alias("_size"), F.min(F.struct("own", "node", "n")).alias("_head"))
    main = hubs.groupBy("key").agg(F.min(F.struct(-F.col("_size"), "_head", "hub")).alias("_main"), F.count(F.lit(1)).alias("_hubs"))
    main = main.where("_hubs > 1").select("key", F.col("_main.hub").alias("main"), F.col("_main._head").alias("head"))
    return placed.join(main, "key")


def _compared(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare what is apart from a hub with all that shares a key with the hub,
    in blocks of both: a block's sets travel once for each block opposite, not
    once for each pair."""
    sizes = members.groupBy("main").agg(F.count_if("apart").alias("_apart"), F.count(F.lit(1)).alias("_all")).where("_apart > 0")
    sizes = sizes.select("main", F.ceil(F.col("_apart") / _BLOCK_SETS).alias("_rows"), F.ceil(F.col("_all") / _BLOCK_SETS).alias("_columns"))
    placed = members.join(sizes, "main")
    place = F.xxhash64("node")
    as_row = placed.where("apart").select(
        "main", F.pmod(place, F.col("_rows")).alias("row"), F.explode(F.sequence(F.lit(0), F.col("_columns") - 1)).alias("column"), "node", F.lit(True).alias("is_row"))
    as_column = placed.select(
        "main", F.explode(F.sequence(F.lit(0), F.col("_rows") - 1)).alias("row"), F.pmod(place, F.col("_columns")).alias("column"), "node", F.lit(False).alias("is_row"))
    filled = as_row.unionByName(as_column).join(sets.select("node", "n", F.concat("rare", "frequent").alias("shingles")), "node")
    return filled.groupBy("main", "row", "column").applyInArrow(lambda rows: _block_links(rows, percent), "a long, b long")


def _block_links(rows: pa.Table, percent: int) -> pa.Table:
    """Links that connect whatever the similar pairs of one block connect."""
    is_row = rows.column("is_row").to_numpy()
    node, n = rows.column("node").to_numpy(), rows.column("n").to_numpy()
    lists = rows.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(node)), sizes)
    _, gram = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    both = np.zeros((is_row.sum(), (~is_row).sum()), np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, 8192):
        part = slice(*np.searchsorted(gram, [start, start + 8192]))
        table = np.zeros((len(node), 8192), np.float32)
        table[owner[part], gram[part] - start] = 1
        both += table[is_row] @ table[~is_row].T
    total = n[is_row][:, None] + n[~is_row][None, :]
    a, b = np.nonzero((both * 100 >= (total - both) * percent) & (node[is_row][:, None] != node[~is_row][None, :]))
    above = list(range(len(node)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    kept = []
    for i, k in zip(np.flatnonzero(is_row)[a].tolist(), np.flatnonzero(~is_row)[b].tolist(), strict=True):
        if (x := top(i)) != (y := top(k)):
            above[x] = y
            kept.append((i, k))
    kept = np.array(kept, np.int64).reshape(-1, 2)
    return pa.table({"a": node[kept[:, 0]], "b": node[kept[:, 1]]})


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.

    A text of fewer than ``size`` words is one shingle; one without words, or a
    null text, has none and links with nothing.  Documents with equal sets, such
    as repeated rows, are linked.  ``docs`` must give the same rows in the same
    order when it is read again, as a stored table does.
    """
    sets = stored(shingle_sets(docs, size, percent), "shingle sets")
    groups = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("lowest"))
    open_ = sets.where(F.size("rare") + F.size("frequent") > 0).groupBy("digest").agg(
        F.first(F.struct("n_shingles", "own", "rare", "frequent")).alias("set"))
    nodes = stored(open_.select(F.col("digest").alias("node"), F.col("set.n_shingles").alias("n"), "set.own", "set.rare", "set.frequent"), "distinct sets")
    roots = stored(components(similar_sets(nodes, percent)), "components")
    lowest = roots.join(groups, F.col("node") == F.col("digest")).groupBy("root").agg(F.min("lowest").alias("component"))
    named = roots.join(lowest, "root").select("node", "component")
    groups = groups.join(named, F.col("digest") == F.col("node"), "left").select(
        F.col("digest").alias("_digest"), F.coalesce("component", "lowest").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "digest").join(groups, (F.col("digest") == F.col("_digest")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document
    with the smallest doc_id stays."""
    found = near_duplicates(docs).where("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id").eqNullSafe(F.col("_kept")), "left_semi").select("row.*")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

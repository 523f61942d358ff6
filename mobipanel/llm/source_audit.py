"""How far the sources of each language differ in their words.

Each task folds whole documents into stripes: for a term of a language, the number
of documents that have it and how often each source uses it.  A stripe leaves the
task as one row for each of its sources, so a frequent word costs a task no more
than a rare one.  Spark merges the rows by term, and the merged stripes give both
results: how far every two sources of a language are apart, and which terms a
source uses more than its language does.

A share is an integer, in parts of 1,000,000,000, with one use added to every term;
all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.llm.storage import stored
from mobipanel.llm.words import slices, split_words

# A term needs this many documents of its language.
MIN_DOCS = 3
# Ranks of the terms that a source uses more than its language.
TOP_TERMS = 200
# Pairs of a language and a source that may occur.
MAX_GROUPS = 4000
WHOLE = 1_000_000_000

# Everything but letters: those of ASCII and all characters beyond it.
NO_LETTER = np.ones(256, bool)
NO_LETTER[0x41:0x5B] = NO_LETTER[0x61:0x7B] = NO_LETTER[0x80:] = False

_KEYS = ["lang", "term", "source"]
# Text that a task folds at a time.
_SLICE_BYTES = 2 << 20
# Rows of stripes that a task holds before it passes them on.
_HELD_ROWS = 1 << 19
# Shares that a task computes at a time.
_SHARES = 1 << 20


def fold(texts: pa.RecordBatch) -> pa.Table:
    """The stripes of some documents (``lang``, ``source``, ``text``): ``lang``,
    ``term``, ``source``, ``docs`` and ``uses``."""
    words = split_words(texts.column("text"), breaks=NO_LETTER)
    coded = words.array().dictionary_encode()
    lang, source = (texts.column(c).dictionary_encode() for c in ("lang", "source"))
    group = lang.indices.to_numpy().astype(np.int64) * max(1, len(source.dictionary)) + source.indices.to_numpy()
    # Documents of a group get neighbouring numbers, so that one sort by term and
    # number shows both the documents and the groups that have a term.
    order = np.argsort(group, kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    use = np.sort(coded.indices.to_numpy().astype(np.int64) * len(order) + np.repeat(number, np.diff(words.first)))
    term, doc = np.divmod(use, max(1, len(order)))
    of = group[order][doc]
    new_doc = np.append(True, use[1:] != use[:-1])[: len(use)]
    heads = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (of[1:] != of[:-1]))[: len(use)])
    doc = pa.array(order[doc[heads]])
    docs = np.add.reduceat(new_doc, heads, dtype=np.int64) if len(heads) else heads
    return pa.table({
        "lang": texts.column("lang").take(doc), "term": coded.dictionary.take(pa.array(term[heads])).cast(pa.large_string()),
        "source": texts.column("source").take(doc), "docs": docs, "uses": np.diff(np.append(heads, len(use)))})


def merge(parts: list[pa.Table]) -> pa.Table:
    """Stripes of the same term as one."""
    merged = pa.concat_tables(parts).group_by(_KEYS, use_threads=False).aggregate([("docs", "sum"), ("uses", "sum")])
    return merged.select([*_KEYS, "docs_sum", "uses_sum"]).rename_columns([*_KEYS, "docs", "uses"])


def _fold_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for part in slices(batches, size=_SLICE_BYTES):
        held.append(fold(part))
        if sum(p.num_rows for p in held) > _HELD_ROWS:
            held = [merge(held)]
            if held[0].num_rows > _HELD_ROWS // 2:
                yield from held.pop().to_batches(1 << 16)
    if held:
        yield from merge(held).to_batches(1 << 16)


def stripes(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The merged stripes of all terms that ``min_docs`` documents of their
    language have: ``lang``, ``term`` and ``uses``, a list of ``source`` and ``uses``."""
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    folded = texts.mapInArrow(_fold_all, "lang string, term string, source string, docs long, uses long")
    # Both groupings use this one shuffle.
    cells = folded.repartition("lang", "term").groupBy(*_KEYS).agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))
    merged = cells.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "uses")).alias("uses"))
    return merged.where(F.col("docs") >= min_docs).drop("docs")


def shares(uses: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(WHOLE * (uses + 1) / total)``, whatever the size of ``uses``."""
    if uses.max(initial=0) < (1 << 63) // WHOLE - 1:
        return 1 + WHOLE * (uses + 1) // total
    return (1 + WHOLE * (uses.astype(object) + 1) // total).astype(np.int64)


def gain(share: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (share - other) * (share - other) // other


@dataclass
class Language:
    """The sources of a language in order, the uses of all kept terms in each, and
    the number of kept terms."""

    sources: list[str]
    uses: np.ndarray
    terms: int


def _by_language(batches: Iterable[pa.RecordBatch], languages: dict[str, Language]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Some terms of one language at a time, with their uses as a table of terms
    and sources."""
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        for code, name in enumerate(lang.dictionary.to_pylist()):
            own, sources = np.flatnonzero(lang.indices.to_numpy() == code), pa.array(languages[name].sources, pa.string())
            size = max(1, _SHARES // len(sources))
            for at in range(0, len(own), size):
                part = batch.take(pa.array(own[at : at + size]))
                cells = part.column("uses")
                flat = cells.flatten()
                row = np.repeat(np.arange(part.num_rows), cells.value_lengths().to_numpy())
                uses = np.zeros((part.num_rows, len(sources)), np.int64)
                uses[row, pc.index_in(flat.field("source").cast(pa.string()), sources).to_numpy()] = flat.field("uses").to_numpy()
                yield name, part.column("term"), uses


def _distances(languages: dict[str, Language]) -> Callable:
    """For every two sources of a language, the sum over the terms of a task."""
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {name: np.zeros((len(of.sources),) * 2, np.int64) for name, of in languages.items()}
        for name, _, uses in _by_language(batches, languages):
            share = shares(uses, languages[name].uses + languages[name].terms)
            for k in range(share.shape[1]):
                found[name][:, k] += gain(share, share[:, [k]]).sum(axis=0)
        for name, apart in found.items():
            sources = languages[name].sources
            for source, values in zip(sources, apart, strict=True):
                yield pa.record_batch([[name] * len(sources), [source] * len(sources), sources, values], ["lang", "source", "item", "value"])
    return sums


def _favourites(languages: dict[str, Language]) -> Callable:
    """The terms that a source uses more than its language does."""
    def gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, terms, uses in _by_language(batches, languages):
            of = languages[name]
            share, usual = shares(uses, of.uses + of.terms), shares(uses.sum(axis=1), of.uses.sum() + of.terms)[:, None]
            row, column = np.nonzero((uses > 0) & (share > usual))
            yield pa.record_batch(
                [pa.array([name] * len(row), pa.string()), pa.array(of.sources, pa.string()).take(pa.array(column)),
                 terms.take(pa.array(row)), gain(share, usual)[row, column]], ["lang", "source", "item", "value"])
    return gains


def _languages(docs: DataFrame, kept: DataFrame, max_groups: int) -> dict[str, Language]:
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    uses = kept.select("lang", F.explode("uses").alias("_of")).groupBy("lang", F.col("_of.source").alias("source")).agg(F.sum("_of.uses").alias("uses"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    found = groups.join(uses, ["lang", "source"], "left").join(terms, "lang", "left").limit(max_groups + 1).collect()
    if len(found) > max_groups:
        raise ValueError(f"more than {max_groups} sources, counted by language; every two of them would be compared")
    languages: dict[str, Language] = {}
    for row in sorted(found):
        of = languages.setdefault(row.lang, Language([], np.zeros(0, np.int64), row.terms or 0))
        of.sources.append(row.source)
        of.uses = np.append(of.uses, row.uses or 0)
    return languages


def divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, max_groups: int = MAX_GROUPS) -> DataFrame:
    """Compare the sources of each language in ``docs`` (``lang``, ``source``, ``text``).

    A share p lies (p - q)^2 / q, rounded down, from a share q.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``, largest value first and
    equal ones by item:

    - ``pair``: all other sources of the language, with the sum over all terms
    - ``term``: the ``top_terms`` terms that stand out most against the language

    Nulls count as empty text, also as names of a language or source, and repeated
    rows as documents of their own.  A source without terms, or a language that
    keeps none, still has its pairs.  ``max_groups`` bounds the sources, counted by
    language; more raise an error.
    """
    kept = stored(stripes(docs, min_docs), "term stripes")
    languages = _languages(docs, kept, max_groups)
    kind = "lang string, source string, item string, value long"
    every = [(name, a, b, 0) for name, of in languages.items() if not of.terms for a in of.sources for b in of.sources]
    pairs = kept.mapInArrow(_distances(languages), kind).union(docs.sparkSession.createDataFrame(every, kind))
    pairs = pairs.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = kept.mapInArrow(_favourites(languages), kind)
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
        for part, rows in (("pair", pairs), ("term", terms))]
    return parts[0].union(parts[1].where(F.col("rank") <= top_terms))


def source_divergences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return divergences(spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "source", "text"))

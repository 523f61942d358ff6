"""Finding benchmark items in documents, small edits included.

An item may differ from its copy by a budget of edits, a share of its length.
Cut into one piece more than the budget, at least one piece is copied unchanged,
wherever the edits are.  One pass over a text finds all pieces of all items;
around each hit, Myers' bit-parallel algorithm computes the edit distance, with
a whole row of the matrix in one integer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One edit for so many characters of an item.
CHARS_PER_EDIT = 20
# A shorter item must stand in a text as it is, between characters other than letters and digits.
MIN_CHARS = 20
# The items go to every task: so many characters of them in all, at most.
MAX_BENCHMARK_CHARS = 100_000_000
_FOUND = "array<struct<item_id: long, edits: int, place: long>>"


def normal(text: str) -> str:
    """Lower case, with single spaces for white space."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 pieces of about equal length, and where each starts."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def letter_places(item: str) -> dict[str, int]:
    """For each character, a bit for every place where the item has it."""
    places: dict[str, int] = {}
    for k, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << k
    return places


def closest(places: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The least number of edits between the item and any part of ``text``, and
    where the first such part ends."""
    full, high = (1 << length) - 1, 1 << (length - 1)
    up, down, edits = full, 0, length
    best = (edits, 0)
    for end, letter in enumerate(text, 1):
        here = places.get(letter, 0)
        same = here | down
        across = (((here & up) + up) ^ up) | here
        rise = down | (full & ~(across | up))
        fall = up & across
        edits += bool(rise & high) - bool(fall & high)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(same | rise)), rise & same
        if edits < best[0]:
            best = (edits, end)
    return best


class Benchmark:
    """Searches texts for items given as ``(item_id, text)``."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT):
        import ahocorasick

        self.items, self.found = [], ahocorasick.Automaton()
        at: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = normal(text)
            if not text:
                continue
            edits = len(text) // chars_per_edit if len(text) >= MIN_CHARS else 0
            for start, piece in pieces(text, edits):
                at.setdefault(piece, []).append((len(self.items), start))
            self.items.append((item_id, text, edits, letter_places(text)))
        for piece, where in at.items():
            self.found.add_word(piece, (len(piece), where))
        if at:
            self.found.make_automaton()

    def search(self, text: str | None) -> list[dict]:
        """The items that ``text`` holds, each once: with the fewest edits, and
        roughly where it starts in the normalised text."""
        if not text or not self.items:
            return []
        text = normal(text)
        best: dict[int, tuple[int, int]] = {}
        tried = set()
        for end, (size, where) in self.found.iter(text):
            for number, offset in where:
                item_id, item, edits, places = self.items[number]
                start = end + 1 - size - offset
                if best.get(number, (1,))[0] == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                if len(item) < MIN_CHARS and (text[end - size : end - size + 1].isalnum() or text[end + 1 : end + 2].isalnum()):
                    continue
                if text.startswith(item, start) and start >= 0:
                    best[number] = (0, start)
                    continue
                part = text[max(0, start - edits) : start + len(item) + edits]
                distance = closest(places, len(item), part)[0]
                if distance <= edits:
                    best[number] = min(best.get(number, (distance, start)), (distance, max(0, start)))
        return [{"item_id": self.items[n][0], "edits": d, "place": p} for n, (d, p) in sorted(best.items())]


def found_items(text: Column | str, benchmark: DataFrame) -> Column:
    """The benchmark items (``item_id``, ``text``) in a text, as an array.

    Items without a text are ignored; those shorter than ``MIN_CHARS`` are only found
    as whole words and without an edit.  A null or empty text holds none.
    """
    size = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; at most {MAX_BENCHMARK_CHARS} can go to every task")
    items = sorted({(r.item_id, r.text) for r in benchmark.select("item_id", "text").where("item_id is not null and text is not null").collect()})
    shared = benchmark.sparkSession.sparkContext.broadcast(items)
    ready = []

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Benchmark(shared.value))
        rows = [ready[0].search(t.as_py()) for t in texts]
        flat = [m for row in rows for m in row]
        values = pa.StructArray.from_arrays(
            [pa.array([m["item_id"] for m in flat], pa.int64()), pa.array([m["edits"] for m in flat], pa.int32()), pa.array([m["place"] for m in flat], pa.int64())],
            ["item_id", "edits", "place"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)

    return search(text)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    return docs.where(F.size(found_items("text", benchmark)) == 0)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document and benchmark item found in it: ``doc_id``, ``item_id``,
    ``edits`` and ``place``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = found_items("text", spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(found).alias("_found")).select("doc_id", "_found.*")

"""The comparison of sources, clusters and exact search, against plain Python over
small rows that include nulls, ties, repeated rows and clashing extra columns."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobipanel.llm import centroids, source_audit, top_scores, vectors

KIND = "vec_id long, embedding array<float>, row int, whole string, cluster string, label int"


def plain_audit(rows, min_docs, top):
    docs, uses, found = Counter(), defaultdict(Counter), []
    lower = {c: c + 32 for c in range(65, 91)}
    for text, *group in rows:
        lang, source = (g or "" for g in group)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        uses[lang, source].update(terms)
        docs.update((lang, t) for t in set(terms))
    for lang in {g[0] for g in uses}:
        kept = [t for (of, t), n in docs.items() if of == lang and n >= min_docs]

        def share(*counts):
            total = sum(c[t] for c in counts for t in kept) + len(kept)
            return {t: 1 + 10**9 * (sum(c[t] for c in counts) + 1) // total for t in kept}

        own = {s: c for (of, s), c in uses.items() if of == lang}
        shares, usual = {s: share(c) for s, c in own.items()}, share(*own.values())
        for s, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if own[s][t] and p[t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("held", [2 << 20, 5])
def test_sources_compare_as_in_plain_python(spark, monkeypatch, held):
    monkeypatch.setattr(source_audit, "_HELD_ROWS", held)
    random = np.random.default_rng(3)
    words = ["Alpha", "beta", "größer", "Ärger", "d3lta-x", "中文", "it's", "zeta", "eta", "THETA"]
    rows = [(" ".join(random.choice(words, random.integers(0, 9))), random.choice(["en", "de"]), random.choice(["a", "b", "é", "Z"])) for _ in range(80)]
    rows += [(None, "en", "silent"), ("", None, None), ("alpha " * 30_000 + "beta", "de", "a"), ("once", "xx", "u"), ("twice", "xx", "v")] + rows[:3]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, uses int, term string").repartition(3)
    got = sorted(map(tuple, source_audit.divergences(docs, top_terms=3).collect()))
    assert got == plain_audit(rows, 3, 3)
    assert ("xx", "u", "pair", "v", 0, 1) in got


def test_no_documents_give_no_differences(spark):
    assert source_audit.divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_too_many_sources_are_an_error(spark):
    docs = spark.createDataFrame([("a", "en", str(k)) for k in range(4)], "text string, lang string, source string")
    with pytest.raises(ValueError, match="more than 3"):
        source_audit.divergences(docs, max_groups=3)


def test_shares_are_exact_beyond_64_bits():
    uses = np.array([0, 5, 3 * 10**12])
    assert source_audit.shares(uses, 4 * 10**12).tolist() == [1 + 10**9 * (int(u) + 1) // (4 * 10**12) for u in uses]


def vector_rows(dimensions, count=300):
    random = np.random.default_rng(5)
    rows = [(k, v.tolist()) for k, v in enumerate((random.integers(-3, 4, (count, dimensions)) / 8).astype(np.float32))]
    rows += [(900, rows[0][1]), (901, rows[0][1]), rows[7], rows[20], (902, None), (903, [None] + rows[1][1][1:]), (904, [math.nan] + rows[1][1][1:]),
             (905, [math.inf] + rows[1][1][1:]), (-20, rows[3][1]), (None, rows[4][1]), (None, rows[40][1])]
    return rows


def usable(rows):
    return [(k, v) for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]


def table(spark, rows, parts=4):
    return spark.createDataFrame([(k, v, 1, "extra", "extra", 0) for k, v in rows], KIND).repartition(parts)


@pytest.mark.parametrize("leading", [2, 6])
def test_clusters_are_those_of_all_comparisons(spark, leading):
    rows = vector_rows(6)
    kept = usable(rows)
    whole = np.floor(256 * np.array([v for _, v in kept])).astype(int)
    named = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, hashlib.sha256(f"9:{kept[k][0]}".encode()).hexdigest(), whole[k].tolist()))
    centers = whole[named[:12]]

    def nearest():
        apart = np.square(whole[:, None] - centers).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(3):
        own, _ = nearest()
        centers = np.array([whole[own == k].sum(axis=0) // max(1, (own == k).sum()) if (own == k).any() else c for k, c in enumerate(centers)])
    short = [(950, [0.5] * 5), (951, [])]
    got, found = centroids.cluster(table(spark, rows + short), 12, 3, dimensions=6, seed=9, leading=leading)
    assert found.tolist() == centers.tolist()
    expected = [(k, int(c), int(d)) for (k, _), c, d in zip(kept, *nearest(), strict=True)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_few_or_no_vectors_have_clusters(spark):
    for count in (0, 1, 2):
        got, found = centroids.cluster(table(spark, [(k, [k / 2, 0.0]) for k in range(count)]), dimensions=2)
        assert len(found) == count and sorted((r.vec_id, r.distance) for r in got.collect()) == [(k, 0) for k in range(count)]


@pytest.mark.parametrize("block", [5, 1000])
def test_search_finds_the_highest_of_all_scores(spark, block):
    rows = usable(vector_rows(7)) + [(40, [0.5]), (41, [0.25] * 9), (42, [])]
    wide = np.zeros((len(rows), 9), int)
    for k, (_, v) in enumerate(rows):
        wide[k, : len(v)] = np.floor(64 * np.array(v))
    expected = []
    for k, (name, _) in enumerate(rows):
        if name is not None and name % 20 == 0:
            others = sorted((-int(wide[k] @ wide[j]), o is None, o or 0) for j, (o, _) in enumerate(rows) if j != k)[:6]
            expected += [(name, rank, None if missing else o, -score) for rank, (score, missing, o) in enumerate(others, 1)]
    odd = [r for r in vector_rows(7) if r not in rows]
    got = top_scores.top_scores(table(spark, rows + odd), F.col("vec_id") % 20 == 0, top=6, block_queries=block)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_search_with_few_rows_returns_all(spark):
    for count in (0, 1, 3):
        rows = table(spark, [(k, [1.0]) for k in range(count)])
        assert top_scores.top_scores(rows, F.col("vec_id") == 0).count() == max(0, count - 1)


def test_large_components_stay_exact_and_too_large_ones_are_an_error(spark):
    rows = [(0, [8000.0, 8001.0]), (1, [8000.0, -8001.0]), (2, [8000.5, 8000.0])]
    got = top_scores.top_scores(table(spark, rows), F.col("vec_id") == 0).collect()
    assert [r.score for r in got] == [64 * 64 * (8000 * 8000 + 8001 * 8000) + 32 * 64 * 8000, 64 * 64 * (8000**2 - 8001**2)]
    with pytest.raises(Exception, match="a component is not below"):
        table(spark, [(0, [1e9])]).select(vectors.whole_numbers("embedding", 64)).collect()

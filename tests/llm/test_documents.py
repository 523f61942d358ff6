"""Corpus operators against brute force, on small texts made up for the tests."""

import functools
import hashlib
import itertools
import random
import re
from collections import Counter

import pytest

from mobipanel.llm import decontamination, mixing, repeats, sharding, shingle_join, spot_signatures, url_rules

DOCS = "doc_id LONG, text STRING, source STRING"


def word(rnd):
    return "".join(rnd.choice("abcdé") for _ in range(rnd.randint(1, 5)))


@pytest.fixture(scope="module")
def rows():
    """Copies, edited copies, shared passages, a repeated row, nulls and short texts."""
    rnd = random.Random(4)
    texts = [" ".join(word(rnd) for _ in range(rnd.randint(40, 160))) for _ in range(40)]
    passage = " ".join(word(rnd) for _ in range(80))
    for k in range(12):
        words = texts[k].split()
        words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(texts[k + 12] + "\n" + passage)
    texts += [texts[0], texts[0].upper(), None, "", "  \t", "one", "one", "ab " * 300, "é" * 260, "a b c d"]
    out = [(i, t, rnd.choice(["x", "y", "z", None])) for i, t in enumerate(texts)]
    return [*out, out[3], (None, "no id", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).checkpoint()


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(sets):
    """The smallest id that links reach from each set, comparing all pairs."""
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if v == old else v for k, v in root.items()}
    return root


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {i: shingle_set(t) for i, t, _ in rows if i is not None}
    root = linked(sets)
    got = shingle_join.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(sets[i]), root[i]) for i in sets}
    assert len({v for v in root.values()}) < len(root) - 10


def test_near_duplicates_among_frequent_shingles_match_all_pairs(spark):
    """Texts put together from a few phrases, so that most shingles are in many of them."""
    rnd = random.Random(8)
    phrases = [[" ".join(f"{word(rnd)}{k}{v}{n}" for n in range(6)) for v in range(2)] for k in range(20)]
    texts = [" ".join(p[rnd.randrange(2) if k % 2 else 0] for k, p in enumerate(phrases)) for _ in range(240)]
    sets = {i: shingle_set(t) for i, t in enumerate(texts)}
    often = sum(n >= shingle_join.FREQUENT for n in Counter(itertools.chain(*sets.values())).values())
    root = linked(sets)
    assert often > 100 and 10 < len(set(root.values())) < len(set(texts)) - 10
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING").repartition(3).checkpoint()
    assert {r.doc_id: r.component_id for r in shingle_join.near_duplicates(table).collect()} == root


def test_block_comparison_finds_every_link(spark):
    """Sets around a centre that are far from it but near one another."""
    base = list(range(100))
    rows = [(0, 100, 0, base, [])]
    for k in range(1, 9):
        rows.append((k, 100, 0, sorted(base[:70] + [200 + i for i in range(28)] + [1000 + 2 * k, 1001 + 2 * k]), []))
    sets = spark.createDataFrame(rows, "node LONG, n LONG, own LONG, rare ARRAY<LONG>, frequent ARRAY<LONG>")
    members = spark.createDataFrame([(0, k, k > 0) for k in range(9)], "main LONG, node LONG, apart BOOLEAN")
    near = {frozenset((r.a, r.b)) for r in shingle_join._compared(members, sets, 80).collect()}
    seen, grown = {1}, True
    while grown:
        grown = {x for link in near if link & seen for x in link} - seen
        seen |= grown
    assert seen == set(range(1, 9))


def test_repeats_match_every_string(docs, rows):
    texts = [(t or "").encode() for _, t, _ in rows]
    seen = {}
    for t in texts:
        for i in range(len(t) - 199):
            seen[t[i : i + 200]] = seen.get(t[i : i + 200], 0) + 1
    expected = []
    for (doc_id, _, _), t in zip(rows, texts, strict=True):
        gone = set()
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        expected.append((doc_id, len(t), len(gone), bytes(c for i, c in enumerate(t) if i not in gone)))
    got = [(r.doc_id, r.n_bytes, sum(x.stop - x.start for x in r.removed), bytes(r.kept)) for r in repeats.without_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(e[2] for e in expected) > 1000


def test_signatures(spark, docs):
    a, b = "The quick brown fox and the lazy dog.", "the QUICK brown -- fox, and THE lazy dog"
    frame = spark.createDataFrame([(a, b, "something else entirely", "", "the of and")], "a STRING, b STRING, c STRING, d STRING, e STRING")
    own = {c: spot_signatures.signatures(c) for c in frame.columns}
    got = frame.select(
        spot_signatures.likeness(own["a"], own["b"]), spot_signatures.likeness(own["a"], own["c"]), spot_signatures.likeness(own["d"], own["d"]),
        spot_signatures.likeness(own["d"], own["e"]), spot_signatures.fingerprint(own["d"])).first()
    assert tuple(got) == (1.0, 0.0, 1.0, 0.0, "00000000:")


@pytest.mark.parametrize("at_least", [0.5, 0.8, 1.0])
def test_similar_texts_are_those_of_all_pairs(spark, monkeypatch, at_least):
    monkeypatch.setattr(spot_signatures, "OFTEN", 0.1)
    rnd = random.Random(12)
    texts = []
    for _ in range(25):
        words = [f"the {word(rnd)}x" for _ in range(rnd.randint(1, 40))]
        texts += [" ".join(words[:k]) for k in {len(words), len(words) * 4 // 5, len(words) // 2}]
        words[rnd.randrange(len(words))] = "the changed"
        texts += [" ".join(words), " ".join(words).upper() + "!"]
    texts += [None, "", "", "the end of it " * 3000, texts[0]]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id LONG, text STRING, _set STRING").repartition(3)
    sets = {}
    for r in docs.select("doc_id", spot_signatures.signatures("text").alias("s")).orderBy("doc_id").collect():
        sets.setdefault(frozenset(r.s), r.doc_id)
    expected = {tuple(sorted((i, j))): len(a & b) / len(a | b) for (a, i), (b, j) in itertools.combinations(((s, i) for s, i in sets.items() if s), 2)
                if len(a & b) >= at_least * len(a | b)}
    got = spot_signatures.similar_texts(docs, at_least).collect()
    assert len(got) == len(expected) and {(r.a, r.b): r.likeness for r in got} == pytest.approx(expected)
    assert bool(expected) == (at_least < 1)


def test_fingerprints_use_the_next_document(spark, scratch_dir):
    rnd = random.Random(9)
    texts = {i: " ".join(word(rnd) for _ in range(rnd.randint(0, 40))) for i in rnd.sample(range(10_000), 90)}
    spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING").write.parquet(f"{scratch_dir}/documents.parquet")
    order = sorted(texts, reverse=True)
    expected = {}
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        t, k = texts[i], len(texts[i]) // 3
        expected[i] = hashlib.sha256((t[: len(t) - k] + texts[after][:k]).encode()).hexdigest()
    assert {r.doc_id: r.edited_sha256 for r in spot_signatures.document_fingerprints(spark, scratch_dir).collect()} == expected


def kept_bytes(text, counts):
    covered = bytearray(len(text))
    for k in range(len(text) - 199):
        if counts[text[k : k + 200]] > 1:
            covered[k : k + 200] = b"x" * 200
    return bytes(b for b, c in zip(text, covered, strict=True) if not c)


@pytest.mark.parametrize("refine", [False, True])
def test_repeats_around_a_common_line_match_every_string(spark, monkeypatch, refine):
    """A line that many texts share, each with other text around it, and a very long text."""
    if refine:  # as if every shared bucket were crowded
        monkeypatch.setattr(repeats, "crowded_buckets", functools.partial(repeats.crowded_buckets, shares=(0.0, 0.0)))
    rnd = random.Random(8)
    line = "".join(rnd.choice("abcdé") for _ in range(150))
    fill = ["".join(rnd.choice("xyz ") for _ in range(rnd.randint(0, 90))) for _ in range(12)]
    texts = [rnd.choice(fill) + line + rnd.choice(fill) for _ in range(120)]
    texts += ["".join(rnd.choice("pqrs") for _ in range(300_000)) + texts[0] + texts[1], None, "", line, texts[5]]
    rows = [(k if k % 7 else None, t, 1, "x") for k, t in enumerate(texts)]
    counts = Counter(t[k : k + 200] for t in (((t or "").encode()) for t in texts) for k in range(len(t) - 199))
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id LONG, text STRING, doc INT, bucket STRING").repartition(3)).collect()
    expected = [(i, len((t or "").encode()), kept_bytes((t or "").encode(), counts)) for i, t, *_ in rows]
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got), key=str) == sorted(expected, key=str)


def test_mix_meets_targets_and_repeats_itself(docs, rows, nothing):
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=repr)
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= 60
        assert max(r.copies for r in mine) <= 3
    total = sum(r.size for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(total)
    taken = mixing.take(docs, mixing.mix_sources(docs))
    assert taken.columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_mix_keeps_documents_with_large_or_missing_ids(spark):
    rows = [(2**53 + k, f"{k} " * (k % 7 + 1), "a", 1) for k in range(1, 21)] + [(None, "no id " * 3, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, copies INT")
    got = mixing.mix_sources(docs)
    assert {r.doc_id for r in got.collect()} == {r[0] for r in rows}
    # A single source keeps all of itself.
    assert sorted(map(tuple, mixing.take(docs, got).collect()), key=repr) == sorted(rows, key=repr)


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["Is it seven x 8?", "it  is SEVEN x 8", "seven x 80", "eleven x 8", "seven x 9", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    benchmark = spark.createDataFrame([(1, "Seven x 8"), (2, " "), (3, "x 8?")], "item_id LONG, text STRING")
    found = docs.select("doc_id", decontamination.found_items("text", benchmark).alias("found")).collect()
    assert [[m.item_id for m in r.found] for r in sorted(found)] == [[1, 3], [1], [], [], [], []]


def test_jump_shards_only_grow_into_the_new_one(docs, rows):
    got = sharding.with_slots(sharding.deal(docs, 7)).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 7) for r in got)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_extra_columns_stay(spark, nothing):
    """Whatever the other columns are called."""
    names = ["_part", "_group", "_place", "_judged", "group", "place", "row", "found", "offset"]
    rows = spark.createDataFrame([(k, f"http://a.net/{k}", *range(len(names))) for k in range(6)], f"doc_id LONG, url STRING, {', '.join(f'{n} INT' for n in names)}")
    for got in (sharding.with_slots(sharding.deal(rows, 2)), url_rules.judge(rows, url_rules.RULES)):
        assert got.columns[: len(rows.columns)] == rows.columns
        assert sorted(map(tuple, got.select(rows.columns).collect())) == sorted(map(tuple, rows.collect()))
    assert sharding.with_slots(sharding.deal(nothing)).count() == 0


def test_url_rules_match_a_plain_search(spark):
    rules = [*url_rules.RULES, ("a.com/x", "block"), ("com/x/y/", "allow")]
    hosts = ["example.com", "www.example.com", "Blog.Example.COM", "b.a.com", "xcom", "site.net", "com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/en", "/x/y/z?q=/en/", "/fr/#top", "?/en/")] + [None, "example.com/en/", "://", "a://b://c"]
    frame = spark.createDataFrame([(u,) for u in urls], "url STRING")
    for r in url_rules.judge(frame, rules).collect():
        fits = [(len(rule), rule, v) for rule, v in rules for h, p in [(rule.split("/")[0], rule[len(rule.split("/")[0]) :])]
                if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow")), r


def edit_distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for k, b in enumerate(text, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (a != b))
    return min(row)


def test_bit_parallel_distance_matches_the_matrix():
    rnd = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rnd.choice("abc") for _ in range(rnd.randint(1, n))) for n in (12, 30))
        assert decontamination.closest(decontamination.letter_places(item), len(item), text)[0] == edit_distance_within(item, text)


def test_edited_benchmark_items_are_found(spark, nothing):
    item = "It was the best of times, it was the worst of times, it was the age of wisdom"
    texts = [f"Before. {item.upper()} after", item.replace("best", "bast").replace("age", "ag"), item[:40], None, "", item.replace("times", "years")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "short"), (5, item)], "item_id LONG, text STRING")
    found = docs.select("doc_id", decontamination.found_items("text", benchmark).alias("f")).collect()
    assert {r.doc_id: [(m.item_id, m.edits) for m in r.f] for r in found} == {0: [(5, 0)], 1: [(5, 2)], 2: [], 3: [], 4: [], 5: []}
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_empty_tables(nothing):
    assert shingle_join.near_duplicates(nothing).count() == 0
    assert repeats.without_repeats(nothing).count() == 0
    assert sharding.with_slots(sharding.deal(nothing)).count() == 0

"""Held-out accuracy of the classifiers, and exact round trips of token files."""

import io
import math
import os
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from mobipanel.llm import language, quality, token_files


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_quality_of_held_out_documents(spark, root):
    scored = quality.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out")
    rows = scored.select("quality", "predicted").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) >= 0.9


def test_quality_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id LONG, text STRING")
    assert quality.good_documents(docs, spark.createDataFrame([], "doc_id LONG, quality INT")).count() == 3


def test_language_of_held_out_documents(spark, root):
    guessed = language.document_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = guessed.where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) >= 0.95


def piece_places(pieces, names):
    return [int(pieces.within(language._letters(pa.array([p]))[0])[len(p) - 1, 0, 0]) for p in names]


def test_language_needs_a_letter(spark):
    pieces = language.Pieces(["a", "b", "ab"])
    chances = np.full((pieces.count, 2), 0.1)
    chances[pieces.none] = 0
    chances[piece_places(pieces, ["a", "b"])] = [[0.6, 0.1], [0.1, 0.6]]
    docs = spark.createDataFrame([(t,) for t in (None, "", "12 !", "aa", "bbb", "B" * 60)], "text STRING")
    got = docs.select("text", language.language_of("text", ["x", "y"], pieces, chances).alias("g")).collect()
    assert {r.text: r.g.lang for r in got} == {None: "und", "": "und", "12 !": "und", "aa": "x", "bbb": "y", "B" * 60: "y"}


def test_forward_sums_all_segmentations():
    pieces = language.Pieces(["a", "ab", "b"])
    chances = np.zeros((pieces.count, 1))
    chances[piece_places(pieces, ["a", "ab", "b"])] = [[0.5], [0.2], [0.3]]
    # ab | ab, a b | ab, ab | a b, a b | a b
    assert np.exp(language.word_evidence(pa.array(["abab"]), pieces, chances))[0, 0] == pytest.approx((0.2 + 0.15) ** 2)


def test_long_words_and_pieces_are_summed_exactly(monkeypatch):
    names = ["a", "b", "ab", "abababababab"]
    pieces = language.Pieces(names)
    chances = np.zeros((pieces.count, 2))
    chances[piece_places(pieces, names)] = [[0.02, 0.3], [0.01, 0.2], [0.03, 0.1], [0.001, 0.1]]
    by_name = dict(zip(names, chances[piece_places(pieces, names)], strict=True))

    def plain(word):
        """Sums of all segmentations, as fractions of whole numbers."""
        sums = [[Fraction(1)] * 2]
        for end in range(1, len(word) + 1):
            ending = [(len(n), c) for n, c in by_name.items() if word[:end].endswith(n)]
            sums.append([sum(sums[end - size][k] * Fraction(c[k]) for size, c in ending) for k in range(2)])
        return [math.log(s.numerator) - math.log(s.denominator) for s in sums[-1]]

    words = ["ab" * 30, "a" * 60, "ab" * 200, "b", "abababababab"]
    for letters in (1 << 18, 40):
        monkeypatch.setattr(language, "_LETTERS", letters)
        np.testing.assert_allclose(language.word_evidence(pa.array(words), pieces, chances), [plain(w) for w in words])


def test_token_file_answers_match_the_ids():
    ids = np.random.default_rng(3).integers(0, 40, 3000).astype(np.uint32)
    file = token_files.TokenFile(io.BytesIO(token_files.pack_ids(ids, [4, None], np.array([1000, 2000]))))
    assert (file.ids() == ids).all()
    assert file.documents()[0] == [4, None]
    for place in (0, 17, 2999):
        assert file.access(place) == ids[place]
        assert file.rank(int(ids[place]), place) == (ids[:place] == ids[place]).sum()
    assert file.count(7) == (ids == 7).sum() and file.count(99) == 0
    assert [file.select(7, k) for k in (0, 5)] == np.flatnonzero(ids == 7)[[0, 5]].tolist()
    assert token_files.TokenFile(io.BytesIO(token_files.pack_ids(ids[:0], [], np.zeros(0, int)))).ids().size == 0


def test_tokens_read_back_equal_plain_encoding(spark, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    # The end mark and the odd capitals are made up for the test.
    texts = {3: "<|endoftext|> Hello WORLD. <|startoftext|>", 4: "ΑΣ σς İ ıI ﬁ ǅ a\x1cb (no) 12.5% 中文。 K Å", 9: "It's a test, isn't it? 123 ÀÉ 'quoted'", 2: None, 5: "", 7: "a\u00a0b\u2003c e\u0301 " * 20, 1: "the### THE!!"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")
    files = token_files.write_tokens(docs, f"file://{scratch_dir}/tokens", path, file_tokens=50)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(files, f"file://{scratch_dir}/tokens").collect()}
    plain, start = Tokenizer.from_file(path), 0
    for doc_id in sorted(texts):
        ids = [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, ids)
        start += len(ids)


def test_repeated_and_missing_rows_have_tokens_of_their_own(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    for name, rows in {"none": [], "some": [(1, "a b"), (1, "a b"), (None, "c"), (None, None)]}.items():
        docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
        files = token_files.write_tokens(docs, f"file://{scratch_dir}/{name}", path)
        got = token_files.read_tokens(files, f"file://{scratch_dir}/{name}").orderBy("start").collect()
        assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: i or 0)
        assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()

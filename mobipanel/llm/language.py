"""Telling languages apart by unigram pieces over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; the forward algorithm sums the
probability of all of them.  A text's language is the one under which its words
are likeliest.  The probabilities come from expectation maximisation over the
words of a bounded number of documents of each language.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.llm.words import mix, slices, split_words

VOCABULARY = "piece_bpe_32k.model"
# Documents of each language that its probabilities are fitted on, at most.
FIT_DOCS = 400
UNDETERMINED = "und"
# Distinct words that the probabilities are fitted on, the most frequent first, and
# their letters, at most.  Scoring knows no such bounds.
FIT_WORDS = 500_000
FIT_LETTERS = 40
# Letters of words that are scored at a time, and steps between two changes of scale.
_LETTERS = 1 << 18
_SCALE_STEPS = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def vocabulary_pieces(path: str) -> list[str]:
    """The letter-only pieces of a SentencePiece model, lower-cased."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha())


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each word, padded with 0, and the words' lengths."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    table = np.zeros((len(words), int(lengths.max(initial=1))), np.uint64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = flat
    return table, lengths


class Pieces:
    """Looks up which parts of words are pieces."""

    def __init__(self, pieces: list[str]):
        letters, lengths = _letters(pa.array(pieces, pa.string()))
        hashes = np.zeros(len(pieces), np.uint64)
        for k in range(letters.shape[1]):
            hashes = np.where(k < lengths, self._next(hashes, letters[:, k]), hashes)
        order = np.argsort(hashes)
        self.hashes, self.longest = hashes[order], letters.shape[1]
        self.count = len(pieces) + 2
        self.unknown, self.none = len(pieces), len(pieces) + 1  # a letter that is no piece; no piece at all

    @staticmethod
    def _next(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        return mix(hashes * _STEP + letters)

    def within(self, letters: np.ndarray) -> np.ndarray:
        """The piece of each (size - 1, word, start), or ``none``."""
        words, width = letters.shape
        found = np.full((self.longest, words, width), self.none, np.int32)
        hashes = np.zeros((words, width), np.uint64)
        for size in range(1, min(self.longest, width) + 1):
            hashes = self._next(hashes[:, : width - size + 1], letters[:, size - 1 :])
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[at] == hashes
            found[size - 1, :, : width - size + 1] = np.where(hit, at, self.unknown if size == 1 else self.none)
        return found


def forward(found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Probability of each word's first 0, 1, ... letters under each language,
    summed over all segmentations: (letters + 1, words, languages)."""
    longest, words, width = found.shape
    sums = np.zeros((width + 1, words, chances.shape[1]))
    sums[0] = 1
    for end in range(1, width + 1):
        for size in range(1, min(longest, end) + 1):
            sums[end] += sums[end - size] * chances[found[size - 1, :, end - size]]
    return sums


def _evidence(letters: np.ndarray, sizes: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """``forward`` for words of any length: only the sums that further pieces can still
    reach are held, and they are brought back to scale on the way."""
    words, width = letters.shape
    ahead = np.zeros((pieces.longest + 1, words, chances.shape[1]))
    ahead[0] = 1
    scale, out = np.zeros((2, words, chances.shape[1]))
    block = max(pieces.longest, _LETTERS // words)
    for place in range(width + 1):
        done = np.flatnonzero(sizes == place)
        out[done] = np.log(np.maximum(ahead[0, done], 1e-300)) + scale[done]
        if place == width:
            return out
        if place % block == 0:
            found = pieces.within(letters[:, place : place + block + pieces.longest - 1])
        for size in range(1, min(pieces.longest, width - place) + 1):
            piece = found[size - 1, :, place % block]
            hit = np.flatnonzero(piece != pieces.none)
            ahead[size, hit] += ahead[0, hit] * chances[piece[hit]]
        ahead[:-1] = ahead[1:]
        ahead[-1] = 0
        if place % _SCALE_STEPS == _SCALE_STEPS - 1:
            most = np.maximum(ahead.max(axis=0), 1e-300)
            ahead /= most
            scale += np.log(most)
    return out


def word_evidence(words: pa.Array, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log-probability of each word under each language."""
    out = np.zeros((len(words), chances.shape[1]))
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    order, at = np.argsort(lengths, kind="stable"), 0
    while at < len(order):
        count = min(8192, len(order) - at)
        while count > 1 and count * lengths[order[at + count - 1]] > _LETTERS:
            count //= 2
        rows = order[at : at + count]
        out[rows] = _evidence(*_letters(words.take(pa.array(rows))), pieces, chances)
        at += count
    return out


def fit_pieces(words: list[str], counts: np.ndarray, pieces: Pieces, rounds: int = 3) -> np.ndarray:
    """Piece probabilities of each language: (pieces, languages).

    ``counts`` tells how often each word occurs in each language.  Words of more than
    ``FIT_LETTERS`` are left to scoring.
    """
    short = np.array([len(w) <= FIT_LETTERS for w in words], bool)
    words, counts = pa.array([w for w, s in zip(words, short, strict=True) if s], pa.string()), counts[short]
    chances = np.full((pieces.count, counts.shape[1]), 1.0 / pieces.count)
    chances[pieces.none] = 0
    order = np.argsort(pc.utf8_length(words).to_numpy(zero_copy_only=False), kind="stable")
    for _ in range(rounds):
        expected = np.full_like(chances, 0.01)
        for at in range(0, len(order), 8192):
            rows = order[at : at + 8192]
            letters, sizes = _letters(words.take(pa.array(rows)))
            found = pieces.within(letters)
            before = forward(found, chances)
            width = letters.shape[1]
            after = np.zeros_like(before)
            after[sizes, np.arange(len(rows))] = counts[rows] / np.maximum(before[sizes, np.arange(len(rows))], 1e-300)
            for start in range(width - 1, -1, -1):
                for size in range(1, min(pieces.longest, width - start) + 1):
                    piece = found[size - 1, :, start]
                    share = chances[piece] * after[start + size]
                    after[start] += share
                    for language in range(counts.shape[1]):
                        expected[:, language] += np.bincount(piece, before[start, :, language] * share[:, language], pieces.count)
        expected[pieces.none] = 0
        chances = expected / expected.sum(axis=0)
    return chances


def fit_languages(docs: DataFrame, pieces: Pieces, max_docs: int = FIT_DOCS) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (``doc_id``, ``text``, ``lang``) and their piece
    probabilities.  Rows with a null text or language don't count."""
    labelled = docs.where("text is not null and lang is not null")
    # One row for each language.  Its documents are thinned by hash before they are
    # ranked, so that only a few times as many as wanted meet in a task.
    sizes = labelled.groupBy(F.col("lang").alias("_of")).agg(F.count(F.lit(1)).alias("_docs"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) <= 4 * max_docs / F.col("_docs")
    ranked = labelled.join(F.broadcast(sizes), F.col("lang") == F.col("_of")).where(drawn).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
    chosen = ranked.select("doc_id", "lang", "_rank").where(F.col("_rank") <= max_docs).select("doc_id", F.col("lang").alias("_lang"))
    # At most max_docs ids of each language are broadcast.
    words = docs.join(F.broadcast(chosen.distinct()), "doc_id").select(
        "_lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    frequent = words.groupBy("_lang", "word").count().orderBy(F.desc("count"), "word", "_lang").limit(FIT_WORDS)
    found = sorted(frequent.collect(), key=lambda r: (r[1], r[0]))
    languages = sorted({r[0] for r in found})
    places = {w: i for i, w in enumerate(dict.fromkeys(r[1] for r in found))}
    counts = np.zeros((len(places), len(languages)))
    for language, word, count in found:
        counts[places[word], languages.index(language)] = count
    return languages, fit_pieces(list(places), counts, pieces)


def language_of(text: Column | str, languages: list[str], pieces: Pieces, chances: np.ndarray) -> Column:
    """A struct of the likeliest language (``lang``) and its probability (``score``).

    A null text, or one without a letter, is ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def guess(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices([pa.record_batch([pc.utf8_lower(texts)], ["text"])]):
            words = split_words(part.column("text"), breaks=_BREAKS)
            coded = words.array().dictionary_encode()
            evidence = word_evidence(coded.dictionary.cast(pa.large_string()), pieces, chances)
            total = np.zeros((part.num_rows, len(languages)))
            some = np.flatnonzero(np.diff(words.first))
            if len(some):
                total[some] = np.add.reduceat(evidence[coded.indices.to_numpy()], words.first[some])
            likely = np.exp(total - total.max(axis=1, keepdims=True))
            names += [languages[k] for k in total.argmax(axis=1)]
            scores += (likely.max(axis=1) / likely.sum(axis=1)).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not languages:
        return nothing
    return F.when(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike(r"\p{L}"), guess(text)).otherwise(nothing)


def held_out() -> Column:
    """Whether a document's id keeps it out of learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    pieces = Pieces(vocabulary_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)))
    languages, chances = fit_languages(docs.where(~held_out()), pieces)
    guessed = docs.select("doc_id", held_out().alias("held_out"), language_of("text", languages, pieces, chances).alias("_guess"))
    return guessed.select("doc_id", "held_out", F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score"))

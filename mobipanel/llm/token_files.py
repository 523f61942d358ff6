"""Token ids of a corpus in compressed files that can be searched.

Documents lie in ascending doc_id order over many files.  A file holds its ids
as a wavelet matrix: one plane of bits for each binary digit, in which the ids
were dealt into those with 0 and those with 1 before the next plane.  Planes are
compressed in blocks, with the number of ones before each block.  So the id at
any place, the number of an id's occurrences and their places come from a few
blocks, and the whole sequence from reversing the deals.
"""

from __future__ import annotations

import io
import json
import os
import re
import unicodedata
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.llm.storage import stored
from mobipanel.llm.words import slices
from mobipanel.sources.storage import checkpoint_root

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Ids in a file, about; a longer document is not cut.
FILE_TOKENS = 8 << 20
_BLOCK_BYTES = 1 << 15
_CACHED_WORDS = 800_000
_MARKS = ".,;:!?()\"-"
# Words that tell how a tokenizer treats letters, accents and the marks behind them.
_PROBES = "a word. größer, señor!? été... naïve: 中文 слово; (no) x-ray 4th it's"


def pack_ids(ids: np.ndarray, doc_ids: list[int | None], lengths: np.ndarray) -> bytes:
    """The file of a run of documents: ``lengths`` tells how many ids each has."""
    compress = zstandard.ZstdCompressor(level=1).compress
    digits = max(1, int(ids.max(initial=0)).bit_length())
    body, planes, zeros = io.BytesIO(), [], []

    def put(data: bytes) -> list[int]:
        at = body.tell()
        body.write(compress(data))
        return [at, body.tell() - at]

    rest = ids.astype(np.uint16 if digits <= 16 else np.uint32)
    for digit in range(digits - 1, -1, -1):
        ones = (rest >> digit & 1).astype(bool)
        bits = np.packbits(ones, bitorder="little")
        blocks = [bits[a : a + _BLOCK_BYTES] for a in range(0, len(bits), _BLOCK_BYTES)]
        counts = np.cumsum([0, *(int(np.bitwise_count(b).sum()) for b in blocks)])
        planes.append([[*put(b.tobytes()), int(before)] for b, before in zip(blocks, counts[:-1], strict=True)])
        rest = np.concatenate([rest[~ones], rest[ones]])
        zeros.append(len(rest) - int(counts[-1]))
    docs = put(json.dumps({"doc_ids": doc_ids, "lengths": lengths.tolist()}).encode())
    head = compress(json.dumps({"tokens": len(ids), "planes": planes, "zeros": zeros, "docs": docs}).encode())
    return b"".join([len(head).to_bytes(8, "little"), head, body.getbuffer()])


class TokenFile:
    """Reads an open file without loading all of it."""

    def __init__(self, file):
        self.file = file
        size = int.from_bytes(file.read(8), "little")
        head = json.loads(self._open(file.read(size)))
        self.start = 8 + size
        self.tokens, self.planes, self.zeros, self.docs = (head[k] for k in ("tokens", "planes", "zeros", "docs"))
        self.bits = lru_cache(64)(self._bits)

    @staticmethod
    def _open(data: bytes) -> bytes:
        return zstandard.ZstdDecompressor().decompress(data)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(self.start + at)
        return self._open(self.file.read(size))

    def _bits(self, plane: int, block: int) -> np.ndarray:
        at, size, _ = self.planes[plane][block]
        return np.unpackbits(np.frombuffer(self._read(at, size), np.uint8), bitorder="little")

    def _ones(self, plane: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        if place >= self.tokens:
            return self.tokens - self.zeros[plane]
        block, inside = divmod(place, _BLOCK_BYTES * 8)
        return self.planes[plane][block][2] + int(self.bits(plane, block)[:inside].sum())

    def access(self, place: int) -> int:
        """The id at ``place``, from 0."""
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        value = 0
        for plane, zeros in enumerate(self.zeros):
            block, inside = divmod(place, _BLOCK_BYTES * 8)
            one = int(self.bits(plane, block)[inside])
            value = value << 1 | one
            ones = self._ones(plane, place)
            place = zeros + ones if one else place - ones
        return value

    def rank(self, token: int, place: int) -> int:
        """Occurrences of ``token`` before ``place``."""
        if token < 0 or token >> len(self.zeros):
            return 0
        first, place = 0, min(place, self.tokens)
        for plane, zeros in enumerate(self.zeros):
            one = token >> (len(self.zeros) - 1 - plane) & 1
            a, b = self._ones(plane, first), self._ones(plane, place)
            first, place = (zeros + a, zeros + b) if one else (first - a, place - b)
        return place - first

    def count(self, token: int) -> int:
        return self.rank(token, self.tokens)

    def select(self, token: int, number: int) -> int:
        """The place of the occurrence ``number``, from 0, of ``token``."""
        if not 0 <= number < self.count(token):
            raise IndexError(number)
        low, high = 0, self.tokens
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > number else (middle, high)
        return low

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.tokens, np.uint32)
        for plane in range(len(self.zeros) - 1, -1, -1):
            packed = b"".join(self._read(at, size) for at, size, _ in self.planes[plane])
            ones = np.unpackbits(np.frombuffer(packed, np.uint8), count=self.tokens, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[~ones] = values[: self.zeros[plane]]
            above[ones] = values[self.zeros[plane] :] | np.uint32(1 << (len(self.zeros) - 1 - plane))
            values = above
        return values

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """The doc_id and number of ids of each document."""
        docs = json.loads(self._read(*self.docs))
        return docs["doc_ids"], np.array(docs["lengths"], np.int64)


class _Letters(dict):
    """How a tokenizer writes each letter (by its code) before it looks for tokens."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(code)))
        self[code] = "".join(piece for piece, _ in pieces)
        return self[code]


class Encoder:
    """Encodes texts with a tokenizer that drops white space and treats the words
    between it one by one.

    A word is encoded once and looked up when it comes again.  Most words are
    lower-case letters with a mark behind them; these go straight to the tokenizer's
    model, which is several times faster than its whole chain, if the tokenizer turns
    out to treat letters and marks apart.  Texts with one of its added tokens, such as
    an end mark, are encoded as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.added = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.letters, self.marks = _Letters(self.tokenizer), {"": []}
        self.known: dict[str, bytes] = {"": b""}
        self.ignores_case = self.whole("A Word") == self.whole("a word")
        self.apart = bool(self.tokenizer.normalizer and self.tokenizer.pre_tokenizer) and all(self.word(w) in (None, self.whole(w)) for w in _PROBES.split())

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def word(self, word: str) -> list[int] | None:
        """The ids of lower-case letters with marks behind them; None for other words."""
        letters = word.rstrip(_MARKS)
        if not letters.isalpha() or letters != letters.lower() or not unicodedata.is_normalized("NFC", letters):
            return None
        marks = word[len(letters) :]
        if marks not in self.marks:
            self.marks[marks] = self.whole(marks)
        return [token.id for token in self.tokenizer.model.tokenize(letters.translate(self.letters))] + self.marks[marks]

    def learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            ids = self.word(word) if self.apart else None
            if ids is None:
                rest.append(word)
            else:
                self.known[word] = array("I", ids).tobytes()
        for at in range(0, len(rest), 10_000):
            part = rest[at : at + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[word] = array("I", found.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        texts = texts.fill_null("")
        marked = pc.match_substring_regex(texts, self.added) if self.added else pa.array([False] * len(texts))
        plain = pc.if_else(marked, "", texts)
        words = pc.ascii_split_whitespace(pc.ascii_lower(plain) if self.ignores_case else plain)
        counts, coded = words.value_lengths().to_numpy(), words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > _CACHED_WORDS:
            self.known = {"": b""}
        self.learn([w for w in distinct if w not in self.known])
        ids = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, pool = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), np.uint32)
        which = coded.indices.to_numpy().astype(np.int64)
        taken = sizes[which]
        before = np.append(0, np.cumsum(taken))
        places = np.arange(before[-1]) + np.repeat(starts[which] - before[:-1], taken)
        ends = before[np.cumsum(counts)]
        found, lengths = pool[places], np.diff(ends, prepend=0)
        whole = np.flatnonzero(marked.to_numpy(zero_copy_only=False))
        if len(whole):
            own = [self.whole(t) for t in texts.take(pa.array(whole)).to_pylist()]
            lengths[whole] = [len(ids) for ids in own]
            found = np.insert(found, np.repeat(ends[whole], lengths[whole]), np.concatenate(own).astype(np.uint32))
        return found, lengths


def _write_files(batches: Iterable[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, file_tokens: int) -> Iterator[pa.RecordBatch]:
    """Encode the documents of a task, in order, and write a file whenever there
    are enough; gives one row per file."""
    encoder, part, number = Encoder(tokenizer), TaskContext.get().partitionId(), 0
    ids, sizes, docs = [], [], []
    store, base = pyarrow.fs.FileSystem.from_uri(folder)

    def write() -> pa.RecordBatch:
        nonlocal number, ids, sizes, docs
        all_ids, lengths = np.concatenate(ids), np.concatenate(sizes)
        # A repeated attempt writes files of its own; only those listed count.
        name = f"{base}/{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(name) as out:
            out.write(pack_ids(all_ids, docs, lengths))
        row = pa.record_batch([[part], [number], [name], [len(all_ids)]], schema=pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("tokens", pa.int64())]))
        ids, sizes, docs, number = [], [], [], number + 1
        return row

    for batch in slices(batches):
        found, lengths = encoder.encode(batch.column("text"))
        ends = np.cumsum(lengths)
        ids.append(np.insert(found, ends, end_id).astype(np.uint32))
        sizes.append(lengths + 1)
        docs += batch.column("doc_id").to_pylist()
        if sum(map(len, ids)) >= file_tokens:
            yield write()
    if docs:
        yield write()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the texts of ``docs`` (``doc_id``, ``text``) to files in ``folder``.

    ``folder`` is a URI that executors can write to.  Null texts are empty; every
    document ends with ``end_id``; null ids come first and equal ones in the order
    of their texts.  Returns one row per file: ``part``, ``number``, ``path``,
    ``tokens`` and ``start``, the number of ids in all files before it.
    """
    store, base = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(
        lambda batches: _write_files(batches, folder, tokenizer, end_id, file_tokens), "part int, number int, path string, tokens long"), "token files")
    # One row per file, so this window stays small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """The documents in the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers)."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as file:
                    tokens = TokenFile(file)
                    ids, (doc_ids, lengths) = tokens.ids(), tokens.documents()
                ends = np.append(0, np.cumsum(lengths))
                for at in range(0, len(doc_ids), 1000):
                    cut = ends[at : at + 1001]
                    data = ids[cut[0] : cut[-1]].astype("<u4")
                    offsets = ((cut - cut[0]) * 4).astype(np.int64)
                    yield pa.record_batch([
                        pa.array(doc_ids[at : at + 1000], pa.int64()), pa.array(cut[:-1] + row["start"]), pa.array(np.diff(cut)),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cut) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    # A given number of partitions is kept: one file for each, about.
    return files.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents and read their places and checksums back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    folder = f"{checkpoint_root(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    files = write_tokens(docs, folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_tokens(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

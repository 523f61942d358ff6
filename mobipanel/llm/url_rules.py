"""Allowing and blocking web addresses by a sorted digest array.

Rules are written ``host/path``.  Their 64-bit xxHash digests lie sorted in one
file, followed by the rules themselves.  Spark brings the file to every
executor, where tasks map it into memory: a lookup is a vectorised binary
search over the digests, and a hit counts only if the stored rule is equal
letter by letter, so two rules or addresses with one digest are never mixed up.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.sources.storage import checkpoint_root

ALLOW, BLOCK = "allow", "block"
# The digest file is copied to every executor: about 60 bytes a rule.
MAX_RULES = 20_000_000
_HEAD = 4096

RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]


def pack_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """The digest file of ``(rule, verdict)`` pairs; of one rule with both
    verdicts, ``block`` holds."""
    verdicts: dict[str, str] = {}
    for rule, verdict in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"verdict of {rule!r} must be allow or block, not {verdict!r}")
        if verdicts.get(rule) != BLOCK:
            verdicts[rule] = verdict
        if len(verdicts) > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules")
    texts = list(verdicts)
    digests = np.array([xxhash.xxh64_intdigest(r) for r in texts], np.uint64)
    order = np.argsort(digests, kind="stable")
    encoded = [texts[i].encode() for i in order]
    # A rule can only fit an address at its own number of host labels and path length.
    shapes = sorted({_shape(r) for r in texts}, key=lambda s: (s[1], s[0]))
    shape_bytes = json.dumps(shapes).encode()
    head = json.dumps({"rules": len(texts), "shapes": len(shape_bytes)}).encode().ljust(_HEAD)
    starts = np.cumsum([0, *map(len, encoded)], dtype=np.int64)
    blocked = np.array([verdicts[texts[i]] == BLOCK for i in order], np.uint8)
    return b"".join([head, digests[order].tobytes(), starts.tobytes(), blocked.tobytes(), shape_bytes, *encoded])


def _shape(rule: str) -> tuple[int, int]:
    host, slash, path = rule.partition("/")
    return host.count(".") + 1, len(slash + path)


class RuleFile:
    """A digest file, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            head = json.loads(file.read(_HEAD))
        n, at = head["rules"], _HEAD
        self.map = np.memmap(path, np.uint8, "r")
        self.digests = self.map[at : at + 8 * n].view(np.uint64)
        at += 8 * n
        self.starts = self.map[at : at + 8 * (n + 1)].view(np.int64)
        at += 8 * (n + 1)
        self.blocked = self.map[at : at + n]
        at += n
        self.shapes = json.loads(self.map[at : at + head["shapes"]].tobytes())
        self.text_at = at + head["shapes"]

    def rule(self, i: int) -> str:
        return self.map[self.text_at + self.starts[i] : self.text_at + self.starts[i + 1]].tobytes().decode()

    def find(self, texts: list[str]) -> np.ndarray:
        """The place of each text among the rules, or -1."""
        found = np.full(len(texts), -1)
        if not texts or not len(self.digests):
            return found
        digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        first = np.searchsorted(self.digests, digests)
        hit = np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == digests)
        for i in hit:
            at = first[i]
            while at < len(self.digests) and self.digests[at] == digests[i]:
                if self.rule(at) == texts[i]:
                    found[i] = at
                    break
                at += 1
        return found

    def longest(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """The longest rule that fits each address, or -1; of equally long
        rules, the one with the longer host."""
        best = np.full(len(hosts), -1)
        length = np.full((len(hosts), 2), -1)
        labels = [h.split(".") for h in hosts]
        for depth, size in self.shapes:
            rows = [i for i, p in enumerate(paths) if len(p) >= size and len(labels[i]) >= depth]
            texts = [".".join(labels[i][-depth:]) + paths[i][:size] for i in rows]
            for i, at, text in zip(rows, self.find(texts), texts, strict=True):
                if at >= 0 and (now := (len(text), len(text) - size)) > tuple(length[i]):
                    best[i], length[i] = at, now
        return best


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the digest file to the shared folder and have Spark copy it to the
    executors; returns the name that tasks find it by."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    data = pack_rules(rules)
    for at in range(0, len(data), 4 << 20):
        out.write(bytearray(data[at : at + (4 << 20)]))
    out.close()
    spark.sparkContext.addFile(path)
    return name


def host_of(url: Column | str) -> Column:
    """The part after the first ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each address.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest fitting rule decides, and ``otherwise`` holds where none fits.
    A null address, or one without ``://``, has an empty host and path and fits
    no rule.  Columns of the four names are replaced; repeated rows are judged
    alike.
    """
    name = share_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def look_up(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        file = RuleFile(os.path.join(SparkFiles.getRootDirectory(), name))
        found = file.longest(hosts.tolist(), paths.tolist())
        return pd.DataFrame({
            "rule": [file.rule(i) if i >= 0 else None for i in found],
            "verdict": [(BLOCK if file.blocked[i] else ALLOW) if i >= 0 else otherwise for i in found]})

    judged = pages.withColumns({"host": host_of(url), "path": path_of(url)}).drop("rule", "verdict")
    return judged.select(F.struct("*").alias("row"), look_up("host", "path").alias("found")).select("row.*", "found.*")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's address under the registered rules."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, RULES).select("page_id", "host", "path", "rule", "verdict")

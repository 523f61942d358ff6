"""Comparing names that feeds spell differently."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def caseless(name: str) -> str:
    """A form that is equal for names that match under Unicode's canonical caseless
    matching: case and the way an accent is encoded don't matter, the accent does.
    White space at either end is dropped."""
    decomposed = unicodedata.normalize("NFD", name.strip(WHITE_SPACE))
    return unicodedata.normalize("NFD", decomposed.casefold())


def _caseless_all(names: pa.Array) -> pa.Array:
    return pa.array([None if n is None else caseless(n) for n in names.to_pylist()], pa.string())


def caseless_key(name: Column | str) -> Column:
    """``caseless`` for a column.  Spark has no Unicode normalisation of its own, so
    this runs in Python; use it on distinct names.

    Spark would move a condition on the key below a ``distinct`` and compute it for
    all rows there; it leaves expressions alone that it takes for non-deterministic.
    """
    return F.arrow_udf(_caseless_all, "string").asNondeterministic()(name)

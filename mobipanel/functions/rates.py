"""Per-capita rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_capita(count: str | Column, population: str | Column) -> Column:
    """``count / population`` as a plain ratio (no per-100,000 scaling).

    Null when either side is null or the population is zero.  The division
    only runs under a non-zero guard, so it is safe under ANSI mode and stays
    in generated code (``try_divide`` measured several times slower here).
    """
    count = F.col(count) if isinstance(count, str) else count
    population = F.col(population) if isinstance(population, str) else population
    return F.when(population != 0, count.cast("double") / population)


def with_rates(df: DataFrame, measures: dict[str, str], population: str) -> DataFrame:
    """Append one rate column per ``{output: count_column}`` entry."""
    return df.withColumns({out: per_capita(src, population) for out, src in measures.items()})

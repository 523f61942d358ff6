"""Least-squares slopes with a free constant for every unit and every day.

Units (such as states) may be many; days are few.  Each unit's constant drops out when
the unit's own mean is taken from its values.  What remains are sums over units for
pairs of days, which Spark adds up, and one small system of equations for each fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows and columns of the sums beside those of the days, which have larger numbers.
_X, _Y, _PAIRS = (-(1 << 30) - k for k in range(3))
# Units that are taken apart at a time.
_UNITS = 1024
# What is smaller than this share of its total is rounding.
_ROUNDING = 1e-10


def _within(values: np.ndarray, known: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each row's values less their mean; zero where unknown or equal up to rounding."""
    values = np.where(known, values, 0.0)
    apart = np.where(known, values - values.sum(1, keepdims=True) / sizes, 0.0)
    return np.where(np.abs(apart) > 1e-13 * np.abs(values).max(1, keepdims=True), apart, 0.0)


def _sums(variants: list[int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each batch of units as its sums for every group, variant and pair of days."""

    def entries(group: str | None, variant: int, x: np.ndarray, y: np.ndarray, first: int) -> pa.RecordBatch:
        known = ~(np.isnan(x) | np.isnan(y))
        sizes = np.maximum(known.sum(1, keepdims=True), 1)
        columns = np.flatnonzero(known.any(0))
        x, y, known = (a[:, columns] for a in (_within(x, known, sizes), _within(y, known, sizes), known.astype(float)))
        days = np.diag(known.sum(0)) - (known / sizes).T @ known
        at, to = np.triu_indices(len(columns))
        named = columns + first
        rows = np.concatenate([named[at], named, named, [_X, _X, _Y, _PAIRS]])
        others = np.concatenate([named[to], np.full(len(named), _X), np.full(len(named), _Y), [_X, _Y, _Y, _PAIRS]])
        total = np.concatenate([days[at, to], x.sum(0), y.sum(0), [(x * x).sum(), (x * y).sum(), (y * y).sum(), known.sum()]])
        return pa.record_batch(
            [pa.array([group] * len(rows), pa.string()), pa.array(np.full(len(rows), variant), pa.int32()), pa.array(rows, pa.int32()), pa.array(others, pa.int32()), pa.array(total)],
            ["group", "variant", "row", "column", "total"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _UNITS):
                units = batch.slice(at, _UNITS)
                series = units.column("series")
                owner = np.repeat(np.arange(len(units)), series.value_lengths().to_numpy())
                flat = series.flatten()
                day = flat.field("day").to_numpy()
                first = int(day.min()) if len(day) else 0
                tables = []
                for name in ("x", *(f"y{k}" for k in range(len(variants)))):
                    table = np.full((len(units), int(day.max()) - first + 1 if len(day) else 0), np.nan)
                    table[owner, day - first] = flat.field(name).to_numpy(zero_copy_only=False)
                    tables.append(table)
                groups = units.column("group").to_pylist()
                for group in dict.fromkeys(groups):
                    mine = np.array([g == group for g in groups])
                    for variant, y in zip(variants, tables[1:], strict=True):
                        if tables[0].shape[1]:
                            yield entries(group, variant, tables[0][mine], y[mine], first)
                        else:
                            yield entries(group, variant, np.full((1, 1), np.nan), np.full((1, 1), np.nan), 0)

    return run


def _solved(sums: pa.Table) -> pa.Table:
    """The fit of one group and variant from its sums."""
    row, column, total = (sums.column(c).to_numpy() for c in ("row", "column", "total"))
    dated = row > _X
    single = {(r, c): t for r, c, t in zip(row[~dated].tolist(), column[~dated].tolist(), total[~dated].tolist(), strict=True)}
    xx, xy, yy = single[_X, _X], single[_X, _Y], single[_Y, _Y]
    slope = explained = None
    days = np.unique(row[dated])
    if len(days):
        of_days = dated & (column > _X)
        links = np.zeros((len(days), len(days)))
        at, to = np.searchsorted(days, row[of_days]), np.searchsorted(days, column[of_days])
        links[at, to] = links[to, at] = total[of_days]
        sides = np.zeros((len(days), 2))
        for k, side in enumerate((_X, _Y)):
            mine = dated & (column == side)
            sides[np.searchsorted(days, row[mine]), k] = total[mine]
        constants = np.linalg.lstsq(links, sides, rcond=_ROUNDING)[0]
        left = np.array([[xx, xy], [xy, yy]]) - sides.T @ constants
        if left[0, 0] > _ROUNDING * xx:
            slope = left[0, 1] / left[0, 0]
            if left[1, 1] > _ROUNDING * yy:
                explained = min(1.0, max(0.0, slope * left[0, 1] / left[1, 1]))
    return pa.table({
        "group": sums.column("group")[:1], "variant": sums.column("variant")[:1], "pairs": pa.array([round(single[_PAIRS, _PAIRS])], pa.int64()),
        "slope": pa.array([slope], pa.float64()), "explained": pa.array([explained], pa.float64())})


def two_way_slopes(rows: DataFrame, group: str, unit: str, day: str, x: str, ys: dict[int, str]) -> DataFrame:
    """Fit ``y = a[unit] + b[day] + slope * x`` for every ``group`` and each of ``ys``.

    ``rows`` has one row per group, unit and day; ``ys`` maps a number, returned as
    ``variant``, to a column.  Rows where either side is null take no part.  One row per
    group and variant: ``pairs``, their number; ``slope``; and ``explained``, the share of
    the squared residuals of a fit by constants alone that ``x`` takes away.  Both are
    null where constants alone reproduce every ``x``, ``explained`` also where they
    reproduce every ``y``.
    """
    point = F.struct(F.unix_date(day).alias("day"), F.col(x).cast("double").alias("x"), *(F.col(c).cast("double").alias(f"y{k}") for k, c in enumerate(ys.values())))
    # A unit's series is as long as there are days; values without a day or unit leave an empty one.
    usable = F.col(unit).isNotNull() & F.col(day).isNotNull() & F.col(x).isNotNull()
    series = rows.groupBy(F.col(group).alias("group"), unit).agg(F.collect_list(F.when(usable, point)).alias("series")).select("group", "series")
    sums = series.mapInArrow(_sums(list(ys)), "group string, variant int, row int, column int, total double")
    sums = sums.groupBy("group", "variant", "row", "column").agg(F.sum("total").alias("total"))
    fits = sums.groupBy("group", "variant").applyInArrow(_solved, "group string, variant int, pairs long, slope double, explained double")
    return fits.withColumnRenamed("group", group)

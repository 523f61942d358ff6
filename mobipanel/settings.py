"""Parameters of the analysis and their defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Country code of the United States in the case and distance feeds.
    country_code: str = "US"
    # Name of the nation as the parent of state rows in the category feed.
    nation: str = "United States"
    # The final-day snapshot keeps dates strictly after this day.
    snapshot_after: dt.date = dt.date(2020, 4, 27)
    # County removed by name from the distance means (its index is ~100x normal).
    outlier_county: str = "Pocahontas County"
    # State listed by the drill-down report.
    drilldown_state: str = "West Virginia"
    # Training rows are dated before this day, test rows on or after it.
    split_date: dt.date = dt.date(2020, 4, 22)
    # Elastic-net settings of both case regressions.
    reg_param: float = 0.3
    elastic_net_param: float = 0.8
    # Iterations of the default (short) fit.
    report_max_iter: int = 10
    # Iterations for a fit that must reach the optimum.
    fit_max_iter: int = 200
    # Rows a bounded table may hold and still be broadcast to every task
    # (the case-side panel table is ~100 bytes a row, so ~50 MB at most);
    # above it the join falls back to a shuffle.
    broadcast_max_rows: int = 500_000
    # Relative-accuracy parameter of the approximate quantiles (error ~ 1/accuracy).
    quantile_accuracy: int = 10_000
    # log2 of the sketch size of the approximate distinct counts.
    distinct_sketch_lg_k: int = 12


DEFAULT = Settings()

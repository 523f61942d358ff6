"""Daily regional panel analytics on Spark.

The library turns five daily feeds -- cumulative case reports, category
mobility, travel distance, one policy row per state and a code dictionary --
into cleaned tables, state and county panels, per-capita rates, grouped means,
rankings and elastic-net case regressions.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.

Layout:

* ``sources``   -- declared schemas, Parquet/CSV readers, storage, SQL views
* ``functions`` -- column-level building blocks (predicates, rates, joins)
* ``operators`` -- DataFrame-in, DataFrame-out operators
* ``plans``     -- compositions of operators into the project's jobs
* ``streaming`` -- incremental versions of the cleaning, join and averages
"""

from mobipanel.settings import Settings

__all__ = ["Settings"]

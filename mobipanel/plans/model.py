"""Case regressions: from state-day observations to fitted and scored models.

Two models regress cumulative cases on the state-day features:

* ``base``: travel distance, its index and the two encoded restriction labels;
* ``extended``: the same plus cases and fatalities.  The label is one of its
  own features -- a target leak kept on purpose for comparison; its
  near-perfect fit is not a forecast.

Label indexers are fitted on all observations before the date split.  The
observations are checkpointed before fitting, so the fits and scorings do not
recompute the panel joins.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.operators import aggregates, features, regression
from mobipanel.plans.analysis import Analysis
from mobipanel.settings import DEFAULT, Settings
from mobipanel.sources.storage import checkpoint_root, job_folder, store_and_reread
from mobipanel.sources.tables import table_path

MODEL_FEATURES = {"base": features.BASE_FEATURES, "extended": features.EXTENDED_FEATURES}
LABEL = "cases"


class CaseModels:
    def __init__(self, analysis: Analysis, store_root: str | None = None):
        self.analysis = analysis
        self.spark: SparkSession = analysis.spark
        self.settings: Settings = analysis.settings
        self.store_root = store_root

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, settings: Settings = DEFAULT,
                  store_root: str | None = None) -> CaseModels:
        return cls(Analysis.from_root(spark, root, settings), store_root)

    # ---- encoding and the feature table ---------------------------------------------
    @cached_property
    def observations(self) -> DataFrame:
        """The distinct state-day observations, checkpointed: fitting the
        indexers and transforming with them would otherwise run the panel
        joins twice."""
        checkpoint_root(self.spark)
        return self.analysis.observations.checkpoint(eager=True)

    @cached_property
    def indexer(self) -> StringIndexerModel:
        return features.fit_label_indexer(self.observations)

    @cached_property
    def indexed(self) -> DataFrame:
        return self.indexer.transform(self.observations)

    @cached_property
    def feature_table(self) -> DataFrame:
        return features.feature_table(self.indexed)

    @cached_property
    def stored_features(self) -> DataFrame:
        """The feature table over a stable copy.

        With a store root it is written as a table there and re-read.
        Otherwise the checkpointed observations are that copy: features follow
        from them row by row.
        """
        if self.store_root is not None:
            return store_and_reread(self.feature_table, table_path(self.store_root, "features"))
        return self.feature_table

    @cached_property
    def split(self) -> DataFrame:
        return features.time_split(self.stored_features, "date", self.settings.split_date)

    def assembled(self, model: str) -> DataFrame:
        return features.assemble(self.split, MODEL_FEATURES[model], LABEL, keep=["split"])

    def training_rows(self, model: str) -> DataFrame:
        rows = self.assembled(model)
        return rows.where((F.col("split") == "train") & F.col(LABEL).isNotNull())

    def test_rows(self, model: str) -> DataFrame:
        return self.assembled(model).where(F.col("split") == "test")

    # ---- fits ---------------------------------------------------------------------------
    def fit(self, model: str, max_iter: int | None = None) -> LinearRegressionModel:
        s = self.settings
        return regression.fit_elastic_net(
            self.training_rows(model), LABEL, s.reg_param, s.elastic_net_param,
            max_iter or s.fit_max_iter, tol=1e-12,
        )

    @cached_property
    def models(self) -> dict[str, LinearRegressionModel]:
        return {name: self.fit(name) for name in MODEL_FEATURES}

    def coefficients(self, model: str, fitted: LinearRegressionModel | None = None) -> DataFrame:
        fitted = fitted or self.models[model]
        return regression.coefficient_rows(
            self.spark, model, MODEL_FEATURES[model], fitted.intercept, fitted.coefficients.toArray().tolist()
        )

    def moments(self, model: str) -> regression.Moments:
        names = MODEL_FEATURES[model]
        arr = features.as_array(self.training_rows(model))
        cols = arr.select(*[F.col("features")[i].alias(f"x{i}") for i in range(len(names))], LABEL)
        stats = regression.moment_statistics(cols, [f"x{i}" for i in range(len(names))], LABEL)
        return regression.collect_moments(stats, len(names))

    def converged(self, model: str) -> DataFrame:
        s = self.settings
        intercept, weights = regression.solve_elastic_net(self.moments(model), s.reg_param, s.elastic_net_param)
        return regression.coefficient_rows(self.spark, model, MODEL_FEATURES[model], intercept, weights.tolist())

    # ---- scoring -----------------------------------------------------------------------------
    def scored(self, model: str, rows: DataFrame) -> DataFrame:
        return regression.scored(self.models[model], rows).withColumn("model", F.lit(model))

    @cached_property
    def predictions(self) -> DataFrame:
        parts = [
            features.as_array(self.scored(name, self.test_rows(name))).select(
                "model", "prediction", LABEL, "features")
            for name in MODEL_FEATURES
        ]
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def training_scored(self) -> DataFrame:
        parts = [self.scored(name, self.training_rows(name)).select("model", "prediction", LABEL)
                 for name in MODEL_FEATURES]
        return reduce(DataFrame.unionByName, parts)

    def training_metrics(self) -> DataFrame:
        return regression.fit_metrics(self.training_scored, LABEL, keys=["model"])

    def holdout_metrics(self) -> DataFrame:
        found = regression.fit_metrics(self.predictions, LABEL, keys=["model"])
        every = self.spark.createDataFrame([(name,) for name in MODEL_FEATURES], "model STRING")
        return every.join(found, "model", "left")

    def row_counts(self) -> DataFrame:
        """Training and test rows used per model (null labels left out)."""
        parts = []
        for name in MODEL_FEATURES:
            rows = self.assembled(name).where(F.col(LABEL).isNotNull())
            parts.append(rows.groupBy().agg(
                F.lit(name).alias("model"),
                F.count_if(F.col("split") == "train").alias("train_rows"),
                F.count_if(F.col("split") == "test").alias("test_rows"),
            ))
        return reduce(DataFrame.unionByName, parts)

    def job_report(self) -> DataFrame:
        train = self.training_metrics().withColumnsRenamed({"rmse": "train_rmse", "r2": "train_r2"})
        test = self.holdout_metrics().withColumnsRenamed({"rmse": "test_rmse", "r2": "test_r2"})
        return (
            self.row_counts().join(train, "model", "left").join(test, "model", "left")
            .select("model", "train_rows", "test_rows", "train_rmse", "train_r2", "test_r2", "test_rmse")
        )


# ---- queries ---------------------------------------------------------------------------------------
def index_religious(spark: SparkSession, root: str) -> DataFrame:
    """Religious-gathering labels with their index (most frequent = 0) and counts."""
    m = CaseModels.from_root(spark, root)
    return features.label_index_table(m.indexed, "religious_restrictions", "label_religious_rest")


def index_current(spark: SparkSession, root: str) -> DataFrame:
    """Current-restriction labels with their index (most frequent = 0) and counts."""
    m = CaseModels.from_root(spark, root)
    return features.label_index_table(m.indexed, "current_restrictions", "label_curr_rest")


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """The feature table: indexed observations without the fatality rate and text labels."""
    return CaseModels.from_root(spark, root).feature_table


def materialize_features(spark: SparkSession, root: str) -> DataFrame:
    """Store the feature table in the job's folder and continue from the stored copy."""
    store = job_folder(spark, "features", root)
    return CaseModels.from_root(spark, root, store_root=store).stored_features


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows tagged 'train' (before the split date) or 'test'."""
    return CaseModels.from_root(spark, root).split


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Test, total and training row counts of the date split."""
    s = DEFAULT
    return aggregates.split_counts(CaseModels.from_root(spark, root).feature_table, "date", s.split_date)


def describe_label(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of training cases."""
    split = CaseModels.from_root(spark, root).split
    return aggregates.describe(split.where(F.col("split") == "train"), LABEL)


def assemble_base(spark: SparkSession, root: str) -> DataFrame:
    """Split, the base model's four features as an array, and the label."""
    return features.as_array(CaseModels.from_root(spark, root).assembled("base"))


def assemble_extended(spark: SparkSession, root: str) -> DataFrame:
    """Split, the extended model's six features as an array, and the label."""
    return features.as_array(CaseModels.from_root(spark, root).assembled("extended"))


def fit_base(spark: SparkSession, root: str) -> DataFrame:
    """Weights and intercept of the base elastic-net fit."""
    return CaseModels.from_root(spark, root).coefficients("base").drop("model")


def fit_extended(spark: SparkSession, root: str) -> DataFrame:
    """Weights and intercept of the extended elastic-net fit."""
    return CaseModels.from_root(spark, root).coefficients("extended").drop("model")


def fit_base_ten_iterations(spark: SparkSession, root: str) -> DataFrame:
    """The base fit stopped after ten optimiser iterations, the default run length."""
    m = CaseModels.from_root(spark, root)
    fitted = m.fit("base", max_iter=m.settings.report_max_iter)
    return m.coefficients("base", fitted).drop("model")


def fit_base_converged(spark: SparkSession, root: str) -> DataFrame:
    """The exact minimiser of the base model's objective."""
    return CaseModels.from_root(spark, root).converged("base").drop("model")


def fit_extended_converged(spark: SparkSession, root: str) -> DataFrame:
    """The exact minimiser of the extended model's objective."""
    return CaseModels.from_root(spark, root).converged("extended").drop("model")


def coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Both models' weights and intercepts by term."""
    m = CaseModels.from_root(spark, root)
    return m.coefficients("base").unionByName(m.coefficients("extended"))


def training_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R^2 of each model on its own training rows."""
    return CaseModels.from_root(spark, root).training_metrics()


def predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every test row scored by each model, with its label and features."""
    return CaseModels.from_root(spark, root).predictions


def holdout_r2(spark: SparkSession, root: str) -> DataFrame:
    """R^2 of each model on the test rows, about the test mean."""
    return CaseModels.from_root(spark, root).holdout_metrics().select("model", "r2")


def holdout_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of each model on the test rows."""
    return CaseModels.from_root(spark, root).holdout_metrics().select("model", "rmse")


def fitted_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Fitted value and residual (actual minus predicted) per test row and model."""
    p = CaseModels.from_root(spark, root).predictions.where(F.col(LABEL).isNotNull())
    return p.select("model", F.col("prediction").alias("fitted"),
                    (F.col(LABEL) - F.col("prediction")).alias("residual"))

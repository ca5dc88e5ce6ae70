"""Scorecards: logistic regression over binned features, the standard form for explainable models in banking.

Each feature level is assigned points, and a row's points plus the base give its log-odds. The model is a
small table, scoring is a column expression, and the reason codes for a score are its largest contributions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.functions.quoting import literal, format_literals
from bankaudit.operators.frames import create_local_df
from bankaudit.sources.scratch import materialize, scratch_scope

DEFAULT_LEVEL = "other or unknown"

PRECISION = 6
"""Decimal places for points. Rounding masks floating-point differences caused by summation order across tasks."""

MIN_REGULARIZATION = 1e-6
"""A feature's levels are collinear with the intercept, so even very large datasets need this for a stable fit."""

DIVERGENCE_THRESHOLD = 100
"""A coefficient of this magnitude is implausible and indicates that the fit diverged."""


@dataclass(frozen=True)
class Feature:
    """A column holding the index of the first level whose SQL condition is true, falling back to `DEFAULT_LEVEL`."""

    name: str
    conditions: Mapping[str, str]

    @classmethod
    def of_values(cls, name: str, column: str, values: Sequence[str]) -> Feature:
        return cls(name, {value: f"{column} = {literal(value)}" for value in values})

    @classmethod
    def of_bands(cls, name: str, value_sql: str, bin_edges: Sequence[float]) -> Feature:
        """Create a binned feature. Each bin includes its lower edge."""
        labels = [
            f"under {bin_edges[0]:,}",
            *(
                f"{low:,} to under {high:,}"
                for low, high in zip(bin_edges, bin_edges[1:])
            ),
        ]
        bins = {
            label: f"{value_sql} < {edge}" for label, edge in zip(labels, bin_edges)
        }
        return cls(
            name,
            bins | {f"{bin_edges[-1]:,} or more": f"{value_sql} >= {bin_edges[-1]}"},
        )

    @property
    def levels(self) -> list[str]:
        return [*self.conditions, DEFAULT_LEVEL]

    @property
    def level_sql(self) -> str:
        cases = " ".join(
            f"WHEN {condition} THEN {index}"
            for index, condition in enumerate(self.conditions.values())
        )
        return f"CASE {cases} ELSE {len(self.conditions)} END"

    @property
    def sql(self) -> str:
        return f"{self.level_sql} AS {self.name}"


def level_lookup_sql(feature_name: str, values: Sequence[float]) -> str:
    """Return SQL that indexes `values` by the row's level of the given feature."""
    return f"array({', '.join(f'{value:.{PRECISION}f}D' for value in values)})[{feature_name}]"


def count_rows_by_level(
    df: DataFrame, features: Sequence[Feature], weight_sql: str = "1"
) -> list[np.ndarray]:
    """Return the weighted row count per level for each feature."""
    levels_df = df.selectExpr(
        f"posexplode(array({', '.join(feature.name for feature in features)}))",
        f"{weight_sql} AS weight",
    )
    counts = [np.zeros(len(feature.levels)) for feature in features]
    for feature_index, level, count in (
        levels_df.groupBy("pos", "col").sum("weight").collect()
    ):
        counts[feature_index][level] = count
    return counts


@dataclass(frozen=True)
class Scorecard:
    """A fitted model: `base` is the mean log-odds of the training rows, and `points` holds each level's offset.

    `regularization` is the final regularization strength used by the fit.
    """

    base: float
    points: Mapping[str, Mapping[str, float]]
    regularization: float

    SCHEMA = (
        "line int, trait string, level string, points double, regularization double"
    )

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[Feature], label: str) -> Scorecard:
        """Fit to the boolean column `label`, first aggregating rows with identical levels to avoid redundant work."""
        patterns_df = df.groupBy(*(feature.name for feature in features)).agg(
            F.count("*").alias("examples"), F.count_if(label).alias("positives")
        )
        with scratch_scope():
            return cls.fit_patterns(materialize(patterns_df, "patterns"), features)

    @classmethod
    def fit_patterns(
        cls, patterns_df: DataFrame, features: Sequence[Feature], penalty: float = 2.0
    ) -> Scorecard:
        """Fit to aggregated `examples` and `positives` counts. `penalty` shrinks the points of rare levels toward 0."""
        level_counts = count_rows_by_level(patterns_df, features, "examples")
        base, weights, regularization = _fit_weights(
            patterns_df, features, level_counts, penalty
        )
        points = {}
        for feature, level_weights, counts in zip(features, weights, level_counts):
            mean_weight = level_weights @ counts / max(counts.sum(), 1)
            points[feature.name] = dict(
                zip(
                    feature.levels,
                    np.around(level_weights - mean_weight, PRECISION).tolist(),
                )
            )
            base += mean_weight
        return cls(float(np.around(base, PRECISION)), points, regularization)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        base_row, *level_rows = sorted(
            spark.read.schema(cls.SCHEMA).parquet(path).collect()
        )
        points = {}
        for row in level_rows:
            points.setdefault(row.trait, {})[row.level] = row.points
        return cls(base_row.points, points, base_row.regularization)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scorecard as a DataFrame in its storage format. The first row holds the base log-odds."""
        rows = [
            (feature_name, level, value)
            for feature_name, levels in self.points.items()
            for level, value in levels.items()
        ]
        rows.insert(0, (None, None, self.base))
        indexed_rows = [
            (index, *row, self.regularization) for index, row in enumerate(rows)
        ]
        return create_local_df(spark, indexed_rows, self.SCHEMA).coalesce(1)

    def probability(self) -> Column:
        log_odds = " + ".join([f"{self.base}D", *map(self._points_of, self.points)])
        return F.expr(f"1 / (1 + exp(-({log_odds})))")

    def reasons(self, max_reasons: int) -> Column:
        """Return up to `max_reasons` (`points`, `trait`, `level`) structs with positive points, largest first."""
        contributions = [
            F.struct(
                F.expr(self._points_of(feature_name)).alias("points"),
                F.lit(feature_name).alias("trait"),
                F.expr(f"array({format_literals(levels)})[{feature_name}]").alias(
                    "level"
                ),
            )
            for feature_name, levels in self.points.items()
        ]
        positive_contributions = F.filter(
            F.array(*contributions), lambda reason: reason["points"] > 0
        )
        return F.slice(F.sort_array(positive_contributions, asc=False), 1, max_reasons)

    def _points_of(self, feature_name: str) -> str:
        return level_lookup_sql(feature_name, list(self.points[feature_name].values()))


def _fit_weights(
    patterns_df: DataFrame,
    features: Sequence[Feature],
    level_counts: Sequence[np.ndarray],
    penalty: float,
) -> tuple[float, list[np.ndarray], float]:
    """Return the intercept, per-feature weights and regularization. Weights are 0 if labels or features never vary."""
    positives = patterns_df.agg(F.sum("positives")).first()[0] or 0
    negatives = level_counts[0].sum() - positives
    cardinalities = [len(counts) for counts in level_counts]
    intercept = log((positives + 1) / (negatives + 1))
    weights = np.zeros(sum(cardinalities))
    final_regularization = 0.0
    # Exclude levels present in all rows or none: they are collinear with the intercept and would make the fit singular.
    varying_indices = np.flatnonzero(
        np.concatenate(
            [(counts > 0) & (counts < counts.sum()) for counts in level_counts]
        )
    ).tolist()
    if positives and negatives and varying_indices:
        # Spark scales the penalty relative to the mean curvature of the loss, which grows with the minority class.
        regularization = max(
            penalty * (1 / negatives + 1 / positives), MIN_REGULARIZATION
        )
        intercept, weights[varying_indices], final_regularization = _fit_logistic(
            patterns_df, features, varying_indices, regularization
        )
    return (
        intercept,
        np.split(weights, np.cumsum(cardinalities)[:-1]),
        final_regularization,
    )


def _fit_logistic(
    patterns_df: DataFrame,
    features: Sequence[Feature],
    level_indices: list[int],
    regularization: float,
) -> tuple[float, np.ndarray, float]:
    """Return the intercept, the weights for `level_indices` of the combined one-hot vector, and the regularization.

    Iteratively reweighted least squares (IRLS) needs only a few passes over the patterns.
    """
    input_cols = [feature.name for feature in features]
    vector_cols = [f"{feature.name}_vector" for feature in features]
    nominal_cols = [
        F.col(feature.name).alias(
            feature.name,
            metadata={"ml_attr": {"type": "nominal", "num_vals": len(feature.levels)}},
        )
        for feature in features
    ]
    # The solver initializes a heavily weighted pattern at its own positive rate, which can cause divergence. Only
    # relative weights matter, so scale them down to initialize every pattern at probability 0.5.
    patterns_df = patterns_df.select(
        *nominal_cols,
        F.expr("examples * 1e-15 AS weight"),
        F.expr("positives / examples AS label"),
    )
    encoding_pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=input_cols, outputCols=vector_cols, dropLast=False),
            VectorAssembler(inputCols=vector_cols, outputCol="levels"),
            VectorSlicer(
                inputCol="levels", outputCol="features", indices=level_indices
            ),
        ]
    )
    encoded_df = (
        encoding_pipeline.fit(patterns_df)
        .transform(patterns_df)
        .select("features", "label", "weight")
        .persist()
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", tol=1e-2
    )
    try:
        # The solver has no line search. If conflicting patterns still make it diverge, retry with more regularization.
        for reg_param in regularization * 10.0 ** np.arange(10):
            model = regression.setRegParam(reg_param).fit(encoded_df)
            if model.coefficients.norm(np.inf) < DIVERGENCE_THRESHOLD:
                return model.intercept, model.coefficients.toArray(), float(reg_param)
    finally:
        encoded_df.unpersist()
    raise ArithmeticError("The scorecard's fit diverges under any penalty")

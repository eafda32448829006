"""Calibrate the hourly risk score to the probability of an event within 12 hours."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit

from wardflow.functions.values import sql_value
from wardflow.models.newton import LikelihoodEvaluation, maximize
from wardflow.operators.reshape import create_literal_df
from wardflow.plans.alerts.scores import read_score_counts
from wardflow.runtime import materialize

_RECALIBRATION_SCHEMA = (
    "row_count bigint, positive_rows bigint, intercept double, slope double, "
    "log_loss_before double, log_loss_after double"
)


def _log_likelihood_sql(log_odds: str) -> str:
    """Build an overflow-safe SQL aggregate for the log-likelihood of the score counts."""
    softplus = f"greatest({log_odds}, 0) + log1p(exp(-abs({log_odds})))"
    return f"sum(positives * {log_odds} - (positives + negatives) * ({softplus}))"


def _fit_logistic_calibration(
    counts: DataFrame, mean: float, scale: float
) -> tuple[float, float, float]:
    """Fit a logistic regression on ``logit`` and return its intercept, slope and log-likelihood."""
    scaled_df = counts.withColumn("x", (col("logit") - mean) / scale)

    def evaluate(params: np.ndarray) -> LikelihoodEvaluation:
        intercept, slope = map(sql_value, params.tolist())
        log_likelihood, *sums = (
            scaled_df.selectExpr(
                "*", f"{intercept} + {slope} * x AS z", "1 / (1 + exp(-z)) AS p"
            )
            .selectExpr(
                _log_likelihood_sql("z"),
                *(
                    f"sum((positives * (1 - p) - negatives * p) * {x})"
                    for x in ("1", "x")
                ),
                *(
                    f"sum((positives + negatives) * p * (1 - p) * {x})"
                    for x in ("1", "x", "x * x")
                ),
            )
            .first()
        )
        return LikelihoodEvaluation(
            log_likelihood, np.array(sums[:2]), np.array([sums[2:4], sums[3:5]])
        )

    (intercept, slope), log_likelihood = maximize(evaluate, np.zeros(2))
    return (
        float(intercept - slope * mean / scale),
        float(slope / scale),
        float(log_likelihood),
    )


def logistic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-odds calibration intercept and slope, with the log loss before and after.

    A perfectly calibrated score has intercept 0 and slope 1. If the score separates the classes,
    no finite fit exists and both are null.
    """
    counts = materialize(
        read_score_counts(spark, data_dir)
        .filter("score > 0 AND score < 1")
        .withColumn("logit", expr("ln(score / (1 - score))"))
    )

    def score_bound_sql(agg_func: str, count_col: str) -> str:
        return f"{agg_func}(if({count_col} > 0, score, NULL))"

    stats = counts.selectExpr(
        "coalesce(sum(positives + negatives), 0) AS rows",
        "coalesce(sum(positives), 0) AS positive_rows",
        f"-{_log_likelihood_sql('logit')} / sum(positives + negatives) AS log_loss",
        f"{score_bound_sql('max', 'positives')} > {score_bound_sql('min', 'negatives')} "
        f"AND {score_bound_sql('max', 'negatives')} > {score_bound_sql('min', 'positives')} AS classes_overlap",
        "avg(logit) AS centre",
        "stddev_pop(logit) AS scale",
    ).first()

    intercept = slope = loss_after = None
    if stats.classes_overlap:
        intercept, slope, log_likelihood = _fit_logistic_calibration(
            counts, stats.centre, stats.scale or 1.0
        )
        loss_after = -log_likelihood / stats.rows
    result = (
        stats.rows,
        stats.positive_rows,
        intercept,
        slope,
        stats.log_loss,
        loss_after,
    )
    return create_literal_df(spark, [result], _RECALIBRATION_SCHEMA)


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression and return the calibrated event rate for each distinct score.

    MLlib runs pool-adjacent-violators on score ranges in parallel, then merges the results.
    """
    rates = materialize(
        read_score_counts(spark, data_dir).selectExpr(
            "score",
            "positives + negatives AS row_count",
            "positives AS positive_rows",
            "positives / (positives + negatives) AS rate",
        )
    )
    if rates.isEmpty():
        return rates.withColumnRenamed("rate", "calibrated_risk")
    estimator = IsotonicRegression(
        featuresCol="score", labelCol="rate", weightCol="row_count"
    )
    risk = least("prediction", lit(1.0)).alias("calibrated_risk")
    return (
        estimator.fit(rates)
        .transform(rates)
        .select("score", "row_count", "positive_rows", risk)
    )

"""Discrimination metrics: how well the risk score separates pre-event hours from other hours."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    percentile,
    try_divide,
    when,
)

from wardflow.functions.labels import hours_to_event, recorded_label
from wardflow.functions.values import sql_value
from wardflow.operators.bootstrap import bootstrap_roc_auc
from wardflow.operators.ranking import (
    average_precision,
    rank_scores,
    roc_area,
    score_counts,
)
from wardflow.operators.reshape import (
    aggregate_report_rows,
    build_parameter_grid,
    union_by_name,
)
from wardflow.operators.skew import salted_join
from wardflow.plans.alerts.scores import (
    ALERT_THRESHOLD,
    is_alert,
    read_labelled_scores,
    select_valid_scores,
)
from wardflow.schema import LABS, PATIENT_COL, PATIENTS, SCORE_COL
from wardflow.sources.tables import read_tables

# Maps each reported attribute name to a string-valued SQL expression over the patients table.
SUBGROUPS = {
    "gender": "gender",
    "admission_type": "admission_type",
    "age_group": "CASE WHEN age < 65 THEN 'under_65' WHEN age >= 65 THEN '65_plus' END",
}


def horizon_discrimination(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (1, 3, 6, 12, 24)
) -> DataFrame:
    """Compute the score's exact ROC AUC and average precision at each prediction horizon."""

    def build_row_spec(horizon: int) -> dict[str, str]:
        positives = f"count_if(hours_ahead BETWEEN 1 AND {horizon})"
        return {
            "horizon": sql_value(horizon),
            "positives": positives,
            "negatives": f"count(*) - {positives}",
        }

    scores = read_labelled_scores(spark, data_dir).select(
        col(SCORE_COL).alias("score"), hours_to_event().alias("hours_ahead")
    )
    metrics_df = (
        rank_scores(
            aggregate_report_rows(scores, map(build_row_spec, horizons), ["score"]),
            ["horizon"],
        )
        .groupBy("horizon")
        .agg(
            F.sum("positives").alias("positive_rows"),
            F.sum("negatives").alias("negative_rows"),
            roc_area().alias("roc_area"),
            average_precision().alias("average_precision"),
        )
    )
    all_horizons = build_parameter_grid(spark, horizon=horizons).join(
        metrics_df, "horizon", "left"
    )
    return all_horizons.fillna(0, ["positive_rows", "negative_rows"])


def subgroup_performance(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    subgroups: Mapping[str, str] = SUBGROUPS,
) -> DataFrame:
    """Compute recall, false alert rate and ROC AUC by gender, admission type and age to detect bias."""
    patients, labs = read_tables(spark, data_dir, PATIENTS, LABS)
    patient_subgroups = patients.selectExpr(
        PATIENT_COL,
        "deterioration_hour",
        *(f"{sql} AS {name}" for name, sql in subgroups.items()),
    )
    subgroup_scores = (
        salted_join(select_valid_scores(labs), patient_subgroups, [PATIENT_COL])
        .withColumn("positive", recorded_label() == 1)
        .unpivot([SCORE_COL, "positive"], list(subgroups), "attribute", "subgroup")
    )

    def compute_alert_rate(count_col: str) -> Column:
        alert_count = when(is_alert(threshold, "score"), col(count_col)).otherwise(0)
        return try_divide(F.sum(alert_count), F.sum(count_col))

    group_cols = ["attribute", "subgroup"]
    return (
        rank_scores(
            score_counts(subgroup_scores, SCORE_COL, col("positive"), group_cols),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(positives + negatives)").alias("row_count"),
            F.sum("positives").alias("positive_rows"),
            compute_alert_rate("positives").alias("recall"),
            compute_alert_rate("negatives").alias("false_alert_rate"),
            roc_area().alias("roc_area"),
        )
    )


def bootstrap_roc_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute the score's ROC AUC with a percentile bootstrap confidence interval.

    Resampling is by patient because hours within a stay are highly correlated, so resampling
    individual rows would give too narrow an interval.
    """
    scores = read_labelled_scores(spark, data_dir)
    counts = score_counts(scores, SCORE_COL, col("positive"), [PATIENT_COL])
    auc_df = bootstrap_roc_auc(counts, resamples, seed)
    patient_count_df = scores.agg(count_distinct(PATIENT_COL).alias("patient_count"))
    resampled_auc = when(col("resample") > 0, col("roc_area"))
    tail_prob = (1 - confidence) / 2
    return union_by_name([patient_count_df, auc_df]).agg(
        F.max("patient_count").alias("patient_count"),
        F.max(when(col("resample") == 0, col("roc_area"))).alias("roc_area"),
        percentile(resampled_auc, tail_prob).alias("lower_bound"),
        percentile(resampled_auc, 1 - tail_prob).alias("upper_bound"),
    )

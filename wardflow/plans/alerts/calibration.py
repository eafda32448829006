"""Risk score calibration: predicted versus observed risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, least, lit

from wardflow.operators.ranking import rank_scores, score_counts
from wardflow.operators.reshape import build_parameter_grid
from wardflow.plans.alerts.scores import read_labelled_scores
from wardflow.schema import EVENT_COL, PATIENTS, SCORE_COL
from wardflow.sources.tables import read_table


def calibration_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute mean score, observed event rate and Brier score per equal-width hourly score bin."""
    score = col(SCORE_COL)
    label = col("positive").cast("int")
    # Floating-point error can push score * bins across a bin edge, so compare to the edge directly.
    nearest_edge = floor(score * bins + 0.5)
    bin_no = nearest_edge - (score < nearest_edge / bins).cast("int")
    bin_stats = (
        read_labelled_scores(spark, data_dir)
        .groupBy(least(bin_no, lit(bins - 1)).cast("int").alias("bin_no"))
        .agg(
            count("*").alias("row_count"),
            F.sum(label).alias("positive_rows"),
            avg(score).alias("mean_score"),
            avg(label).alias("observed_rate"),
            avg(F.pow(score - label, 2)).alias("brier_score"),
        )
    )
    all_bins = build_parameter_grid(spark, bin_no=range(bins)).join(
        bin_stats, "bin_no", "left"
    )
    return all_bins.fillna(0, ["row_count", "positive_rows"])


def baseline_risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event rate and cumulative share of events by admission risk decile (1 is highest).

    Tied scores share a decile, so deciles can differ in size or be absent.
    """
    valid_patients = read_table(spark, data_dir, PATIENTS).filter(
        f"baseline_risk_score BETWEEN 0 AND 1 AND {EVENT_COL} IN (0, 1)"
    )
    ranked_df = rank_scores(
        score_counts(valid_patients, "baseline_risk_score", col(EVENT_COL) == 1)
    )
    higher_risk_count = "positives_before + negatives_before"
    total_count = "positives_total + negatives_total"
    captured_share = expr(
        "try_divide(max(positives_before + positives), max(positives_total))"
    )
    return (
        ranked_df.withColumn("stays", expr("positives + negatives"))
        .groupBy(
            expr(f"int(1 + (10 * ({higher_risk_count})) div ({total_count}))").alias(
                "decile"
            )
        )
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("positives").alias("event_stays"),
            expr("sum(score * stays) / sum(stays)").alias("mean_score"),
            expr("sum(positives) / sum(stays)").alias("event_rate"),
            captured_share.alias("captured_share"),
        )
    )

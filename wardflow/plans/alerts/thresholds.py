"""Alert policy tuning: event detection versus alert burden by threshold and snooze duration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
)

from wardflow.functions.labels import EVENT_HOUR, has_event_within_horizon
from wardflow.functions.values import sql_value
from wardflow.operators.hourly import (
    get_event_hours,
    get_patient_outcomes,
    filter_valid_hours,
)
from wardflow.operators.ranking import rank_scores
from wardflow.operators.reshape import (
    aggregate_report_rows,
    build_parameter_grid,
    expand_by_parameters,
)
from wardflow.operators.timeline import block_hours, snooze
from wardflow.plans.alerts.scores import (
    is_alert,
    read_score_counts,
    read_labelled_scores,
    select_valid_scores,
)
from wardflow.schema import HOUR_COL, LABS, LAST_HOUR, PATIENT_COL, PATIENTS, SCORE_COL
from wardflow.sources.tables import read_table, read_tables

# A sketch retains up to 2 ** 14 hashes: exact below that many patients, about 0.8% error above.
SKETCH_BITS = 14


def threshold_sweep(
    spark: SparkSession, data_dir: str, threshold_pcts: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and false alert burden at each threshold."""

    def build_row_spec(pct: int) -> dict[str, str]:
        meets_threshold = f"{SCORE_COL} >= {sql_value(pct / 100)}"
        true_alerts = f"count_if({meets_threshold} AND positive)"
        false_alerts = f"count_if({meets_threshold} AND NOT positive)"
        return {
            "threshold_pct": sql_value(pct),
            "true_alerts": true_alerts,
            "false_alerts": false_alerts,
            "missed": f"count_if(positive) - {true_alerts}",
            "true_quiet": f"count_if(NOT positive) - {false_alerts}",
        }

    total_count = "true_alerts + false_alerts + missed + true_quiet"
    return aggregate_report_rows(
        read_labelled_scores(spark, data_dir), map(build_row_spec, threshold_pcts)
    ).selectExpr(
        "*",
        "try_divide(true_alerts, true_alerts + false_alerts) AS alert_precision",
        "try_divide(true_alerts, true_alerts + missed) AS recall",
        f"try_divide(100 * false_alerts, {total_count}) AS false_alerts_per_100h",
    )


def decision_curve(
    spark: SparkSession, data_dir: str, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute the net benefit per hour at each threshold, alongside an always-alert baseline.

    A risk threshold of p weights a false alert at p / (1 - p) of a true alert. The score is
    ``worthwhile`` where it outperforms both always and never alerting (Vickers and Elkin, 2006).
    """
    total_count = "true_alerts + false_alerts + missed + true_quiet"

    def build_net_benefit_sql(true_alerts: str, false_alerts: str) -> str:
        false_alert_cost = (
            f"try_divide(({false_alerts}) * threshold_pct, 100 - threshold_pct)"
        )
        return f"try_divide({true_alerts} - {false_alert_cost}, {total_count})"

    return threshold_sweep(spark, data_dir, threshold_pcts).selectExpr(
        "threshold_pct",
        f"{build_net_benefit_sql('true_alerts', 'false_alerts')} AS net_benefit",
        f"{build_net_benefit_sql('true_alerts + missed', 'false_alerts + true_quiet')} AS always_benefit",
        "net_benefit > greatest(always_benefit, 0) AS worthwhile",
    )


def best_threshold(
    spark: SparkSession,
    data_dir: str,
    miss_costs: Sequence[int] = (1, 2, 5, 10, 20, 50),
) -> DataFrame:
    """Find the minimum-cost threshold for each cost ratio of a missed hour to a false alert.

    Every distinct score is a candidate. Ties are broken by choosing the higher threshold.
    """
    candidates = rank_scores(read_score_counts(spark, data_dir)).selectExpr(
        "score AS threshold",
        "positives_total - positives_before - positives AS missed",
        "negatives_before + negatives AS false_alerts",
    )
    result_struct = struct("threshold", "missed", "false_alerts", "total_cost")
    return (
        expand_by_parameters(candidates, miss_cost=miss_costs)
        .withColumn("total_cost", expr("miss_cost * missed + false_alerts"))
        .groupBy("miss_cost")
        .agg(
            min_by(result_struct, struct("total_cost", -col("threshold"))).alias("best")
        )
        .select("miss_cost", "best.*")
    )


def alert_snooze_policies(
    spark: SparkSession,
    data_dir: str,
    threshold_pcts: Sequence[int] = (30, 50, 70),
    snooze_hours: Sequence[int] = (0, 4, 8),
) -> DataFrame:
    """Compare alert burden and event recall for each threshold and snooze duration.

    Each alert suppresses that patient's subsequent alerts for the snooze duration. Suppressed
    alerts do not extend the snooze.
    """
    patients, labs = read_tables(spark, data_dir, PATIENTS, LABS)
    policy_cols = ["threshold_pct", "snooze_hours"]
    candidates = _explode_alert_thresholds(select_valid_scores(labs), threshold_pcts)
    blocks = block_hours(candidates, [PATIENT_COL, "threshold_pct"]).join(
        get_patient_outcomes(patients), PATIENT_COL
    )
    patient_alert_counts = snooze(
        expand_by_parameters(blocks, snooze_hours=snooze_hours),
        groups=[PATIENT_COL, *policy_cols],
        silence=col("snooze_hours"),
        is_hit=lambda hour: has_event_within_horizon(hour=hour),
    )
    policy_totals = patient_alert_counts.groupBy(*policy_cols).agg(
        F.sum("fired").alias("alerts"),
        F.sum("hits").alias("true_alerts"),
        count_if(col("hits") > 0).alias("events_caught"),
    )
    event_count_df = get_event_hours(patients).agg(count(EVENT_HOUR).alias("events"))
    return (
        expand_by_parameters(
            event_count_df, threshold_pct=threshold_pcts, snooze_hours=snooze_hours
        )
        .join(policy_totals, policy_cols, "left")
        .fillna(0)
        .withColumn("event_recall", try_divide("events_caught", "events"))
        .drop("events")
    )


def approx_alerted_patients(
    spark: SparkSession, data_dir: str, threshold_pcts: Sequence[int] = (30, 50, 70, 90)
) -> DataFrame:
    """Estimate the cumulative distinct count of alerted patients by threshold and hour of stay.

    Only one Theta sketch per threshold and hour is shuffled. The sketch union depends only on the
    set of IDs, so duplicates and row order do not affect the estimate.
    """
    scores = filter_valid_hours(select_valid_scores(read_table(spark, data_dir, LABS)))
    hourly_sketches = (
        _explode_alert_thresholds(scores, threshold_pcts)
        .groupBy("threshold_pct", HOUR_COL)
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg(PATIENT_COL, SKETCH_BITS).alias("ids"),
        )
    )
    cumulative_window = Window.partitionBy("threshold_pct").orderBy(HOUR_COL)
    cumulative_sketch = theta_union_agg("ids", SKETCH_BITS).over(cumulative_window)
    return (
        build_parameter_grid(
            spark, threshold_pct=threshold_pcts, **{HOUR_COL: range(LAST_HOUR + 1)}
        )
        .join(hourly_sketches, ["threshold_pct", HOUR_COL], "left")
        .select(
            "threshold_pct",
            HOUR_COL,
            coalesce(F.sum("rows").over(cumulative_window), lit(0)).alias("alert_rows"),
            theta_sketch_estimate(cumulative_sketch).alias("alerted_patients"),
        )
    )


def _explode_alert_thresholds(
    scores: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Return one copy of each row for every ``threshold_pct`` at which it triggers an alert."""
    candidates = scores.filter(is_alert(min(threshold_pcts) / 100))
    expanded_df = expand_by_parameters(candidates, threshold_pct=threshold_pcts)
    return expanded_df.filter(is_alert(col("threshold_pct") / 100))

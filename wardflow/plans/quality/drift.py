"""Detect data drift between the live feed and the stored cohort used to train the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, lit

from wardflow.functions.values import finite_or_null
from wardflow.operators.ordering import with_running_totals
from wardflow.operators.reshape import union_by_name
from wardflow.runtime import materialize
from wardflow.schema import FEED, LABS, VITALS, TableSchema
from wardflow.sources.tables import read_tables

_MICROS_PER_DAY = 86_400_000_000


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's mean shift and exact Kolmogorov-Smirnov distance from the cohort, per
    measure and UTC day of receipt.

    Uses all finite values after deduplicating replayed messages. The CDF difference peaks at or
    just below one of the day's values, so the cohort is ranked only once for all days.
    """
    vitals, labs, feed = read_tables(spark, data_dir, VITALS, LABS, FEED)
    baseline_df = union_by_name(
        [_select_finite_values(vitals, VITALS), _select_finite_values(labs, LABS)]
    )
    live_df = union_by_name(
        _select_finite_values(
            feed.filter(col("kind") == table.name)
            .select(
                "message_id",
                _received_date_utc(),
                *(f"{field}.{m}" for m in table.measures),
            )
            .dropDuplicates(["message_id"]),
            table,
            "received_on",
        )
        for table, field in ((VITALS, "vital_values"), (LABS, "lab_values"))
    )
    value_keys = ["measure", "value"]
    day_keys = ["measure", "received_on"]
    daily_counts_df = materialize(
        live_df.groupBy(*day_keys, "value").agg(count("*").alias("feed"))
    )
    cohort_counts_df = materialize(
        union_by_name(
            [
                baseline_df.withColumn("is_stored", lit(True)),
                daily_counts_df.select(*value_keys),
            ]
        )
        .groupBy(*value_keys)
        .agg(count("is_stored").alias("cohort"))
    )
    cohort_mean = expr("try_divide(sum(value * cohort), sum(cohort)) AS cohort_mean")
    cohort_means_df = cohort_counts_df.groupBy("measure").agg(cohort_mean)

    order_cols = [col("value")]
    cumulative_df = with_running_totals(
        daily_counts_df, order_cols, ["feed"], day_keys
    ).join(
        with_running_totals(cohort_counts_df, order_cols, ["cohort"], ["measure"]),
        value_keys,
    )
    cdf_diff_below = (
        "feed_before / feed_total - try_divide(cohort_before, cohort_total)"
    )
    cdf_diff_at = (
        f"{cdf_diff_below} + feed / feed_total - try_divide(cohort, cohort_total)"
    )
    return (
        cumulative_df.groupBy(*day_keys)
        .agg(
            expr("max(cohort_total) AS cohort_count"),
            expr("sum(feed) AS feed_count"),
            expr("sum(value * feed) / sum(feed) AS mean_shift"),
            expr(
                f"max(greatest(abs({cdf_diff_below}), abs({cdf_diff_at}))) AS ks_distance"
            ),
        )
        .join(broadcast(cohort_means_df), "measure")
        .withColumn("mean_shift", col("mean_shift") - col("cohort_mean"))
        .drop("cohort_mean")
    )


def _select_finite_values(
    df: DataFrame, table: TableSchema, *id_cols: str
) -> DataFrame:
    unpivoted_df = df.unpivot(list(id_cols), table.measures, "measure", "value")
    return unpivoted_df.filter(finite_or_null("value").isNotNull())


def _received_date_utc() -> Column:
    """Return the UTC date of receipt, regardless of the session time zone."""
    epoch_micros = "unix_micros(received_at)"
    epoch_days = f"({epoch_micros} - pmod({epoch_micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"
    return expr(f"date_from_unix_date(int({epoch_days})) AS received_on")

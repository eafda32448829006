"""Test operators on inputs that span multiple tasks, partitions and batches."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import session_settings
from wardflow.operators.bootstrap import bootstrap_roc_auc
from wardflow.operators.correlation import compute_pairwise_correlations
from wardflow.operators.ordering import (
    compute_exact_medians,
    compute_exact_quantiles,
    with_running_totals,
)
from wardflow.operators.pruning import prune_by_patient_ranges
from wardflow.operators.reshape import create_literal_df
from wardflow.operators.skew import find_hot_keys, salted_join
from wardflow.schema import PATIENT_COL

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame split evenly between key 1, null keys and unique keys."""
    key = expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END")
    return spark.range(2, 9002, numPartitions=60).select(key.alias("key"), "id")


def max_partition_share(df):
    partition_sizes = [
        row[1] for row in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_rows = [(1, "a"), (1, "b"), (4, "c"), (5, "d"), (None, "e")]
    lookup_df = create_literal_df(spark, lookup_rows, "key bigint, value string")
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(collect_rows(salted_df), collect_rows(unsalted_df))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, skewed):
    assert {row[0] for row in collect_rows(find_hot_keys(skewed, ["key"]))} == {1, None}
    lookup_df = spark.range(9000).selectExpr("id AS key", "id AS value")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert max_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            max_partition_share(salted_join(skewed, lookup_df, ["key"], "left")) < 0.1
        )


def test_salted_inner_join_handles_skew_on_one_or_both_sides(spark, skewed):
    uniform_df = spark.range(9000).selectExpr("id AS key", "id AS value")
    hot_key_df = spark.range(3000, numPartitions=50).selectExpr(
        "if(id < 150, 1, id) AS key"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        for left_df in (uniform_df, hot_key_df):
            salted_df, unsalted_df = salted_join(
                left_df, skewed, ["key"]
            ), left_df.join(skewed, "key")
            assert max_partition_share(salted_df) < 0.15
            assert_same_rows(
                *(
                    collect_rows(df.groupBy("id").count())
                    for df in (salted_df, unsalted_df)
                )
            )


def test_range_pruning_keeps_all_batch_patients_and_limits_extra_rows(spark):
    stored_df = spark.range(-10, 1_000_000).toDF(PATIENT_COL)
    sparse_ids = list(range(5, 900_000, 20_000))
    mostly_recent_ids = [-(2**63), -7, 1, 2**63 - 1, *range(990_000, 999_000, 9)]
    for ids, max_rows in (([], 0), (mostly_recent_ids, 9000), (sparse_ids, 600_000)):
        batch_df = create_literal_df(
            spark, [(None,), *zip(ids)], f"{PATIENT_COL} bigint"
        )
        pruned_df = prune_by_patient_ranges(stored_df, batch_df)
        assert pruned_df.count() <= max_rows
        assert (
            pruned_df.join(batch_df, PATIENT_COL).count()
            == stored_df.join(batch_df, PATIENT_COL).count()
        )


def test_running_totals_span_partitions_and_keep_null_groups(skewed):
    totals_df = with_running_totals(skewed, [desc("id")], ["id"], ["key"])
    values_by_key = defaultdict(list)
    for key, value in collect_rows(skewed):
        values_by_key[key].append(value)
    expected = []
    for key, values in values_by_key.items():
        values_desc = sorted(values, reverse=True)
        prefix_sums = np.cumsum([0, *values_desc]).tolist()
        expected += [
            (key, value, prefix_sum, prefix_sums[-1])
            for value, prefix_sum in zip(values_desc, prefix_sums)
        ]
    assert_same_rows(collect_rows(totals_df), expected)


def test_quantiles_are_exact_for_skewed_and_unskewed_groups(skewed):
    df = skewed.dropna().selectExpr(
        "key % 500 AS key", "double(id * id % 1009) AS value"
    )
    grouped_values = df.toArrow().to_pandas().groupby("key").value
    probabilities = {"least": 0.0, "some": 0.137, "most": 1.0}
    expected = [
        (key, *values.quantile([*probabilities.values()]))
        for key, values in grouped_values
    ]
    assert_same_rows(
        collect_rows(compute_exact_quantiles(df, ["key"], "value", probabilities)),
        expected,
    )
    assert find_hot_keys(df, ["key"]) is not None
    medians_df = compute_exact_medians(df, ["key"], "value", "median")
    assert_same_rows(collect_rows(medians_df), list(grouped_values.median().items()))


def test_correlations_are_stable_for_large_offsets_and_null_for_constants(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "1e9 + sin(id) AS a",
        "sin(id) + cos(3 * id) AS b",
        "if(id = 5, 1e15, 0.1D) AS c",
        "if(id = 5, double('NaN'), id) AS d",
    )
    correlations = {
        row[:2]: row[2:]
        for row in collect_rows(compute_pairwise_correlations(df, "abcd"))
    }
    a, b, _, _ = np.array(collect_rows(df)).T
    assert correlations["a", "b"] == (
        1000,
        pytest.approx(np.corrcoef(a - 1e9, b)[0, 1], abs=1e-9),
    )
    assert correlations["c", "d"] == (999, None)


def test_bootstrap_auc_is_unaffected_by_ties_split_across_batches(spark):
    counts_df = spark.range(600).selectExpr(
        f"id % 97 AS {PATIENT_COL}",
        "if(id % 3 = 0, 0.5D, id % 41 / 41) AS score",
        "id % 4 div 3 AS positives",
        "id % 5 AS negatives",
    )
    small_batch_results = collect_rows(bootstrap_roc_auc(counts_df, 20, seed=1))
    single_batch_settings = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 999,
    }
    with session_settings(spark, single_batch_settings):
        assert_same_rows(
            collect_rows(bootstrap_roc_auc(counts_df, 20, seed=1)), small_batch_results
        )
    assert len({auc for _, auc in small_batch_results}) == 21

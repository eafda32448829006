"""List the rows that violate validation rules, along with the invalid values."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from wardflow.operators.reshape import union_by_name
from wardflow.operators.rules import list_violations
from wardflow.plans.quality.catalogue import KNOWN_ID_RULES, ROW_RULES, RULES
from wardflow.plans.quality.keys import find_orphan_ids
from wardflow.schema import KEY_COLS, LABS, PATIENT_COL, PATIENTS, VITALS, TableSchema
from wardflow.sources.tables import Cohort, create_empty_df, read_cohort, read_table


def _list_table_violations(table: TableSchema, df: DataFrame) -> DataFrame:
    return list_violations(df, ROW_RULES[table], table.key)


def patient_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range, domain and outcome violations in the patients table, one per row and rule."""
    violations = _list_table_violations(PATIENTS, read_table(spark, data_dir, PATIENTS))
    return violations.select("rule_id", PATIENT_COL, "number_value", "text_value")


def vitals_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range, domain and oxygen violations in the vitals table, one per row and rule."""
    violations = _list_table_violations(VITALS, read_table(spark, data_dir, VITALS))
    return violations.select(
        "rule_id", "severity", *KEY_COLS, "number_value", "text_value"
    )


def labs_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range hours and results in the labs table, one per row and rule."""
    violations = _list_table_violations(LABS, read_table(spark, data_dir, LABS))
    return violations.select("rule_id", *KEY_COLS, "column_name", "number_value")


def violation_samples(
    spark: SparkSession, data_dir: str, hard_samples: int = 10, soft_samples: int = 5
) -> DataFrame:
    """Return the first few violations of each row rule, and the smallest orphan patient IDs.

    Samples are ordered by key and value, so failure messages are deterministic. Each task keeps
    only its local top N, so the shuffle stays small even if every row is invalid.
    """
    return sample_violations(
        read_cohort(spark, data_dir), RULES, hard_samples, soft_samples
    )


def sample_violations(
    cohort: Cohort,
    rule_ids: Collection[str],
    hard_samples: int = 10,
    soft_samples: int = 5,
) -> DataFrame | None:
    """Return :func:`violation_samples` for ``rule_ids``, or None if none supports sampling."""
    violation_dfs = []
    for table, df in cohort.tables():
        if rules := [rule for rule in ROW_RULES[table] if rule.rule_id in rule_ids]:
            violation_dfs.append(list_violations(df, rules, table.key))
        if KNOWN_ID_RULES.get(table) in rule_ids:
            orphan_ids = find_orphan_ids(df, cohort.patients)
            violation_dfs.append(
                orphan_ids.withColumn("rule_id", lit(KNOWN_ID_RULES[table]))
            )
    if not violation_dfs:
        return None
    # Add an empty DataFrame so the union always has the columns of every violation type.
    violation_dfs.append(
        _list_table_violations(
            VITALS, create_empty_df(cohort.vitals.sparkSession, VITALS)
        )
    )

    sample_cols = [*KEY_COLS, "number_value", "text_value"]
    rule_window = Window.partitionBy("rule_id").orderBy(
        *map(asc_nulls_last, sample_cols)
    )
    return (
        union_by_name(violation_dfs)
        .withColumn("sample_no", row_number().over(rule_window))
        .filter(col("sample_no") <= max(hard_samples, soft_samples))
        .filter(f"sample_no <= if(severity = 'soft', {soft_samples}, {hard_samples})")
        .select("rule_id", "sample_no", *sample_cols)
    )

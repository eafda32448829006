"""Validate a cohort against all data quality rules and report whether it passes."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    sort_array,
    struct,
    when,
)

from wardflow.functions.values import sql_value
from wardflow.operators.reshape import (
    aggregate_report_rows,
    struct_array_sql,
    union_by_name,
)
from wardflow.operators.rules import count_violations
from wardflow.operators.stays import stay_facts, tagged_rows
from wardflow.plans.quality.catalogue import (
    COLUMN_RULES,
    KNOWN_ID_RULES,
    ROW_RULES,
    RULES,
    STAY_RULES,
)
from wardflow.plans.quality.violations import sample_violations
from wardflow.runtime import run_concurrently
from wardflow.schema import COHORT_TABLES, HOUR_COL, PATIENT_COL
from wardflow.sources.tables import Cohort, create_empty_df, read_as_delivered


@dataclass(frozen=True)
class RuleFailure:
    """A violated rule, its violation count, and the missing columns or sample violations."""

    rule_id: str
    violations: int
    samples: tuple[str, ...] = field(default=(), compare=False)

    def __str__(self) -> str:
        rule = RULES[self.rule_id]
        summary = f"{rule.rule_id} {rule.table_name}: {rule.description} (broken {self.violations}x)"
        return "\n  ".join([summary, *self.samples])


@dataclass(frozen=True)
class ValidationResult:
    """The outcome of validation: the first failing rule, if any, and all warnings."""

    failure: RuleFailure | None
    warnings: tuple[RuleFailure, ...]

    @property
    def passed(self) -> bool:
        return self.failure is None


def rule_status(strict: bool = False) -> Column:
    """Derive a report row's status from its ``rule_id`` and ``violations`` columns."""
    soft_rule_ids = (
        [] if strict else [rule.rule_id for rule in RULES.values() if rule.soft]
    )
    return (
        when(col("violations").isNull(), "skipped")
        .when(col("violations") == 0, "pass")
        .when(col("rule_id").isin(soft_rule_ids), "warn")
        .otherwise("fail")
    )


def build_validation_report(cohort: Cohort) -> DataFrame:
    """Return one row per rule with its violation count and its default and strict statuses.

    Each table is scanned once for all its row rules and once, keys only, for all stay rules.
    Rules that depend on a table with missing required columns are ``skipped``.
    """
    spark = cohort.patients.sparkSession
    missing_counts = {
        table: len(table.missing_from(df.columns)) for table, df in cohort.tables()
    }
    tables = [
        (t, create_empty_df(spark, t) if missing_counts[t] else df)
        for t, df in cohort.tables()
    ]

    column_rule_counts = struct_array_sql(
        {"rule_id": sql_value(rule_id), "violations": f"{missing_counts[table]}L"}
        for table, rule_id in COLUMN_RULES.items()
    )
    stay_rule_counts = (
        {
            "rule_id": sql_value(rule.rule_id),
            "violations": f"coalesce(sum({rule.violations}), 0)",
        }
        for rule in STAY_RULES
    )
    violation_counts = union_by_name(
        [
            spark.sql(f"SELECT inline({column_rule_counts})"),
            *(count_violations(df, ROW_RULES[table]) for table, df in tables),
            aggregate_report_rows(stay_facts(tagged_rows(tables)), stay_rule_counts),
        ]
    )

    skipped_rule_ids = [
        rule.rule_id
        for rule in RULES.values()
        if rule.rule_id not in COLUMN_RULES.values()
        and any(missing_counts[t] for t in rule.reads)
    ]
    rule_table_pairs = ", ".join(
        f"'{rule.rule_id}', '{rule.table_name}'" for rule in RULES.values()
    )
    first_failed_rule_id = F.min(when(col("status") == "fail", col("rule_id")))
    return (
        violation_counts.select(
            "rule_id",
            expr(f"map({rule_table_pairs})[rule_id]").alias("table_name"),
            when(~col("rule_id").isin(skipped_rule_ids), col("violations")).alias(
                "violations"
            ),
        )
        .withColumns(
            {"status": rule_status(), "strict_status": rule_status(strict=True)}
        )
        # There is only one row per rule at this point, so collecting them into an array is safe.
        .agg(
            collect_list(struct("*")).alias("rules"),
            first_failed_rule_id.alias("lowest"),
        )
        .select(inline(sort_array("rules")), "lowest")
        .withColumn("first_failure", expr("rule_id <=> lowest"))
        .drop("lowest")
    )


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on all 51 schema, key, range, logic and alignment rules for a data directory."""
    return build_validation_report(_read_raw_cohort(spark, data_dir))


def validation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the validation report as one row for default mode and one for strict mode."""

    def build_summary_exprs(strict: bool) -> dict[str, str]:
        status_col = "strict_status" if strict else "status"
        return {
            "strict_mode": str(strict),
            "passed": f"count_if({status_col} = 'fail') = 0",
            "first_failure": f"min(if({status_col} = 'fail', rule_id, NULL))",
            "failed_rules": f"count_if({status_col} = 'fail')",
            "warnings": f"count_if({status_col} = 'warn')",
        }

    return aggregate_report_rows(
        validate_dataset(spark, data_dir), map(build_summary_exprs, (False, True))
    )


def validate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> ValidationResult:
    """Validate a data directory. With ``strict``, soft rule violations also count as failures."""
    cohort = _read_raw_cohort(spark, data_dir)
    report = build_validation_report(cohort).collect()
    status_col = "strict_status" if strict else "status"
    failure_rows = [row for row in report if row[status_col] == "fail"][:1]
    warning_rows = [row for row in report if row[status_col] == "warn"]

    samples = defaultdict(list)
    for table, df in cohort.tables():
        samples[COLUMN_RULES[table]] = [
            f"{name} is missing" for name in table.missing_from(df.columns)
        ]
    violations = sample_violations(
        cohort, [row.rule_id for row in failure_rows + warning_rows]
    )
    for violation in (
        [] if violations is None else sorted(violations.collect(), key=lambda r: r[:2])
    ):
        samples[violation.rule_id].append(_format_violation(violation))

    def to_rule_failure(row: Row) -> RuleFailure:
        return RuleFailure(row.rule_id, row.violations, tuple(samples[row.rule_id]))

    return ValidationResult(
        next(map(to_rule_failure, failure_rows), None),
        tuple(map(to_rule_failure, warning_rows)),
    )


def _read_raw_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    read_tasks = [
        partial(read_as_delivered, spark, data_dir, table) for table in COHORT_TABLES
    ]
    return Cohort(*run_concurrently(spark, read_tasks))


def _format_violation(violation: Row) -> str:
    location = f"patient {violation[PATIENT_COL]}"
    if violation.rule_id in KNOWN_ID_RULES.values():
        return location
    if violation[HOUR_COL] is not None:
        location += f", hour {violation[HOUR_COL]}"
    value = (
        violation.text_value
        if violation.number_value is None
        else violation.number_value
    )
    return f"{location}: {'no value' if value is None else repr(value):.100}"

"""Post-load data quality checks that validate stored tables before they are used downstream.

A relational database enforces key constraints on write. File storage doesn't, so the same rules are
checked after loading. A *finding* is the number of rows that violate one rule on one table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, struct, when

from onblock.functions.measures import total
from onblock.operators.cleaning import has_route
from onblock.operators.months import MonthSet
from onblock.operators.reshape import aggregate_to_rows, with_labels, union_all
from onblock.operators.star import Members, with_codes, with_derived_columns
from onblock.quality.keys import repeated_values
from onblock.quality.reconciliation import diff_rows
from onblock.schemas import FACT_TABLE, MEASURES, REPORT_KEY, Dimension
from onblock.sources.layers import Layer

_DERIVED_COLUMNS = ["on_time_flag", "total_delay", "date"]


class AuditError(RuntimeError):
    """Raised when stored tables violate an audit rule."""


def _build_findings(
    table: str, df: DataFrame, violations: dict[str, Column]
) -> DataFrame:
    """Evaluate each rule's violation count aggregate over `df` and return one finding per rule."""
    rules = {
        rule: [count.alias("violations"), (count == 0).alias("passed")]
        for rule, count in violations.items()
    }
    return with_labels(aggregate_to_rows(df, "rule", rules), table_name=table)


def _check_uniqueness(table: str, df: DataFrame, column: str) -> DataFrame:
    duplicate_count = total(col("occurrences") - 1)
    return _build_findings(
        table, repeated_values(df, column), {f"unique_{column}": duplicate_count}
    )


def _check_foreign_keys(
    facts: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    orphaned_ids = (
        facts.groupBy(dimension.id).count().join(dim_df, dimension.id, "left_anti")
    )
    return _build_findings(
        FACT_TABLE, orphaned_ids, {f"known_{dimension.id}": total("count")}
    )


def _check_derived_columns(facts: DataFrame, columns: list[str]) -> DataFrame:
    derived = struct(*columns)
    recomputed = with_derived_columns(facts.withColumn("stored", derived))
    mismatch_count = count_if(col("stored") != derived)
    return _build_findings(FACT_TABLE, recomputed, {"derived_columns": mismatch_count})


def _check_matches_source(
    table: str, target: DataFrame, source: DataFrame
) -> DataFrame:
    count_diff = col("surplus")
    violations = {
        "no_row_missing": total(when(count_diff < 0, -count_diff)),
        "no_row_extra": total(when(count_diff > 0, count_diff)),
    }
    return _build_findings(table, diff_rows(target, source), violations)


def audit_star(facts: DataFrame, members: Members, reports: DataFrame) -> DataFrame:
    """Check a star schema's keys and derived columns, and reconcile it against silver reports.

    Gold may hold more history than silver, so only the months present in `reports` are compared.
    The derived column check is skipped if `facts` has no derived columns.
    """
    compare_columns = [*REPORT_KEY, *MEASURES]
    expected = reports.filter(has_route())
    actual = with_codes(facts.filter(MonthSet.of(expected).holds_row()), members)
    findings = [
        _check_uniqueness(dimension.table, dim_df, column)
        for dimension, dim_df in members.items()
        for column in (dimension.id, dimension.code)
    ]
    findings += [
        _check_uniqueness(FACT_TABLE, facts, "flight_id"),
        *(
            _check_foreign_keys(facts, dim_df, dimension)
            for dimension, dim_df in members.items()
        ),
        _check_matches_source(
            FACT_TABLE,
            actual.select(*compare_columns),
            expected.select(*compare_columns),
        ),
    ]
    if derived_columns := [
        column for column in _DERIVED_COLUMNS if column in facts.columns
    ]:
        findings.append(_check_derived_columns(facts, derived_columns))
    return union_all(findings)


def audit_mirror(layer: Layer) -> DataFrame:
    """Check that a layer's database mirror contains exactly the same rows as its files."""
    return union_all(
        _check_matches_source(
            f"mirror.{table}", layer.mirror.read(table), layer.read(table)
        )
        for table in layer.declared_tables
    )


def require_passed(findings: DataFrame) -> None:
    """Raise `AuditError` listing every violated rule if any check failed."""
    failed = findings.filter(~col("passed")).collect()
    if failed:
        messages = (
            f"{row.table_name} breaks {row.rule} in {row.violations} rows"
            for row in failed
        )
        raise AuditError("; ".join(messages))

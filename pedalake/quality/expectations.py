"""Declarative data quality tests. Each test can return its violating rows, and suites are evaluated together."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.operators.joins import union_all
from pedalake.operators.screens import KeyScreen, key_hash
from pedalake.session import materialize_with_metrics


@dataclass(frozen=True, eq=False)
class RowTest:
    """A row-level test. A row passes if ``violated`` evaluates to false or null."""

    name: str
    column: str
    violated: Column

    def violations(self, df: DataFrame) -> DataFrame:
        return df.where(self.violated)


@dataclass(frozen=True, eq=False)
class TableTest:
    """A test across rows or tables. ``violations`` returns one row per failure, with the value of ``column``."""

    name: str
    column: str
    violations: Callable[[DataFrame], DataFrame]


DataTest = RowTest | TableTest


def not_null(*columns: str) -> list[RowTest]:
    """Return a not-null test for each column."""
    return [RowTest("not_null", column, F.isnull(column)) for column in columns]


def accepted_range(
    column: str, min_value: Any = None, max_value: Any = None
) -> RowTest:
    """Test that the column is within the given inclusive bounds."""
    return RowTest(
        "accepted_range",
        column,
        (F.col(column) < F.lit(min_value)) | (F.col(column) > F.lit(max_value)),
    )


def accepted_values(column: str, values: Sequence) -> RowTest:
    """Test that the column exactly matches one of ``values``."""
    return RowTest("accepted_values", column, ~F.col(column).isin(*values))


def unique(column: str) -> TableTest:
    """Test that the column is unique, reporting one failure per duplicated non-null value."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        value_counts = (
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count("*").alias("occurrences"))
        )
        return value_counts.where("occurrences > 1")

    return TableTest("unique", column, find_duplicates)


def total_within(name: str, column: str, source: DataFrame) -> TableTest:
    """Test that the sum of ``column`` does not exceed the row count of ``source``, reporting at most one failure."""

    def find_excess_total(df: DataFrame) -> DataFrame:
        combined = df.select(column).unionByName(
            source.select(F.lit(1).alias("source_rows")), True
        )
        totals = combined.agg(
            F.sum(column).alias(column), F.count("source_rows").alias("source_rows")
        )
        return totals.where(F.col(column) > F.col("source_rows"))

    return TableTest(name, column, find_excess_total)


def run_tests(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test: test_name, column_name, failures, passed. All row tests run in a single pass."""
    row_tests, table_tests = _split_tests_by_type(tests)
    results = [
        _count_failures(test.violations(df), [test], [F.count("*")])
        for test in table_tests
    ]
    if row_tests:
        results.append(
            _count_failures(
                df, row_tests, [F.count_if(test.violated) for test in row_tests]
            )
        )
    return union_all(results).withColumn("passed", F.col("failures") == 0)


def failing_rows(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return each row once per failed test, with test_name and column_name.

    A row fails a table test if it contains one of the test's violating values, e.g. every row with a duplicated id.
    Rows known to pass every test are filtered out before the join to those values, so they are never shuffled.
    """
    row_tests, table_tests = _split_tests_by_type(tests)
    flagged, violation_dfs = df, []
    candidate_conditions = [test.violated for test in row_tests]
    for i, test in enumerate(table_tests):
        values, metrics = materialize_with_metrics(
            test.violations(df).select(test.column).distinct(), count=F.count("*")
        )
        keys = values.select(
            F.col(test.column).try_cast(df.schema[test.column].dataType).alias("key")
        )
        flagged = KeyScreen.of(keys.select(key_hash("key")), metrics["count"]).mark(
            flagged, test.column, f"_may_{i}"
        )
        candidate_conditions.append(F.col(f"_may_{i}"))
        violation_dfs.append(values)
    if table_tests:
        flagged = flagged.where(reduce(or_, candidate_conditions))
    for i, (test, values) in enumerate(zip(table_tests, violation_dfs)):
        flag_col = f"_fails_{i}"
        flagged = flagged.join(
            values.withColumn(flag_col, F.lit(True)), test.column, "left"
        )
        row_tests.append(RowTest(test.name, test.column, F.col(flag_col)))
    failure_labels = F.array(
        *[F.when(test.violated, _label(test)) for test in row_tests]
    )
    return flagged.select(*df.columns, F.inline(failure_labels)).where(
        F.col("test_name").isNotNull()
    )


def _split_tests_by_type(
    tests: Sequence[DataTest],
) -> tuple[list[RowTest], list[TableTest]]:
    return [t for t in tests if isinstance(t, RowTest)], [
        t for t in tests if isinstance(t, TableTest)
    ]


def _count_failures(
    df: DataFrame, tests: Sequence[DataTest], count_exprs: list[Column]
) -> DataFrame:
    names = F.lit([test.name for test in tests])
    columns = F.lit([test.column for test in tests])
    results = df.agg(
        F.arrays_zip(names, columns, F.array(*count_exprs)).alias("results")
    )
    return results.select(F.inline("results")).toDF(
        "test_name", "column_name", "failures"
    )


def _label(test: DataTest) -> Column:
    return F.struct(
        F.lit(test.name).alias("test_name"), F.lit(test.column).alias("column_name")
    )

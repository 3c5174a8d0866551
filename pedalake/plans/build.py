"""Builds silver and the marts from bronze and runs data tests on the published models."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalake.models.gold import MARTS
from pedalake.models.publish import publish_mart, publish_silver, read_mart
from pedalake.models.silver import (
    DEFAULT_RULES,
    SILVER_TABLE,
    SilverRules,
    build_silver,
    build_filtered_silver,
)
from pedalake.quality.expectations import DataTest, RowTest, run_tests
from pedalake.quality.suites import mart_tests, silver_tests
from pedalake.schemas import RawTrips
from pedalake.session import run_concurrently, create_report_df
from pedalake.sinks.warehouse import Warehouse

SILVER_MODEL = "silver_trips"
MODEL_TABLES = {SILVER_MODEL: SILVER_TABLE} | {name: f"gold.{name}" for name in MARTS}
TEST_REPORT_TABLE = "reports.data_tests"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildTarget:
    """A build's destination and scope. The optional source file filter applies to rides after deduplication."""

    name: str
    isolated: bool = False
    source_file_contains: str | None = None

    def within(self, warehouse: Warehouse) -> Warehouse:
        """Return the warehouse scoped to this target."""
        return warehouse.isolated(self.name) if self.isolated else warehouse

    def silver(self, raw: RawTrips, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
        """Build the silver rows in this target's scope."""
        if self.source_file_contains is None:
            return build_silver(raw, rules)
        return build_filtered_silver(
            raw, F.col("source_file").contains(self.source_file_contains), rules
        )


PROD = BuildTarget("prod")
DEV = BuildTarget("dev", isolated=True)
CI = BuildTarget("ci", isolated=True, source_file_contains="202401")
TARGETS = {target.name: target for target in (PROD, DEV, CI)}


class BuildFailed(Exception):
    """Raised when one or more data tests fail."""


class UnknownTest(Exception):
    """Raised when the requested data test is not defined for a model."""


class ModelResult(NamedTuple):
    """A model's row count (None if skipped) and a (test_name, column_name, failures) tuple for each test."""

    model: str
    row_count: int | None
    tests: list[tuple[str, str, int]]

    @property
    def failed_tests(self) -> list[str]:
        return [
            f"{name} on {self.model}.{column} ({failures})"
            for name, column, failures in self.tests
            if failures
        ]

    @property
    def status(self) -> str:
        if self.row_count is None:
            return "skipped"
        return "failed" if self.failed_tests else "passed"


@dataclass(frozen=True)
class BuildReport:
    """The per-model results of a build. The caller decides how to handle failures."""

    outcomes: list[ModelResult]

    @property
    def failed_tests(self) -> list[str]:
        return [test for result in self.outcomes for test in result.failed_tests]

    def raise_on_failure(self) -> None:
        """Raise ``BuildFailed`` if any test failed."""
        if self.failed_tests:
            raise BuildFailed("; ".join(self.failed_tests))

    def per_model(self, spark: SparkSession) -> DataFrame:
        """Return one row per model with its status, row count and numbers of tests run and failed."""
        rows = [
            (r.model, r.status, r.row_count, len(r.tests), len(r.failed_tests))
            for r in self.outcomes
        ]
        schema = "model string, status string, row_count bigint, tests_run int, tests_failed int"
        return create_report_df(spark, rows, schema)

    def per_test(self, spark: SparkSession) -> DataFrame:
        """Return one row per executed test."""
        rows = [
            (result.model, *test, test[-1] == 0)
            for result in self.outcomes
            for test in result.tests
        ]
        schema = "model string, test_name string, column_name string, failures bigint, passed boolean"
        return create_report_df(spark, rows, schema)


def build_models(
    raw: RawTrips,
    warehouse: Warehouse,
    run_time: datetime,
    target: BuildTarget = PROD,
    gated: bool = False,
    rules: SilverRules = DEFAULT_RULES,
    as_views: bool = False,
) -> BuildReport:
    """Publish silver and the four marts, run their data tests, and write the test report.

    By default, test failures don't stop the build. A ``gated`` build tests silver first and skips the marts if any
    test fails. Marts published ``as_views`` reflect silver immediately, so they can't be gated.
    """
    if gated and as_views:
        raise ValueError("A gated build needs stored marts.")
    warehouse = target.within(warehouse)
    silver = publish_silver(target.silver(raw, rules), warehouse)
    gate_results = (
        [_evaluate_model(SILVER_MODEL, silver, silver_tests(run_time))] if gated else []
    )
    if any(result.failed_tests for result in gate_results):
        return _publish_report(
            gate_results + [ModelResult(name, None, []) for name in MARTS], warehouse
        )
    run_concurrently(
        warehouse.spark, lambda name: publish_mart(name, warehouse, as_views), MARTS
    )
    return _publish_report(
        gate_results
        + _evaluate_models(
            MARTS if gated else MODEL_TABLES, silver, warehouse, run_time
        ),
        warehouse,
    )


def check_models(warehouse: Warehouse, run_time: datetime) -> BuildReport:
    """Run all data tests on the existing silver table and marts without rebuilding, and write the test report."""
    silver = warehouse.table(SILVER_TABLE).read()
    return _publish_report(
        _evaluate_models(MODEL_TABLES, silver, warehouse, run_time), warehouse
    )


def get_stored_violations(
    warehouse: Warehouse, model: str, test_name: str, column: str, run_time: datetime
) -> DataFrame:
    """Return the rows of a published model (silver or a mart) that fail the given test."""
    silver = warehouse.table(SILVER_TABLE).read()
    tests = {
        f"{test.name} on {test.column}": test
        for test in _build_test_suites(silver, run_time)[model]
    }
    if (test_key := f"{test_name} on {column}") not in tests:
        raise UnknownTest(f"{model} has no test {test_key}, only {', '.join(tests)}")
    return tests[test_key].violations(_read_model(model, silver, warehouse))


def _read_model(model: str, silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    return silver if model == SILVER_MODEL else read_mart(model, warehouse)


def _build_test_suites(
    silver: DataFrame, run_time: datetime
) -> dict[str, list[DataTest]]:
    return {SILVER_MODEL: silver_tests(run_time)} | mart_tests(silver)


def _publish_report(results: list[ModelResult], warehouse: Warehouse) -> BuildReport:
    report = BuildReport(results)
    warehouse.table(TEST_REPORT_TABLE).replace(
        report.per_test(warehouse.spark).coalesce(1)
    )
    for test in report.failed_tests:
        log.warning("Data test failed: %s", test)
    return report


def _evaluate_models(
    models: Iterable[str], silver: DataFrame, warehouse: Warehouse, run_time: datetime
) -> list[ModelResult]:
    suites = _build_test_suites(silver, run_time)

    def evaluate(model: str) -> ModelResult:
        return _evaluate_model(
            model, _read_model(model, silver, warehouse), suites[model]
        )

    return run_concurrently(warehouse.spark, evaluate, models)


def _evaluate_model(model: str, df: DataFrame, tests: list[DataTest]) -> ModelResult:
    """Run a model's tests. An extra test that every row fails counts the rows in the same pass as the row tests."""
    row_count_test = RowTest("size", "*", F.lit(True))
    failures = {
        (name, column): count
        for name, column, count, _ in run_tests(df, [*tests, row_count_test]).collect()
    }
    results = [
        (test.name, test.column, failures[test.name, test.column]) for test in tests
    ]
    return ModelResult(
        model, failures[row_count_test.name, row_count_test.column], results
    )

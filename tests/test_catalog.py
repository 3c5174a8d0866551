"""Test that catalog tables and views resolve by name, return current data and have descriptions."""

import pyarrow.parquet as pq

from pedalake.models.gold import MARTS
from pedalake.models.publish import publish_mart, publish_silver
from pedalake.models.silver import load_silver
from pedalake.plans.queries import catalog_publish
from pedalake.schemas import ERAS
from tests.builders import write_tables
from tests.comparison import assert_same_rows, rows_of, run_sql


def test_views_match_materialized_marts(spark, warehouse, odd_dir):
    silver_df = publish_silver(load_silver(spark, odd_dir), warehouse)
    for name, build_mart in MARTS.items():
        view_df = publish_mart(name, warehouse, as_view=True)
        assert view_df.dtypes == build_mart(silver_df).dtypes
        assert_same_rows(view_df, build_mart(silver_df))


def test_new_session_sees_current_data_and_descriptions_for_all_objects(
    spark, odd_dir, tmp_path
):
    bronze_rows = [
        row
        for era in ERAS
        for row in pq.read_table(f"{odd_dir}/{era.table_name}.parquet").to_pylist()
    ]
    landing_rows = [
        row
        for era in ERAS
        for row in run_sql(f"read_{era.name}_csv", odd_dir).to_pylist()
    ]
    expected = []
    for stage, folder in enumerate(
        [odd_dir, write_tables(tmp_path, bronze_rows + landing_rows)], start=1
    ):
        raw_tables = [era.table_name for era in ERAS]
        objects = [
            ("bronze", name, "table", pq.read_table(f"{folder}/{name}.parquet"))
            for name in raw_tables
        ]
        objects += [
            ("silver", "silver_trips", "table", run_sql("silver_trips", folder))
        ]
        objects += [("gold", name, "view", run_sql(name, folder)) for name in MARTS]
        expected += [
            (stage, *metadata, table.num_rows, table.num_columns)
            for *metadata, table in objects
        ]

    actual = catalog_publish(spark, odd_dir).toArrow()
    assert rows_of(actual.drop_columns("description")) == sorted(expected)
    assert all(description.strip() for description in actual["description"].to_pylist())

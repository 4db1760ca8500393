"""Tests that partitioned tables match their unpartitioned sources in batch and streaming reads."""

import pytest

from tests.datasets import generate_edge_case_tables, write_tables
from tests.support import assert_rows_equal, collect_rows
from tillroll.sources.partitioned import PARTITION_COLUMNS, store_partitioned_logs
from tillroll.sources.tables import load_table, stream_table

LOG_TABLES = (
    "purchases",
    "customer_orders",
    "runner_orders",
    "rating_submissions",
    "subscriptions",
)
PARTITION_LAYOUTS = {
    "a declared column": (
        "order_date",
        "order_time",
        "distance",
        "rating",
        "start_time",
    ),
    "an id": ("product_id", "pizza_id", "runner_id", "order_id", "customer_id"),
    "a further column": ("dt",) * 5,
}


def test_partitioned_tables_match_source_after_crash_and_rerun(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "purchases.parquet" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        store_partitioned_logs(spark, awkward_dir, str(tmp_path))
    for name, column in PARTITION_COLUMNS.items():
        source_df, partitioned_df = load_table(spark, awkward_dir, name), load_table(
            spark, str(tmp_path), name
        )
        assert all(f"/{column}=" in file for file in partitioned_df.inputFiles())
        assert (
            partitioned_df.dtypes
            == stream_table(spark, str(tmp_path), name).dtypes
            == source_df.dtypes
        )
        assert_rows_equal(partitioned_df, collect_rows(source_df))

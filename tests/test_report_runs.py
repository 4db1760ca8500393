"""Tests for the report pipelines and the CLI."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.datasets import (
    INVALID_ORDER_KEY_TABLES,
    WORKED_EXAMPLE,
    append_table_file,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    count_spark_jobs,
    large_data_plans,
    collect_rows,
    run_reference_sql,
)
from tillroll import cli
from tillroll.catalog import QUERIES
from tillroll.plans.loyalty import run_loyalty_reports
from tillroll.plans.pizza import run_pizza_reports
from tillroll.plans.runner import ReportFolder, run_steps
from tillroll.plans.subscriptions import run_subscription_reports
from tillroll.ratings.drawn import create_ratings_table
from tillroll.ratings.submissions import RATINGS_SCHEMA
from tillroll.sources import sinks
from tillroll.sources.schemas import SchemaMismatch


def test_reports_are_rebuilt_on_input_change_or_refresh(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", WORKED_EXAMPLE)
    output_dir = tmp_path / "out"
    run_loyalty_reports(spark, data_dir, str(output_dir))
    append_table_file(data_dir, "purchases", [(None, None, 3)] * 3)
    run_loyalty_reports(spark, data_dir, str(output_dir))
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "best_seller")), [("soup", 5)]
    )

    mtimes_before = get_file_mtimes(output_dir / "best_seller")
    run_loyalty_reports(spark, data_dir, str(output_dir), refresh=True)
    assert get_file_mtimes(output_dir / "best_seller") != mtimes_before
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "best_seller")), [("soup", 5)]
    )


def rewrite_preserving_size_and_mtime(data_dir, table, column, values):
    """Replace a column in a single-file table. Compression and statistics are disabled to keep the file size fixed."""
    (file,) = (Path(data_dir) / f"{table}.parquet").iterdir()
    arrow_table = pq.read_table(file)
    arrow_table = arrow_table.set_column(
        arrow_table.column_names.index(column),
        column,
        pa.array(values, arrow_table[column].type),
    )
    pq.write_table(
        arrow_table,
        file,
        compression="none",
        use_dictionary=False,
        write_statistics=False,
    )
    os.utime(file, (0, 0))
    return file.stat().st_size


@pytest.mark.parametrize(
    ("run", "table", "column", "old", "new", "report"),
    [
        (
            run_loyalty_reports,
            "menu",
            "price",
            [7, 11, 5],
            [7, 11, 9],
            "customer_spend",
        ),
        (
            run_pizza_reports,
            "runner_orders",
            "duration",
            [30, 10, 25, 5],
            [60, 10, 25, 5],
            "courier_speed",
        ),
        (
            run_subscription_reports,
            "subscriptions",
            "customer_id",
            [1] * 8,
            [1, 2] * 4,
            "journey_patterns",
        ),
    ],
)
def test_detects_data_change_with_same_file_size_and_mtime(
    spark, tmp_path, run, table, column, old, new, report
):
    data_dir = write_tables(tmp_path / "in", WORKED_EXAMPLE)
    output_dir = tmp_path / "out"
    # Generated ratings are never 5, so finding this row later proves it was preserved.
    create_ratings_table(
        spark.createDataFrame([(2, 5)], RATINGS_SCHEMA),
        str(output_dir / "order_ratings"),
    )
    file_sizes = set()
    for values in (old, new):
        file_sizes.add(
            rewrite_preserving_size_and_mtime(data_dir, table, column, values)
        )
        run(spark, data_dir, str(output_dir))
        assert_matches_sql(
            spark.read.parquet(str(output_dir / report)), report, data_dir
        )
    assert len(file_sizes) == 1
    assert (2, 5) in collect_rows(spark.read.parquet(str(output_dir / "order_ratings")))


def test_detects_column_rename_with_same_file_size_and_mtime(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", WORKED_EXAMPLE)
    output_dir = str(tmp_path / "out")
    (file,) = (Path(data_dir) / "subscriptions.parquet").iterdir()
    os.utime(file, (0, 0))
    run_subscription_reports(spark, data_dir, output_dir)
    file.write_bytes(file.read_bytes().replace(b"plan_name", b"plan_nome"))
    os.utime(file, (0, 0))
    with pytest.raises(SchemaMismatch, match="subscriptions.plan_name is missing"):
        run_subscription_reports(spark, data_dir, output_dir)


def test_same_rows_in_different_files_do_not_trigger_rebuild(spark, tmp_path):
    output_dir = tmp_path / "out"
    run_subscription_reports(
        spark, write_tables(tmp_path / "one", WORKED_EXAMPLE), str(output_dir)
    )
    mtimes_before = get_file_mtimes(output_dir)
    run_subscription_reports(
        spark,
        write_tables(tmp_path / "three", WORKED_EXAMPLE, files=3),
        str(output_dir),
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_subscription_reports_resume_after_crash(spark, awkward_dir, tmp_path):
    first_run_counts = collect_rows(
        run_subscription_reports(spark, awkward_dir, str(tmp_path))
    )
    (tmp_path / "journey_patterns" / "_SUCCESS").unlink()
    assert_rows_equal(
        run_subscription_reports(spark, awkward_dir, str(tmp_path)), first_run_counts
    )
    assert len(first_run_counts) == 5
    for name, row_count in first_run_counts:
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), name, awkward_dir)
        assert row_count == run_reference_sql(name, awkward_dir).num_rows


def test_pizza_reports_sample_hot_order_keys_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    dataframe_class = type(spark.range(0))
    original_sample = dataframe_class.sample
    sampled_columns = []

    def sample_spy(df, *args):
        sampled_columns.append(df.columns)
        return original_sample(df, *args)

    monkeypatch.setattr(dataframe_class, "sample", sample_spy)
    with large_data_plans(spark):
        for _ in ("first run", "rerun with nothing to do"):
            run_pizza_reports(spark, awkward_dir, str(tmp_path))
            assert sampled_columns.count(["order_id"]) == 1
    for name in (
        "items_by_type",
        "customisation_counts",
        "ingredient_lists",
        "ingredient_usage",
    ):
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), name, awkward_dir)


@pytest.mark.parametrize(
    "tables", [INVALID_ORDER_KEY_TABLES, {}], ids=["broken keys", "empty"]
)
def test_pizza_totals_read_only_aggregates_and_match_standalone_queries(
    spark, tmp_path, monkeypatch, tables
):
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = tmp_path / "out"
    original_replace_table = sinks.replace_table
    inputs_by_report = {}

    def replace_table_spy(df, path):
        inputs_by_report[Path(path).name] = {
            Path(file).parent.name for file in df.inputFiles()
        }
        original_replace_table(df, path)

    monkeypatch.setattr(sinks, "replace_table", replace_table_spy)
    run_pizza_reports(spark, data_dir, str(output_dir))
    volume_reports = (
        "items_ordered",
        "delivered_orders",
        "largest_order",
        "fully_customised_items",
        "prep_time_by_size",
    )
    for name in (*volume_reports, "revenue", "revenue_with_extras", "net_revenue"):
        assert inputs_by_report[name] in ({"order_totals"}, {"hourly_volume"})
        stored_df = spark.read.parquet(str(output_dir / name))
        standalone_df = QUERIES[name](spark, data_dir)
        assert stored_df.dtypes == standalone_df.dtypes
        assert_rows_equal(stored_df, collect_rows(standalone_df))


def test_new_report_is_written_and_counted_in_one_spark_job(spark, tmp_path):
    (write_report,) = (
        ReportFolder(spark, str(tmp_path), "v1")
        .storing({"ids": lambda: spark.range(7)})
        .values()
    )
    row_counts = []
    assert count_spark_jobs(spark, lambda: row_counts.append(write_report())) == 1
    assert row_counts == [7]


def test_row_counts_match_output_with_nulls_duplicates_sorting_and_empty_results(
    spark, tmp_path
):
    df = spark.createDataFrame([(2,), (None,), (1,), (2,), (None,)], "id bigint")
    reports = {
        "sorted": lambda: df.orderBy("id"),
        "best": lambda: df.orderBy("id").limit(1),
        "none_planned": lambda: df.limit(0),
        "none_found": lambda: df.join(df.where("id > 2"), "id").orderBy("id"),
    }
    steps = ReportFolder(spark, str(tmp_path), "v1").storing(reports)
    first_run_counts = run_steps(spark, steps)
    rerun_counts = run_steps(spark, steps)
    assert (
        first_run_counts
        == rerun_counts
        == {"sorted": 5, "best": 1, "none_planned": 0, "none_found": 0}
    )
    assert pq.read_table(tmp_path / "sorted")["id"].to_pylist() == [None, None, 1, 2, 2]


@pytest.mark.parametrize(
    ("run", "table"),
    [(run_loyalty_reports, "purchases"), (run_pizza_reports, "customer_orders")],
)
def test_nothing_is_written_on_input_schema_mismatch(spark, tmp_path, run, table):
    pq.write_table(pa.table({"customer_id": ["A"]}), tmp_path / f"{table}.parquet")
    with pytest.raises(SchemaMismatch, match=f"{table}.customer_id is string"):
        run(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_lists_all_queries(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_cli_reports_missing_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["query", "best_seller", "--input", str(tmp_path)])
    assert "purchases.parquet doesn't exist" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("query best_seller", "|sushi|4|"),
        ("reports loyalty", "|promotion_points|2|"),
        ("order-facts --month 2021-01", "|2021-01-01|3|"),
        ("shifts --longest-break 100000", "|2|3|"),
        ("periods", "|trial|3|"),
        ("billing --until 2021-02-10", "|promonthly|1|"),
        ("partition-logs", "|runner_orders|pickup_time|4|1|0|"),
        ("append-ratings", "|inserted|1|"),
        ("upsert-ratings", "|updated|1|"),
        ("stream loyalty_points", "|1|6|930|"),
    ],
)
def test_cli_commands_print_results_and_write_output(
    spark, worked_dir, tmp_path, capsys, command, printed
):
    cli.main(
        [*command.split(), "--input", worked_dir, "--output", str(tmp_path / "out")]
    )
    assert printed in capsys.readouterr().out.replace(" ", "")
    assert list((tmp_path / "out").rglob("*.parquet"))

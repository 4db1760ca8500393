"""Tests for table loading and the shared working directory."""

import os
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.datasets import WORKED_EXAMPLE, append_table_file, make_date, write_tables
from tests.support import assert_matches_sql, assert_rows_equal, count_spark_jobs
from tillroll.catalog import QUERIES
from tillroll.session import overridden
from tillroll.sources import folders
from tillroll.sources.schemas import SCHEMAS, SchemaMismatch
from tillroll.sources.tables import load_table, stream_table, compute_tables_version


@pytest.mark.parametrize("read", [load_table, stream_table])
def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path, read):
    pq.write_table(
        pa.table({"product_id": [1], "price": ["7"]}), tmp_path / "menu.parquet"
    )
    with pytest.raises(
        SchemaMismatch,
        match="menu.product_name is missing; menu.price is string, not int",
    ):
        read(spark, str(tmp_path), "menu")


def test_selects_declared_columns_in_schema_order(spark, tmp_path):
    table = pa.table(
        {"note": ["x"], "joindate": [make_date("01-10")], "customer_id": [1]}
    )
    pq.write_table(table, tmp_path / "members.parquet")
    assert_rows_equal(
        load_table(spark, str(tmp_path), "members"), [(1, make_date("01-10"))]
    )


def test_revalidates_schema_after_table_changes(spark, tmp_path):
    pq.write_table(
        pa.table({"customer_id": [1], "joindate": [make_date("01-10")]}),
        tmp_path / "members.parquet",
    )
    load_table(spark, str(tmp_path), "members")
    pq.write_table(pa.table({"customer_id": [1]}), tmp_path / "members.parquet")
    with pytest.raises(SchemaMismatch, match="members.joindate"):
        load_table(spark, str(tmp_path), "members")


@pytest.mark.parametrize("folder", ["", "dt=2021-01/"])
@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ({"joined": [make_date("01-10")]}, "joindate is missing"),
        ({"joindate": ["2021"]}, "joindate is string, not date"),
    ],
)
def test_validates_schema_of_last_file_in_directory(
    spark, tmp_path, folder, columns, problem
):
    parquet_dir = tmp_path / "members.parquet" / folder
    parquet_dir.mkdir(parents=True)
    for i in range(3):
        pq.write_table(
            pa.table({"customer_id": [i], "joindate": [make_date("01-10")]}),
            parquet_dir / f"{i}.parquet",
        )
    load_table(spark, str(tmp_path), "members")
    pq.write_table(
        pa.table({"customer_id": [3], **columns}), parquet_dir / "3 [last].parquet"
    )
    with pytest.raises(SchemaMismatch, match=rf"members.{problem} \(in .*last"):
        load_table(spark, str(tmp_path), "members")


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount `tmp_path` at a ViewFS URI that only Spark's readers can open."""
    mount_table = f"store{uuid.uuid4().hex}"
    with overridden(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./tables": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/tables"


@pytest.fixture(params=["arrow", "spark"])
def either_path(request, tmp_path, mounted):
    return str(tmp_path) if request.param == "arrow" else mounted


def replicate_example_table(worked_dir, name, data_dir, num_files):
    """Write `num_files` copies of an example table, each with its own extra column.

    Return the source Arrow table and the output directory.
    """
    table = pq.read_table(f"{worked_dir}/{name}.parquet")
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    for i in range(num_files):
        pq.write_table(
            table.append_column(f"note_{i}", pa.array(range(len(table)))),
            table_dir / f"{i}.parquet",
        )
    return table, table_dir


def test_validates_schema_on_spark_only_filesystem(spark, tmp_path, mounted):
    append_table_file(tmp_path, "members", [(1, None)])
    assert_rows_equal(load_table(spark, mounted, "members"), [(1, None)])
    pq.write_table(
        pa.table({"customer_id": [2]}), tmp_path / "members.parquet" / "part-1.parquet"
    )
    with pytest.raises(SchemaMismatch, match="members.joindate is missing"):
        load_table(spark, mounted, "members")


def test_job_count_does_not_grow_with_file_count(
    spark, worked_dir, tmp_path, either_path
):
    def count_load_jobs(num_files):
        replicate_example_table(
            worked_dir, "runner_orders", tmp_path / str(num_files), num_files
        )
        return count_spark_jobs(
            spark,
            lambda: load_table(spark, f"{either_path}/{num_files}", "runner_orders"),
        )

    assert count_load_jobs(40) == count_load_jobs(200) <= 10


@pytest.mark.parametrize(
    ("name", "column"),
    [
        *(("runner_orders", column) for column in SCHEMAS["runner_orders"].names[1:]),
        ("rating_table", "rating"),
        ("customer_orders", "extras"),
    ],
)
def test_spark_validation_reports_file_missing_column_of_any_type(
    spark, worked_dir, tmp_path, mounted, name, column
):
    table, table_dir = replicate_example_table(worked_dir, name, tmp_path, 12)
    pq.write_table(table.drop_columns(column), table_dir / "z [last] 100%.parquet")
    with pytest.raises(
        SchemaMismatch, match=rf"^{name}.{column} is missing \(in .*z \[last\] 100%"
    ):
        load_table(spark, mounted, name)


@pytest.mark.parametrize(
    ("column", "stored", "problem"),
    [
        ("duration", pa.string(), "string, not int"),
        ("order_id", pa.int32(), "int, not bigint"),
        ("distance", pa.decimal128(9, 1), r"decimal\(9,1\), not"),
        ("pickup_time", pa.timestamp("us", "UTC"), "timestamp, not timestamp_ntz"),
    ],
)
def test_reports_file_with_type_mismatch(
    spark, worked_dir, tmp_path, either_path, column, stored, problem
):
    table, table_dir = replicate_example_table(
        worked_dir, "runner_orders", tmp_path, 12
    )
    mistyped_table = table.set_column(
        table.column_names.index(column), column, table[column].cast(stored)
    )
    pq.write_table(mistyped_table, table_dir / "z [last].parquet")
    with pytest.raises(
        SchemaMismatch, match=rf"^runner_orders.{column} is {problem}.* \(in .*last"
    ):
        load_table(spark, either_path, "runner_orders")


def test_accepts_null_columns_extreme_values_and_conflicting_extra_columns(
    spark, tmp_path, either_path
):
    table_dir = tmp_path / "members.parquet"
    join_dates = [None, date(9999, 11, 23), make_date("01-10")]
    table_dir.mkdir()
    for i, (join_date, note) in enumerate(zip(join_dates, ["text", 1, 2.5])):
        table = pa.table(
            {
                "customer_id": [i],
                "joindate": pa.array([join_date], pa.date32()),
                "note": [note],
            }
        )
        pq.write_table(table, table_dir / f"{i}.parquet")
    assert_rows_equal(load_table(spark, either_path, "members"), enumerate(join_dates))


def test_partition_column_is_not_reported_missing(spark, tmp_path, mounted):
    table = pa.table(
        {"customer_id": [1, 2], "joindate": [make_date("01-10"), make_date("01-11")]}
    )
    pq.write_to_dataset(
        table, tmp_path / "members.parquet", partition_cols=["joindate"]
    )
    assert_rows_equal(
        load_table(spark, mounted, "members"),
        [(1, make_date("01-10")), (2, make_date("01-11"))],
    )


@pytest.mark.parametrize("name", ["scan_table", "load_tables"])
def test_loads_full_tables_from_spark_only_filesystem(spark, tmp_path, mounted, name):
    write_tables(tmp_path, WORKED_EXAMPLE, files=2)
    assert_matches_sql(QUERIES[name](spark, mounted), name, tmp_path)


def test_tables_version_depends_on_row_content_not_order(spark, tmp_path):
    def compute_version(*rows):
        data_dir = tmp_path / uuid.uuid4().hex
        append_table_file(data_dir, "purchases", list(rows))
        return compute_tables_version(spark, str(data_dir), "purchases")

    null_customer = (None, make_date("01-10"), 1)
    null_product = (1, make_date("01-10"), None)
    assert compute_version(null_customer, null_product) == compute_version(
        null_product, null_customer
    )
    distinct_datasets = [
        (),
        [(None, None, 1)],
        [(1, None, None)],
        [null_customer] * 2,
        [null_product] * 2,
    ]
    assert len({compute_version(*rows) for rows in distinct_datasets}) == len(
        distinct_datasets
    )


@pytest.mark.parametrize("name", ["part-0", "dt=1/part-0"])
def test_fingerprint_tracks_only_data_files(spark, tmp_path, name):
    file = tmp_path / name
    file.parent.mkdir(exist_ok=True)
    file.write_text("rows")
    initial_fingerprint = folders.fingerprint(spark, str(tmp_path))
    (tmp_path / "_SUCCESS").touch()
    assert folders.fingerprint(spark, str(tmp_path)) == initial_fingerprint
    os.utime(file, (1, 1))
    touched_fingerprint = folders.fingerprint(spark, str(tmp_path))
    file.rename(file.with_name("part-1"))
    assert (
        len(
            {
                initial_fingerprint,
                touched_fingerprint,
                folders.fingerprint(spark, str(tmp_path)),
            }
        )
        == 3
    )


def test_reload_includes_appended_files(spark, tmp_path):
    for customer_id in (1, 2):
        append_table_file(tmp_path, "members", [(customer_id, None)])
        assert load_table(spark, str(tmp_path), "members").count() == customer_id


def test_unknown_or_missing_table_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown table 'sales'"):
        load_table(spark, str(tmp_path), "sales")
    with pytest.raises(FileNotFoundError, match="menu.parquet"):
        load_table(spark, str(tmp_path), "menu")


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folders_are_unique_and_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (folders.new_work_folder(session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/tillroll/job-") and first != second


def test_checkpoint_dir_is_required_except_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(make_fake_session("yarn", {}))
    session = make_fake_session("local[2]", {})
    assert folders.get_shared_folder(session) == folders.get_shared_folder(session)


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    df = folders.materialize(spark.range(5))
    assert all(
        folders.get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )
    assert_rows_equal(df, zip(range(5)))


def get_table_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_checkpoint_chain_deletes_only_its_own_previous_checkpoints(spark):
    chain = folders.CheckpointChain()
    input_df = folders.materialize(spark.range(5))
    first_df = chain.advance(input_df)
    other_chain_df = folders.CheckpointChain().advance(first_df)
    second_df = chain.advance(first_df.where("id > 2"))
    assert [
        get_table_dir(df).exists()
        for df in (input_df, first_df, other_chain_df, second_df)
    ] == [True, False, True, True]
    assert_rows_equal(second_df, [(3,), (4,)])


def test_failed_step_keeps_previous_checkpoint_for_retry(spark):
    chain = folders.CheckpointChain()
    first_df = chain.advance(spark.range(5))
    with pytest.raises(Exception, match="made-up failure"):
        chain.advance(
            first_df.selectExpr("if(id = 3, raise_error('made-up failure'), id) AS id")
        )
    assert_rows_equal(chain.advance(first_df), zip(range(5)))
    assert not get_table_dir(first_df).exists()

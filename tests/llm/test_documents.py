from pyspark.sql import functions as F

from tests.llm.support import TEXT_SCHEMA, table, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, collect_rows
from tillroll.llm import documents
from tillroll.llm.documents import row_key, take_copies


def take_copies_by_id(df, copies_by_id):
    key = row_key("text")
    keys_df = df.select(key.alias("key"))
    copies_df = table(
        df.sparkSession, copies_by_id.items(), "wanted_id bigint, copies bigint"
    )
    copies_df = keys_df.distinct().join(
        copies_df, F.col("key.doc_id").eqNullSafe(F.col("wanted_id"))
    )
    return take_copies(df, key, keys_df, copies_df)


def test_copy_count_is_split_across_rows_with_same_key(spark, either_plans):
    rows = [
        (1, "kept", "x"),
        (2, "unwanted", "x"),
        (3, None, None),
        (4, "none", "x"),
        (None, "", "x"),
    ]
    rows += [(doc_id, "shared", tag) for doc_id in (5, 6, 7) for tag in "cab"]
    input_df = with_conflicting_columns(
        table(spark, rows, f"{TEXT_SCHEMA}, row string")
    )
    result_df = take_copies_by_id(
        input_df, {1: 1, 3: 2, 4: 0, None: 1, 5: 1, 6: 3, 7: 5}
    )

    expected = [rows[0], rows[2], rows[2], rows[4]]
    expected += [
        (doc_id, "shared", tag)
        for doc_id, tags in {5: "a", 6: "abc", 7: "aaabc"}.items()
        for tag in tags
    ]
    assert result_df.dtypes == input_df.dtypes
    assert_rows_equal(result_df.select("doc_id", "text", "row"), expected)


def test_small_change_set_avoids_shuffle_and_sort(spark):
    result_df = take_copies_by_id(
        table(spark, [(1, "a"), (2, "b"), (3, "c")]), {1: 1, 2: 2}
    )
    assert "Sort" not in get_physical_plan(
        result_df
    ) and "hashpartitioning" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, [(1, "a"), (2, "b"), (2, "b")])


def test_hot_key_copies_are_spread_across_partitions(spark, either_plans, monkeypatch):
    monkeypatch.setattr(documents, "COPIES_PER_LOT", 10)
    result_df = take_copies_by_id(table(spark, [(1, "hot")] * 1_000), {1: 995})
    partition_sizes = [
        count
        for _, count in collect_rows(result_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 995 and max(partition_sizes) < 300

import random
from collections import Counter

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillroll.llm import queries
from tillroll.llm.mixed_shards import read_shard, write_shards
from tillroll.llm.token_store import read_tokens
from tillroll.sources.folders import materialize


def test_written_shards_approximate_source_quotas_and_weights(spark, tmp_path):
    rng = random.Random(1)
    weights = {"a": 3, "b": 1, None: 2}
    output_dir = str(tmp_path)
    sources = ["a"] * 240 + ["b"] * 200 + [None] * 160
    rows = [
        (doc_id, random_text(rng, rng.randint(5, 30)), "aa", source)
        for doc_id, source in enumerate(sources)
    ]
    documents_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    mixed_df = materialize(queries.plan_weighted_mix(documents_df).apply(documents_df))
    queries.round_trip_token_files(mixed_df, output_dir)
    write_shards(mixed_df, output_dir, block_words=10, shard_blocks=300)

    assignments = collect_rows(spark.read.parquet(f"{output_dir}/shards"))
    assert_rows_equal(
        [row[1:3] for row in assignments],
        collect_rows(mixed_df.select("doc_id", "source")),
    )
    assert len(assignments) > 800 and len({row[:2] for row in assignments}) == len(
        assignments
    )
    quotas = collect_rows(spark.read.parquet(f"{output_dir}/quotas"))
    for shard, source, word_quota in quotas:
        assert (
            abs(
                sum(
                    row[3] for row in assignments if (row[0], row[2]) == (shard, source)
                )
                - word_quota
            )
            < 30
        )

    tokens_by_doc = dict(
        collect_rows(read_tokens(spark, output_dir).select("doc_id", "ids"))
    )
    words_by_source = Counter()
    for doc_id, source, num_words, _, token_ids in collect_rows(
        read_shard(spark, output_dir, 3)
    ):
        assert token_ids == tokens_by_doc[doc_id] and num_words == len(
            rows[doc_id][1].split()
        )
        words_by_source[source] += num_words
    assert all(
        abs(words_by_source[source] - 500 * weight) < 45
        for source, weight in weights.items()
    )


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(1, None, None, "a"), (2, "", None, "b"), (3, "long " * 50_000, None, "b")]
    rows += [(None, "one", None, None)] * 3
    write_shards(table(spark, rows, DOCUMENT_SCHEMA), str(tmp_path), shard_blocks=100)
    assignments_df = (
        spark.read.parquet(str(tmp_path / "shards"))
        .where("shard BETWEEN 0 AND 31")
        .drop("shard")
    )
    assert_rows_equal(
        assignments_df,
        [(None, None, 1)] * 3 + [(1, "a", 0), (2, "b", 0), (3, "b", 50_000)],
    )

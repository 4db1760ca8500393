import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows
from tillroll.llm.token_counts import count_tokens, list_token_files

FILE_LISTING_SCHEMA = "path string, length bigint"
# The same bytes occur at an unaligned offset when 256 is followed by 0, which must not count as a match.
END_ID = 1


def reference_counts(path, tokens):
    expected, start = [], 0
    for position, token in enumerate(tokens, 1):
        if token == END_ID or position == len(tokens):
            expected.append(
                (
                    f"file:{path}",
                    len(expected),
                    start,
                    position - start,
                    token == END_ID,
                )
            )
            start = position
    return expected


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 7), ("<u4", 64), ("<u2", 2**20)]
)
def test_counts_documents_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    files = {
        "mixed.bin": np.random.default_rng(1)
        .choice([0, END_ID, 256, 9], 600, p=[0.3, 0.1, 0.3, 0.3])
        .tolist()
        + [END_ID],
        "one long.bin": [5] * 3_000 + [END_ID, END_ID] + [5] * 70,
        "no end.bin": [5] * 14,
        "only ends.bin": [END_ID] * 15,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        np.array(tokens, id_type).tofile(tmp_path / name)
    (tmp_path / "notes.txt").write_text("not tokens")
    files_df = list_token_files(spark, str(tmp_path))
    files_df = with_conflicting_columns(
        files_df.union(files_df).union(
            table(spark, [(None, 4), ("file:/unknown", None)], FILE_LISTING_SCHEMA)
        )
    )
    expected = [
        row
        for name, tokens in files.items()
        for row in reference_counts(tmp_path / name, tokens)
    ]
    assert_rows_equal(count_tokens(files_df, END_ID, id_type, block_tokens), expected)


def test_empty_file_listing_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(count_tokens(list_token_files(spark, str(tmp_path)), END_ID)) == []
    )


def test_truncated_file_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(5))
    with pytest.raises(PythonException, match="cut.bin is cut short"):
        count_tokens(list_token_files(spark, str(tmp_path)), END_ID)


def test_rejects_end_id_outside_dtype_range(spark):
    with pytest.raises(ValueError, match="must fit"):
        count_tokens(table(spark, [], FILE_LISTING_SCHEMA), end_id=70_000)

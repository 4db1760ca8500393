import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import (
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, sort_nulls_first, collect_rows
from tillroll.llm import queries
from tillroll.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tillroll.llm.token_store import read_tokens, write_tokens
from tillroll.llm.tokenizing import TextEncoder, default_tokenizer_file
from tillroll.session import overridden

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\0",
    "a",
    "The",
    "é",
    "1",
    "'s",
    "'",
    ".",
    ",",
    "!?",
]
TEXT_FRAGMENTS += [
    "-",
    "<|endoftext|>",
    "<|",
    "山",
    "😀",
    "Ñ",
    "ß",
    "×",
    "÷",
    "%",
    "(",
    "\r",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.load(default_tokenizer_file(), end_id=2)


def reference_token_store(tokenizer, rows):
    rows = sort_nulls_first((doc_id, text or "") for doc_id, text in rows)
    ids_per_doc = [
        encoding.ids + [2]
        for encoding in tokenizer.encode_batch(
            [text for _, text in rows], add_special_tokens=False
        )
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=6,
    )
)
@example(texts=["a\n\n", "b\n\nÑé, é×"])
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.by_pieces
    actual = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in encoder.encode(pa.array(["cut off", *texts])[1:])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]


def test_encoder_falls_back_to_full_text_and_uses_uint32_for_large_ids():
    tokenizer_file = str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json"))
    encoder = TextEncoder.load(tokenizer_file, end_id=70_000)
    texts = ["Hello,  World. It's 9", ""]
    assert not encoder.by_pieces
    expected = [
        Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids
        + [70_000]
        for text in texts
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))
    ] == expected


def test_seekable_file_is_valid_zstd_and_never_returns_corrupt_data():
    payloads = [b"first" * 9, b"", b"third"]
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, level=3)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"label")
    data = sink.getvalue().to_pybytes()
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(payloads)

    detected_count = 0
    for offset in range(len(data)):
        # Deliberately corrupt the file by flipping one bit.
        corrupted = data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]
        try:
            reader = FrameReader(pa.BufferReader(corrupted), "file")
            assert (list(reader.frames(range(3))), reader.label()) == (
                payloads,
                b"label",
            )
        except CorruptFileError:
            detected_count += 1
    assert detected_count > len(data) / 2


def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, tokenizer, encoder, tmp_path
):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, 30))
        for doc_id in rng.sample(range(-50, 2**40, 2**33), 100)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "b"),
        (3, "a"),
        (3, "a"),
        (None, "<|endoftext|>#"),
        (4, random_text(rng, 100_000)),
    ]
    store_dir = str(tmp_path / "a store")
    write_tokens(
        with_conflicting_columns(table(spark, rows)),
        store_dir,
        encoder,
        file_tokens=2_000,
    )
    assert len(list(Path(store_dir).glob("*.zst"))) > 3
    assert_rows_equal(
        read_tokens(spark, store_dir), reference_token_store(tokenizer, rows)
    )
    with pytest.raises(FileExistsError):
        write_tokens(table(spark, rows), store_dir, encoder)


def test_null_id_rows_are_written_by_multiple_tasks_and_stay_in_order(
    spark, tokenizer, encoder, tmp_path
):
    rng = random.Random(2)
    prefixes = [random_text(rng, 30, "abé山😀") for _ in range(40)]
    rows = [(None, f"{prefix} {random_text(rng, 5)}") for prefix in prefixes * 3]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(table(spark, rows), str(tmp_path), encoder)
    assert len(list(tmp_path.glob("*.zst"))) > 4
    assert_rows_equal(
        read_tokens(spark, str(tmp_path)), reference_token_store(tokenizer, rows)
    )


def test_only_requested_documents_are_read(spark, tokenizer, encoder, tmp_path):
    rows = [(doc_id, random_text(random.Random(doc_id), 40)) for doc_id in range(20)]
    write_tokens(table(spark, rows), str(tmp_path), encoder)
    first_file = min(tmp_path.glob("*.zst"))
    # Deliberately corrupt the first document's frame, and simulate a partial file left by a failed task.
    first_file.write_bytes(bytes(20) + first_file.read_bytes()[20:])
    (tmp_path / "tokens-00000000-000000-unfinished.zst").write_bytes(b"partial")

    requested_ids_df = table(
        spark, [(5,), (6,), (6,), (17,), (99,), (None,)], "doc_id bigint"
    )
    expected = [
        row for row in reference_token_store(tokenizer, rows) if row[0] in (5, 6, 17)
    ]
    assert_rows_equal(read_tokens(spark, str(tmp_path), requested_ids_df), expected)
    with pytest.raises(PythonException, match=f"{first_file.name} is damaged: frame 0"):
        read_tokens(spark, str(tmp_path)).collect()


def test_missing_store_raises_and_empty_store_returns_no_rows(spark, encoder, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    write_tokens(table(spark, []), str(tmp_path), encoder)
    assert collect_rows(read_tokens(spark, str(tmp_path))) == []


def test_token_files_query_matches_reference_encoding(spark, tokenizer, sample_dir):
    expected = reference_token_store(
        tokenizer, read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        queries.token_files(spark, sample_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )

import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillroll.llm import pieces, queries
from tillroll.llm.merge_agenda import NO_SYMBOL, Merges
from tillroll.llm.pieces import (
    SENTENCEPIECE_MODEL_FILE,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tillroll.llm.tokenizing import default_tokenizer_file

TEXT_FRAGMENTS = [
    " ",
    "   ",
    " " * 19,
    "▁",
    "\n",
    "\r",
    ");",
    "\t",
    "\0",
    "the",
    "ing",
    "a",
    "=",
    "-",
    "7",
    "é",
    "ß",
]
TEXT_FRAGMENTS += [
    "梦",
    "😀",
    "�",
    "\U0010ffff",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "é",
    "привет",
]
NORMAL, UNKNOWN, CONTROL = 1, 2, 3
UNIGRAM, MERGE_TYPE = 1, 2


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(default_tokenizer_file(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=default_tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )


def write_model_file(path, scores, model_type=MERGE_TYPE):
    """Write a SentencePiece protobuf model with the given pieces and no byte fallback, and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    entries += [(piece, score, NORMAL) for piece, score in scores.items()]
    serialized = [
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in entries
    ]
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in serialized)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, b" \0")
    )
    return str(path)


def reference_bpe_merge(text, scores):
    symbols = list(text)
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_reference_bpe_across_text_lengths(seed):
    rng = random.Random(seed)
    scores = {
        "".join(rng.choices("ab", k=rng.randint(2, 6))): rng.randint(0, 3)
        for _ in range(40)
    }
    symbol_ids = {piece: i for i, piece in enumerate([*"ab", *scores])}
    texts = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(1, 40), 127, 128, 129, 130, 500]
    ]
    symbol_buffer = np.array(
        [symbol_ids.get(character, NO_SYMBOL) for character in f" {' '.join(texts)} "],
        np.int32,
    )
    lengths = np.array(list(map(len, texts)))
    Merges.of(symbol_ids, scores).apply(
        symbol_buffer, np.cumsum(lengths + 1) - lengths, lengths
    )
    expected = [
        symbol_ids[piece]
        for text in texts
        for piece in reference_bpe_merge(text, scores)
    ]
    assert symbol_buffer[symbol_buffer != NO_SYMBOL].tolist() == expected


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts), add_end=True)
    assert ids.to_pylist() == library.encode(texts, add_eos=True)
    assert model.decode(ids).to_pylist() == library.decode(ids.to_pylist())


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.data())
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, data):
    edge_case_pieces = ["<unk>", "<s>", "</s>", "▁", "▁▁", "▁a", "in"]
    edge_case_pieces += [
        f"<0x{byte:02X}>" for byte in b" A\xc3\xa9\xe2\x96\x81\xed\xa0\xf0\x9f\xff"
    ]
    ids_strategy = st.lists(
        st.sampled_from(library.piece_to_id(edge_case_pieces)), max_size=8
    )
    id_lists = data.draw(st.lists(ids_strategy, min_size=1, max_size=4))
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode([1, *ids]) for ids in id_lists
    ]


def test_encodes_long_unsplittable_runs_with_full_cache(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "_MAX_REMEMBERED_BYTES", 0)
    rng = random.Random(1)
    texts = [
        " " * 5_001,
        "a" * 20_000,
        "".join(rng.choices("einrst", k=20_000)),
        random_text(rng, 3_000),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("window", [1, 7, 100])
def test_windowed_encode_and_decode_match_whole_text(
    model, library, monkeypatch, window
):
    monkeypatch.setattr(pieces, "_ENCODED_AT_ONCE", window)
    monkeypatch.setattr(pieces, "_DECODED_AT_ONCE", window)
    text = "".join(
        random.Random(1).choices([*TEXT_FRAGMENTS, *[" the", " other"] * 5], k=600)
    )
    ids = model.encode(pa.array([text]), add_end=True)
    assert len(list(model._windows(text))) > 10 and ids.to_pylist() == [
        library.encode(text, add_eos=True)
    ]
    assert model.decode(ids).to_pylist() == library.decode(ids.to_pylist())


def test_handles_model_with_tied_scores_and_no_byte_fallback(tmp_path):
    # "c" is not in the vocabulary as a standalone piece.
    path = write_model_file(
        tmp_path / "small.model",
        dict.fromkeys(["aa", "ab", "bc", "▁a", "aab", *"▁ab0"], -1),
    )
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab c0?", k=rng.randint(0, 12))) for _ in range(500)]
    small_model = PieceModel.load(path)
    reference_model = SentencePieceProcessor(model_file=path)
    ids = small_model.encode(pa.array(texts), add_end=True)
    assert ids.to_pylist() == reference_model.encode(texts, add_eos=True)
    assert small_model.decode(ids).to_pylist() == reference_model.decode(
        ids.to_pylist()
    )


def test_rejects_unigram_model(tmp_path):
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.load(
            write_model_file(
                tmp_path / "other.model", dict.fromkeys(["abc", *"▁abc0"], -1), UNIGRAM
            )
        )


def test_corrupted_merge_ranks_fail_validation():
    corrupted_model = PieceModel.load(default_tokenizer_file(SENTENCEPIECE_MODEL_FILE))
    corrupted_model.merges.ranks[:-1] = corrupted_model.merges.ranks[-2::-1].copy()
    with pytest.raises(ValueError, match="encodes otherwise"):
        corrupted_model.encode(pa.array([random_text(random.Random(1), 200)]))


def test_handles_edge_case_rows(spark, model, library):
    long_text = random_text(random.Random(1), 1_000) * 800
    rows = [
        (1, None),
        (2, ""),
        (None, " two  words "),
        (None, " two  words "),
        (3, long_text),
        (3, "😀"),
    ]
    decoded_df = decode_pieces(
        with_conflicting_columns(
            encode_pieces(with_conflicting_columns(table(spark, rows)), model)
        ),
        model,
    )
    expected = [
        (doc_id, library.encode(text or "", add_eos=True), text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(decoded_df.select("doc_id", "ids", "text"), expected)
    assert (
        collect_rows(decode_pieces(encode_pieces(table(spark, []), model), model)) == []
    )
    assert_rows_equal(
        encode_pieces(table(spark, rows[:2]), model, add_end=False), [(1, []), (2, [])]
    )
    assert_rows_equal(
        decode_pieces(
            table(spark, [(None, "old")], "ids array<int>, text string"), model
        ),
        [(None, "")],
    )


@pytest.mark.parametrize("number", [-1, 32_000, None])
def test_rejects_out_of_vocabulary_ids(model, number):
    with pytest.raises(ValueError, match="ids must be"):
        model.decode(pa.array([[5, number]], pa.list_(pa.int32())))


def test_query_matches_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_eos=True)
        digests = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), library.decode(ids))
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.piece_round_trip(spark, sample_dir), expected)

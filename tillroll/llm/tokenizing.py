"""Encode texts as token ids with a `tokenizers` vocabulary, caching the ids of repeated words."""

import codecs
import json
import os
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.arrays import slice_by_text_bytes

_CHUNK_BYTES = 2**22
_MAX_REMEMBERED_BYTES = 2**26
# Memory overhead per cache entry, excluding its text and token ids.
_ENTRY_BYTES = 128
# None of these characters can appear in a special token such as <|endoftext|>.
_PUNCTUATION = '.,;:!?"()#$%&*+-=@'
# Latin and Cyrillic letters, which are letters in every Unicode version. A matching pre-token is never split further.
_SINGLE_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ſА-я]+$"


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in TOKENIZER_DIR, defaulting to the byte-level BPE vocabulary."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass
class TextEncoder:
    """Encoder that exactly matches the tokenizer's output on full texts, adding no special tokens except `end_id`.

    The vocabulary is serialized with the encoder, so executors don't need the file. Create it with `TextEncoder.load`.
    """

    definition: str
    end_id: int
    id_type: np.dtype
    by_pieces: bool
    specials_as_text: bool
    _known: dict[str, bytes] = field(default_factory=dict)
    _known_bytes: int = 0

    @classmethod
    def load(
        cls, tokenizer_file: str, end_id: int, specials_as_text: bool = False
    ) -> "TextEncoder":
        """Load a tokenizer file. With `specials_as_text`, special tokens in the input are encoded as plain text."""
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        return cls(
            definition,
            end_id,
            id_type,
            _splits_at_word_boundaries(json.loads(definition)),
            specials_as_text,
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each non-null text followed by `end_id`, packed as `id_type`."""
        end_bytes = np.array([self.end_id], self.id_type).tobytes()
        for chunk in slice_by_text_bytes(texts, _CHUNK_BYTES):
            encoded = (
                self._encode_by_pieces(texts[chunk])
                if self.by_pieces
                else self._encode_each(texts[chunk])
            )
            yield from (ids + end_bytes for ids in encoded)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        return tokenizer

    def _encode_each(self, texts: pa.Array) -> Iterator[bytes]:
        for chunk in slice_by_text_bytes(texts):
            # Elements of pre-tokenized input are encoded independently, which is cheaper than batch encoding.
            encoding = self._tokenizer.encode(
                texts[chunk].to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                encoding.word_ids, np.arange(chunk.stop - chunk.start + 1)
            )
            yield from self._packed(encoding.ids, offsets)

    def _encode_by_pieces(self, texts: pa.Array) -> list[bytes]:
        if self._known_bytes > _MAX_REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        pretokens = _pretokenize(texts)
        dict_encoded = pretokens.values.dictionary_encode()
        unique_pretokens = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self._learn(
            dict_encoded.dictionary.filter(
                ~np.fromiter(map(self._known.__contains__, unique_pretokens), bool)
            )
        )
        ids = pa.array(map(self._known.get, unique_pretokens), pa.large_binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(pretokens.offsets, ids),
            pa.scalar(b"", ids.type),
        ).to_pylist()

    def _learn(self, pretokens: pa.Array) -> None:
        """Cache the ids of new pre-tokens. Single words go straight to the tokenizer's model, at a third of the cost."""
        is_word = pc.match_substring_regex(pretokens, _SINGLE_WORD_PATTERN)
        words = pretokens.filter(is_word).to_numpy(zero_copy_only=False)
        non_words = pretokens.filter(pc.invert(is_word))
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for word in _to_byte_alphabet(words):
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        self._known.update(zip(words, self._packed(ids, offsets)))
        self._known.update(zip(non_words.to_pylist(), self._encode_each(non_words)))
        self._known_bytes += len(pretokens) * _ENTRY_BYTES + 2 * pretokens.nbytes

    def _packed(self, ids: Sequence[int], offsets: Sequence[int]) -> list[bytes]:
        packed = np.array(ids, self.id_type).tobytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                np.multiply(offsets, self.id_type.itemsize).tolist()
            )
        ]


def byte_alphabet() -> str:
    """Return the byte-level BPE alphabet: visible Latin-1 bytes map to themselves, and the rest to U+0100 onwards."""
    substitutes = map(chr, count(256))
    return "".join(
        chr(byte) if byte > 32 and chr(byte).isprintable() else next(substitutes)
        for byte in range(256)
    )


def _to_byte_alphabet(lines: Sequence[str]) -> list[str]:
    alphabet = byte_alphabet()
    mapped, _ = codecs.charmap_decode(
        "\n".join([*lines, ""]).encode(), "strict", alphabet
    )
    return mapped.split(alphabet[ord("\n")])[:-1]


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether this tokenizer's tokens are guaranteed not to span the split points of `_pretokenize`."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    has_simple_specials = all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not any(map(token.get, ["lstrip", "rstrip", "single_word"]))
        for token in definition["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and has_simple_specials
    )


def _pretokenize(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into pre-tokens at positions where byte-level tokenizers always split.

    With word characters defined as Latin-1 letters and digits, splits occur between a word character and a following
    space, newline or punctuation mark, before a space that precedes a word character, and on both sides of a newline
    that precedes a word character.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    text_offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
    in_word = _match_bytes(data, string.ascii_letters + string.digits)
    is_delimiter = _match_bytes(data, " \n" + _PUNCTUATION)
    # 0xC3 is the UTF-8 lead byte of the characters À to ÿ, which are all letters except × and ÷.
    accented = np.flatnonzero(data == 0xC3)
    accented = accented[~np.isin(data[accented + 1], list("×÷".encode()))]
    in_word[accented] = in_word[accented + 1] = True
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = in_word[:-1] & is_delimiter[1:]
    # Don't treat a text's first word as following the previous text's trailing whitespace.
    in_word[text_offsets[text_offsets < len(data)]] = False
    is_split[:-2] |= (data[:-1] == ord(" ")) & in_word[1:]
    newlines = np.flatnonzero((data[:-1] == ord("\n")) & in_word[1:])
    is_split[newlines] = is_split[newlines + 1] = is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    pretokens = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), texts.buffers()[2]
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(split_offsets, text_offsets), pretokens
    )


def _match_bytes(data: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        bytearray(data).translate(
            bytes(chr(byte) in characters for byte in range(256))
        ),
        bool,
    )

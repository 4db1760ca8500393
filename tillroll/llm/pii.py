"""PII detection with a skip-chain conditional random field (CRF).

Validated regex patterns match email addresses, IP addresses, card numbers and international phone numbers. The CRF
(see `skip_chain`) then labels each word as part of a name, part of a phone number, or neither. Its skip edges connect
mentions of the same word across a document, regardless of case or suffix. As a result, a name that is introduced once
or appears in an email address is also detected without context, as is a phone number without its country code.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import Batches, find_runs, slice_by_text_bytes
from tillroll.llm.documents import bounded_sample, doc_id, sanitized_text
from tillroll.llm.lexicon import Lexicon
from tillroll.llm.message_passing import softmax
from tillroll.llm.patterns import Rule
from tillroll.llm.skip_chain import UNLABELED, Graph, RandomField
from tillroll.llm.word_features import CHAIN_TYPES, PARTED, Span, Words


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


BASE_RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        skip=r"[A-Za-z0-9._%+-]{16,}",
    ),
    Rule(
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        check=_is_ip_address,
        skip=r"[0-9]+",
    ),
    Rule("card", r"[0-9]([\x20-]?[0-9])+", min_length=13, check=_is_card_number),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", check=_is_phone_number),
)
PII_KINDS = (*(rule.kind for rule in BASE_RULES), "name")
_EMAIL, _PHONE, _NAME = map(PII_KINDS.index, ("email", "phone", "name"))
# CRF labels are indices into this tuple, followed by one extra label for non-PII words.
_LEARNED_KINDS = (_NAME, _PHONE)
_NON_PII_LABEL = len(_LEARNED_KINDS)

# Longer texts are labeled in chunks of this many characters, each with a margin of context on both sides.
PIECE_CHARS, _MARGIN_CHARS = 2**18, 2**10
_TRAINING_BATCH_BYTES = 2**16

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class PiiModel:
    """A fitted CRF and the lexicon used to compute its features. Create it with `fit_pii_model`."""

    field: RandomField
    lexicon: Lexicon


def fit_pii_model(
    examples_df: DataFrame,
    max_examples: int = 1_000,
    max_chars: int = 4_000,
    lexicon: Lexicon | None = None,
) -> PiiModel:
    """Fit a PII model on rows of `text` and `spans` (`kind`, `start`, `end`). Pattern matches need no annotation.

    Training uses a seeded sample of up to `max_examples` rows of at most `max_chars` characters. Null texts are
    treated as empty, and spans that are null or neither names nor phone numbers are ignored. A model fitted on no
    examples predicts no spans.
    """
    eligible_df = examples_df.select(sanitized_text(), "spans").where(
        F.length("text") <= max_chars
    )
    return _fit_on_sample(
        bounded_sample(eligible_df, max_examples).toArrow(), lexicon or Lexicon.load()
    )


def find_pii(
    documents_df: DataFrame,
    model: PiiModel,
    confidence: float = 0.85,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` (`kind`, `start`, `end`, `by_pattern`) in its full text.

    Offsets are in code points. Spans are sorted in `PII_KINDS` order, then by start. Pattern matches are always kept,
    even where kinds overlap. The model adds runs of other words whose label has a mean probability of at least
    `confidence`. Null and empty texts have no spans. Each input row produces exactly one output row regardless of its
    id, so empty input gives empty output. No shuffle is required.

    Texts longer than `piece_chars` are processed in two passes over overlapping chunks to bound working memory. The
    first pass finds each entity's strongest mention, and the second attaches that mention to the entity's hub node in
    every other chunk.
    """
    detect_pii = partial(
        _find_pii_in_batches,
        model=model,
        confidence=confidence,
        piece_chars=piece_chars,
    )
    return documents_df.select(doc_id(), sanitized_text()).mapInArrow(
        detect_pii, from_arrow_schema(_RESULT_SCHEMA)
    )


def _fit_on_sample(sample: pa.Table, lexicon: Lexicon) -> PiiModel:
    texts = sample["text"].combine_chunks()
    batches = []
    for row_slice in slice_by_text_bytes(texts, _TRAINING_BATCH_BYTES):
        annotated_spans = [
            (
                row,
                _LEARNED_KINDS.index(PII_KINDS.index(span["kind"])),
                span["start"],
                span["end"],
            )
            for row, spans in enumerate(sample["spans"][row_slice].to_pylist())
            for span in spans or []
            if span
            and span["kind"] in ("name", "phone")
            and None not in (span["start"], span["end"])
        ]
        parsed = _Reading.of(
            texts[row_slice].to_pylist(), _find_pattern_spans(texts[row_slice]), lexicon
        )
        batches.append((parsed.graph, parsed.true_labels(annotated_spans)))
    return PiiModel(
        RandomField.fit(batches, len(_LEARNED_KINDS) + 1, len(CHAIN_TYPES)), lexicon
    )


def _find_pattern_spans(texts: pa.Array) -> list[Span]:
    return [
        (row, kind, *span)
        for kind, rule in enumerate(BASE_RULES)
        for row, *span in rule.find(texts)
    ]


def _find_pii_in_batches(
    batches: Batches, model: PiiModel, confidence: float, piece_chars: int
) -> Batches:
    for batch in batches:
        spans_by_row: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
        for row_slice in slice_by_text_bytes(batch["text"], piece_chars):
            pattern_spans, texts = (
                _find_pattern_spans(batch["text"][row_slice]),
                batch["text"][row_slice].to_pylist(),
            )
            if len(texts[0]) > piece_chars:
                model_spans = _predict_spans_in_chunks(
                    texts[0], pattern_spans, model, confidence, piece_chars
                )
            else:
                parsed = _Reading.of(texts, pattern_spans, model.lexicon)
                model_spans = parsed.spans(
                    model.field.beliefs(parsed.graph), confidence
                )
            all_spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in model_spans
            ]
            for row, kind, *rest in sorted(all_spans):
                spans_by_row[row_slice.start + row].append((PII_KINDS[kind], *rest))
        yield pa.record_batch([batch["doc_id"], spans_by_row], schema=_RESULT_SCHEMA)


def _predict_spans_in_chunks(
    text: str,
    pattern_spans: Sequence[Span],
    model: PiiModel,
    confidence: float,
    piece_chars: int,
) -> Iterator[Span]:
    """Yield the model's spans for one long text. Each chunk emits only spans that start in it, excluding margins."""
    span_array = np.array(pattern_spans, np.int64).reshape(-1, 4)

    def iter_chunks() -> Iterator[tuple[range, int, _Reading]]:
        for start in range(0, len(text), piece_chars):
            window_start = max(start - _MARGIN_CHARS, 0)
            window_end = start + piece_chars + _MARGIN_CHARS
            window_spans = span_array[
                (span_array[:, 3] > window_start) & (span_array[:, 2] < window_end)
            ]
            window_spans[:, 2:] = (
                window_spans[:, 2:].clip(window_start, window_end) - window_start
            )
            parsed = _Reading.of(
                [text[window_start:window_end]], window_spans.tolist(), model.lexicon
            )
            yield range(start, start + piece_chars), window_start, parsed

    best_mentions = None
    best_offsets = np.zeros(0, np.int64)
    for chunk, window_start, parsed in iter_chunks():
        beliefs = model.field.beliefs(parsed.graph)
        offsets = window_start + parsed.words.starts - parsed.words.text_starts[0]
        is_pii = (
            (beliefs.argmax(axis=0) != _NON_PII_LABEL)
            & (chunk.start <= offsets)
            & (offsets < chunk.stop)
        )
        mentions = parsed.graph.mentions(beliefs)[is_pii]
        best_mentions = best_mentions + mentions if best_mentions else mentions
        best_offsets = np.append(best_offsets, offsets[is_pii])
        _, _, best_indices = best_mentions.grouped()
        best_mentions = best_mentions[best_indices]
        best_offsets = best_offsets[best_indices]
    for chunk, window_start, parsed in iter_chunks():
        outside_window = (best_offsets < window_start) | (
            best_offsets >= chunk.stop + _MARGIN_CHARS
        )
        external_mentions = best_mentions[
            outside_window & np.isin(best_mentions.families, parsed.graph.families)
        ]
        for row, kind, start, end in parsed.spans(
            model.field.beliefs(parsed.graph, external_mentions), confidence
        ):
            if window_start + start in chunk:
                yield row, kind, window_start + start, window_start + end


@dataclass(frozen=True)
class _Reading:
    """A parsed batch of texts: its words, the pattern kind covering each word (or `UNLABELED`), and the CRF graph."""

    words: Words
    covered: np.ndarray
    graph: Graph

    @classmethod
    def of(
        cls, texts: Sequence[str], pattern_spans: Sequence[Span], lexicon: Lexicon
    ) -> "_Reading":
        """Parse the texts, fixing the labels of words in pattern matches, except for the local part of an email."""
        words = Words.of(texts)
        pattern_kinds = words.labels(pattern_spans)
        email_spans = [span for span in pattern_spans if span[1] == _EMAIL]
        local_parts = [
            (row, kind, start, texts[row].find("@", start, end))
            for row, kind, start, end in email_spans
        ]
        in_local_part = words.labels(local_parts) != UNLABELED
        is_unlabeled = (pattern_kinds == UNLABELED) | in_local_part
        is_phone = pattern_kinds == _PHONE
        known_labels = np.select(
            [is_unlabeled, is_phone],
            [UNLABELED, _LEARNED_KINDS.index(_PHONE)],
            _NON_PII_LABEL,
        )
        return cls(
            words, pattern_kinds, words.graph(lexicon, known_labels, in_local_part)
        )

    def true_labels(self, annotated_spans: Sequence[Span]) -> np.ndarray:
        """Return each word's ground-truth label. A word in an email is a name if it is annotated as one elsewhere."""
        labels = self.words.labels(annotated_spans)
        name_label = _LEARNED_KINDS.index(_NAME)
        labels[
            (self.covered == _EMAIL)
            & np.isin(self.graph.families, self.graph.families[labels == name_label])
        ] = name_label
        return np.select(
            [self.graph.known != UNLABELED, labels != UNLABELED],
            [self.graph.known, labels],
            _NON_PII_LABEL,
        )

    def spans(self, beliefs: np.ndarray, confidence: float) -> list[Span]:
        """Decode beliefs into spans whose mean label probability is at least `confidence`.

        A span is a run of words outside pattern matches that share a label and are not split by punctuation.
        """
        words = self.words
        linked_to_prev = np.zeros(len(self.covered), bool)
        linked_to_prev[self.graph.chain[1]] = self.graph.chain_types != PARTED
        pii_indices = np.flatnonzero(
            (beliefs[:-1].max(axis=0) > beliefs[-1]) & (self.covered == UNLABELED)
        )
        marginals = softmax(beliefs[:, pii_indices])
        labels = marginals.argmax(axis=0)
        continues_run = (
            linked_to_prev[pii_indices]
            & (pii_indices == np.roll(pii_indices, 1) + 1)
            & (labels == np.roll(labels, 1))
        )
        run_starts, run_lengths = find_runs(np.cumsum(~continues_run))
        is_confident = (
            np.add.reduceat(marginals.max(axis=0), run_starts)
            >= confidence * run_lengths
        )
        first = pii_indices[run_starts[is_confident]]
        last = pii_indices[(run_starts + run_lengths - 1)[is_confident]]
        # Include the opening parenthesis of a parenthesized area code in the span.
        in_parens = (words.points[words.starts[first] - 1] == ord("(")) & (
            words.points[words.ends[first]] == ord(")")
        )
        rows = words.owners[first]
        starts = words.starts[first] - (in_parens & (last > first))
        bounds = np.stack([starts, words.ends[last]]) - words.text_starts[rows]
        return list(
            zip(
                rows.tolist(),
                np.take(_LEARNED_KINDS, labels[run_starts[is_confident]]).tolist(),
                *bounds.tolist(),
            )
        )

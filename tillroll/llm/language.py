"""Language identification by rank-order profiles (Cavnar and Trenkle, 'N-Gram-Based Text Categorization', 1994).

A profile lists the most frequent character 1-, 2- and 3-grams of lowercased words, each padded with a space on both
sides. Ties are broken by code point order. The distance from a text to a language is the out-of-place measure: the sum
of each n-gram's rank difference between the two profiles, with the full profile size as the penalty for a missing one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    Batches,
    matches,
    positions_in_runs,
    sum_by_key,
    slice_by_text_bytes,
)
from tillroll.llm.characters import build_character_table, to_code_points
from tillroll.llm.documents import doc_id, row_key, unique_column_name, sanitized_text
from tillroll.operators.ranking import top_per_group
from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import materialize

UNDETERMINED = "und"
# Together with the profile size, this bounds the size of the model sent to the executors.
MAX_LANGUAGES = 2_000

# An n-gram is packed into one integer: three 21-bit code points, zero-padded for shorter n-grams.
_CODE_POINT_BITS = 21
# In a chunk's local alphabet, symbol 0 is padding, this symbol is any non-letter, and higher symbols are letters.
_BLANK = 1
_CHARACTERS_PER_CHUNK = 2**18
_TRAINING_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class LanguageProfiles:
    """The entries of all language profiles, sorted by n-gram, each with its language index and zero-based rank."""

    size: int
    languages: Sequence[str]
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: Column) -> Column:
        """Predict the language of a non-null text column, as a struct of `lang_pred` and `score`."""

        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._nearest(texts[rows].to_pylist())
                    for rows in slice_by_text_bytes(texts)
                ]
            )

        # Mark as nondeterministic so that a filter on the result doesn't evaluate the UDF a second time.
        return F.arrow_udf(
            predict, "lang_pred string, score double"
        ).asNondeterministic()(text)

    def _nearest(self, texts: Sequence[str]) -> pa.StructArray:
        text_ids, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort((text_ids << 40) - counts, kind="stable")
        ranks = positions_in_runs(text_ids)
        in_profile = ranks < self.size
        text_ids = text_ids[in_profile]
        grams = grams[order[in_profile]]
        ranks = ranks[in_profile]

        # Similarity is the maximum possible distance minus the actual one. The last column is for `UNDETERMINED`.
        matched, entries = matches(self.grams, grams)
        n_cols = len(self.languages) + 1
        flat_indices = text_ids[matched] * n_cols + self.language_numbers[entries]
        weights = self.size - np.abs(ranks[matched] - self.ranks[entries])
        similarity = np.bincount(flat_indices, weights, len(texts) * n_cols).reshape(
            -1, n_cols
        )
        max_dist = self.size * np.bincount(text_ids, minlength=len(texts))
        preds = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(max_dist > 0, similarity.argmax(axis=1), n_cols - 1)
        )
        return pa.StructArray.from_arrays(
            [preds, similarity.max(axis=1) / np.maximum(max_dist, 1)],
            ["lang_pred", "score"],
        )


def fit_language_profiles(labelled_df: DataFrame, size: int = 400) -> LanguageProfiles:
    """Fit one profile per `lang` on the full `text` of all its rows, including duplicates.

    Rows with a null `lang` or no letters are ignored. Raises `ValueError` for more than `MAX_LANGUAGES` languages.
    """
    texts = labelled_df.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_grams = top_per_group(
        totals, ["lang"], [F.desc("count"), "gram"], size, place="place"
    )
    entries = top_grams.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("gram")
    languages, lang_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(
        size,
        list(languages),
        entries["gram"].to_numpy(),
        lang_ids,
        entries["place"].to_numpy() - 1,
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's `doc_id`, its predicted language `lang_pred`, and a `score` from 0 (no shared n-grams) to 1.

    Predictions use the full text and no other column. Ties go to the first language in code point order. Null texts
    and texts without letters get `und` with score 0, as do all texts if `profiles` is empty. Each input row produces
    exactly one output row regardless of its id, so empty input gives empty output.
    """
    return documents.select(
        doc_id(), profiles.nearest(sanitized_text()).alias("nearest")
    ).select("doc_id", "nearest.*")


def filter_by_min_score(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.1
) -> DataFrame:
    """Keep rows whose text matches a known language with at least `min_score`, preserving all columns.

    The default threshold rejects little besides unknown scripts; `filter_by_relative_score` also rejects unknown
    languages. If `profiles` is empty there is nothing to score against, so only texts without letters are dropped.
    """
    if not profiles.languages:
        return documents.where(sanitized_text().rlike(r"\p{L}"))
    pred_col = unique_column_name(documents, "nearest")
    accepted = (F.col(pred_col)["lang_pred"] != UNDETERMINED) & (
        F.col(pred_col)["score"] >= min_score
    )
    return (
        documents.withColumn(pred_col, profiles.nearest(sanitized_text()))
        .where(accepted)
        .drop(pred_col)
    )


def filter_by_relative_score(
    documents: DataFrame, profiles: LanguageProfiles, share: float = 0.45
) -> DataFrame:
    """Keep rows scoring at least `share` times the median score of all rows labelled with their predicted language.

    Text in another language with the same script scores about a third of that median from unigrams and chance matches,
    though very short texts can still pass. Thresholds are per language because languages with large alphabets score
    consistently lower. Texts without letters are always dropped; if `profiles` is empty, nothing else is.

    Each text is scored once into a narrow table that provides both the medians and the rejected keys. Texts are not
    shuffled as long as those keys are small enough to broadcast. All input columns are preserved.
    """
    if not profiles.languages:
        return filter_by_min_score(documents, profiles)
    key = row_key("text").alias("key")
    prediction = profiles.nearest(sanitized_text()).alias("nearest")
    scored = documents.select(key, F.col("lang").cast("string"), prediction)
    scores = materialize(scored.select("key", "lang", "nearest.*"))
    is_known = F.col("lang").isin([str(language) for language in profiles.languages])
    # Rounding caps the distinct scores to count at about a thousand per language, regardless of row count.
    cutoff = (share * F.median(F.round("score", 3))).alias("limit")
    has_letters = F.col("lang_pred") != UNDETERMINED
    cutoffs = materialize(
        scores.where(is_known & has_letters)
        .groupBy(F.col("lang").alias("lang_pred"))
        .agg(cutoff)
    )
    accepted = F.coalesce(
        has_letters & (F.col("score") >= F.col("limit")), F.lit(False)
    )
    rejected = materialize(
        join_skewed(scores, cutoffs, "lang_pred", "left")
        .where(~accepted)
        .select("key")
        .distinct()
    )
    keyed_rows = documents.select(key, F.struct("*").alias("row"))
    return join_skewed(
        keyed_rows, rejected, "key", "left_anti", sample_from=scores
    ).select("row.*")


def _count_ngrams_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for rows in slice_by_text_bytes(batch["text"], _TRAINING_CHUNK_BYTES):
            languages = batch["lang"][rows].dictionary_encode()
            lang_ids, grams, counts = _count_ngrams(
                batch["text"][rows].to_pylist(), languages.indices.to_numpy()
            )
            yield pa.record_batch(
                [languages.dictionary.take(lang_ids), grams, counts],
                ["lang", "gram", "count"],
            )


def _count_ngrams(
    texts: Sequence[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group ids, n-grams and counts, sorted by group and n-gram. Each text has a group id below `CHUNK_ROWS`.

    A group id and three symbols of the texts' local alphabet are packed into one 64-bit integer. Only these trigram
    windows are counted directly; unigram and bigram counts are derived from their prefixes.
    """
    code_points, starts = to_code_points([text.lower() for text in texts])
    is_letter = build_character_table(np.strings.isalpha, code_points)
    alphabet = np.concatenate([[0, ord(" ")], np.flatnonzero(is_letter)])
    symbol_table = np.where(is_letter, np.cumsum(is_letter) + _BLANK, _BLANK)
    base = len(alphabet)
    char_groups = np.repeat(
        group_ids.astype(np.int16), np.diff(starts, append=len(code_points) - 1)
    )

    chunk_counts = []
    for offset in range(0, len(char_groups), _CHARACTERS_PER_CHUNK):
        symbols = symbol_table.take(
            code_points[offset : offset + _CHARACTERS_PER_CHUNK + 2]
        )
        chunk_groups = char_groups[offset : offset + _CHARACTERS_PER_CHUNK].astype(
            np.int64
        )
        windows = (
            (chunk_groups * base + symbols[:-2]) * base + symbols[1:-1]
        ) * base + symbols[2:]
        chunk_counts.append(np.unique(windows, return_counts=True))
    windows, counts = map(np.concatenate, zip(*chunk_counts))

    first_is_letter = windows // base**2 % base > _BLANK
    second_is_letter = windows // base % base > _BLANK
    prefixes = [
        (base**2, first_is_letter),
        (base, first_is_letter | second_is_letter),
        (1, second_is_letter),
    ]
    keys, counts = sum_by_key(
        np.concatenate(
            [windows[in_word] // divisor * divisor for divisor, in_word in prefixes]
        ),
        np.concatenate([counts[in_word] for _, in_word in prefixes]),
    )
    first, second, third = (
        alphabet[keys // base**exponent % base] for exponent in (2, 1, 0)
    )
    return (
        keys // base**3,
        (first << _CODE_POINT_BITS | second) << _CODE_POINT_BITS | third,
        counts,
    )

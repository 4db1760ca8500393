import random
import zlib
from collections import Counter

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillroll.llm import language, queries
from tillroll.llm.language import (
    identify_languages,
    filter_by_min_score,
    fit_language_profiles,
)

ALPHABETS = {
    "aa": "aaaeeiklmnst",
    "bb": "aeeooükkrrnß",
    "cc": "абвгдежзик",
    "dd": "山川木水火𠀋",
}


def make_labelled_rows():
    rng = random.Random(1)
    langs = list(ALPHABETS) * 10
    return [
        (doc_id, random_text(rng, 60, ALPHABETS[lang]), lang, "web")
        for doc_id, lang in enumerate(langs)
    ]


def reference_profile(texts, profile_size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            char if char.isalpha() else " " for char in (text or "").lower()
        ).split():
            counts.update(
                f" {word} "[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(word) + 3 - n)
            )
    del counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:profile_size]
        )
    }


def reference_prediction(text, profiles, profile_size):
    if not (doc_profile := reference_profile([text], profile_size)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(rank - profile[ngram]) if ngram in profile else profile_size
                for ngram, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (profile_size * len(doc_profile))


def test_predictions_match_reference_out_of_place_distance(spark):
    rng = random.Random(2)
    training_rows = make_labelled_rows() + [
        (None, "zzz", None, None),
        (50, None, "aa", None),
        (51, "123", "ee", None),
    ]
    # Add a second language with identical texts to force a tie.
    training_rows += [
        (doc_id, text, "ab", source)
        for doc_id, text, lang, source in training_rows
        if lang == "aa"
    ]
    texts = [
        random_text(rng, num_words, alphabet)
        for alphabet in ALPHABETS.values()
        for num_words in (1, 4, 200)
    ]
    misleading_prefix_text = f"{random_text(rng, 2_000, ALPHABETS['aa'])} {random_text(rng, 90_000, ALPHABETS['cc'])}"
    texts += [None, "", "12 + ½ = _", "KLAM!", "a", "ωωω", misleading_prefix_text]
    rows = [*enumerate(texts), (None, "klam"), (None, "klam")]

    expected_profiles = {
        lang: reference_profile([row[1] for row in training_rows if row[2] == lang], 50)
        for lang in [*ALPHABETS, "ab"]
    }
    fitted_profiles = fit_language_profiles(
        with_conflicting_columns(table(spark, training_rows, DOCUMENT_SCHEMA)), size=50
    )
    expected = [
        (doc_id, *reference_prediction(text, expected_profiles, 50))
        for doc_id, text in rows
    ]
    assert expected[len(texts) - 1][1] == "cc"
    assert_rows_equal(
        identify_languages(
            with_conflicting_columns(table(spark, rows)), fitted_profiles
        ),
        expected,
    )


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark):
    profiles = fit_language_profiles(
        table(spark, make_labelled_rows(), DOCUMENT_SCHEMA)
    )
    documents_df = with_conflicting_columns(
        table(
            spark, [(1, "Klam."), (2, "ωδή λόγος"), (3, None), (4, "42"), (None, "где")]
        )
    )
    filtered_df = filter_by_min_score(documents_df, profiles)
    assert filtered_df.columns == documents_df.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(None,), (1,)])
    assert collect_rows(identify_languages(table(spark, []), profiles)) == []


def test_language_is_undetermined_without_training_labels(spark):
    profiles = fit_language_profiles(table(spark, [], DOCUMENT_SCHEMA))
    documents_df = table(spark, [(1, "some words"), (2, "42")])
    assert_rows_equal(
        identify_languages(documents_df, profiles), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows_equal(filter_by_min_score(documents_df, profiles), [(1, "some words")])


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_language_profiles(table(spark, make_labelled_rows(), DOCUMENT_SCHEMA))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(queries.document_languages(spark, sample_dir))
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(doc_id, is_held_out(doc_id)) for doc_id in labels],
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "leak" if is_held_out(doc_id) else lang, None)
        for doc_id, text, lang, _ in make_labelled_rows()
    ]
    rows.append((next(filter(is_held_out, range(100, 200))), "ωδή λόγος", "leak", None))
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row[2] for row in collect_rows(queries.document_languages(spark, str(tmp_path)))
    } == set(ALPHABETS)

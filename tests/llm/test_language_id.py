"""Tests for Kneser-Ney models against the textbook recursion and language ID on held-out texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from aislepulse.llm import language_id
from aislepulse.llm.kneser_ney import (
    extract_char_ngrams,
    estimate_models,
    compute_surprisals,
)
from aislepulse.llm.language_id import fit_language_identifier, identify_languages
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_document,
    create_documents_df,
    generate_text,
    get_texts_by_id,
)

TRAINED_LANGUAGES = ("aa", "bb", "cc")
TRAINING_TEXT = generate_text("training", 400)


def make_labelled_documents(ids, n_words=60, languages=TRAINED_LANGUAGES):
    return [
        make_document(i, generate_text(i, n_words, lang), lang)
        for i, lang in zip(ids, languages * 999)
    ]


def train_model(spark, text, max_grams=10**6):
    ngrams, counts = np.unique(
        extract_char_ngrams(pa.array([text])).values, return_counts=True
    )
    table = pa.table(
        {"lang": ["aa"] * len(ngrams), "gram": ngrams.view(np.int64), "count": counts}
    )
    return estimate_models(spark.createDataFrame(table), max_grams)["aa"]


def compute_reference_bits(training_text, text):
    def extract_ngrams(chars):
        return [f"   {chars} "[start : start + 4] for start in range(len(chars) + 1)]

    counts = {4: Counter(extract_ngrams(training_text))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram):
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        count_of_counts = Counter(order_counts.values())
        discount = min(
            max(
                (count_of_counts[1] + 1)
                / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
                0.1,
            ),
            0.9,
        )
        backoff_mass = discount * len(successor_counts) * compute_probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return [-math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)]


def test_probabilities_match_interpolated_kneser_ney_recursion(spark):
    text = f"{generate_text(1, 8)} {generate_text(2, 3, 'bb')} 한국어"
    ngrams = extract_char_ngrams(
        pa.array([f"12 {text.upper().replace(' ', ', ')}!"])
    ).values
    (bits,) = compute_surprisals([train_model(spark, f"{TRAINING_TEXT} 한국")], ngrams)
    assert bits == pytest.approx(
        compute_reference_bits(f"{TRAINING_TEXT} 한국", text), abs=1e-4
    )


def test_pruned_model_probabilities_sum_to_one(spark):
    model = train_model(spark, TRAINING_TEXT, max_grams=300)
    assert 0 < len(model.grams) <= 300
    for ngram in extract_char_ngrams(pa.array(["thing xy"])).values:
        all_symbols = np.arange(2**16, dtype=np.uint64) << np.uint64(48)
        (bits,) = compute_surprisals(
            [model], ngram & np.uint64(2**48 - 1) | all_symbols
        )
        assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-5)


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(
        create_documents_df(
            spark, make_labelled_documents(range(300)) + EDGE_CASE_DOCUMENTS
        )
    )


def test_classifies_held_out_texts_and_rejects_unknown_language(spark, identifier):
    known = make_labelled_documents(range(1_000, 1_300)) + make_labelled_documents(
        range(2_000, 2_300), n_words=4
    )
    unknown = make_labelled_documents(range(3_000, 3_050), languages=("dd",))
    unlabelled = [
        make_document(doc_id, text, None, None) for doc_id, text, *_ in known + unknown
    ]
    predictions = collect_by_id(
        identify_languages(create_documents_df(spark, unlabelled), identifier)
    )

    assert sum(predictions[row[0]].lang_pred == row[2] for row in known) >= 0.99 * len(
        known
    )
    assert {doc_id for doc_id, row in predictions.items() if row.rejected} == set(
        get_texts_by_id(unknown)
    )
    assert all(1 / 3 <= row.score <= 1 for row in predictions.values())


def test_scores_full_text_and_marks_text_without_letters_undetermined(
    spark, identifier
):
    rows = [
        make_document(
            1, f"{generate_text(0, 2_000, 'bb')} {generate_text(0, 20_000, 'cc')}"
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    predictions = collect_by_id(
        identify_languages(create_documents_df(spark, rows), identifier)
    )

    no_letter_ids = {corpus.NULL_TEXT, corpus.EMPTY, corpus.BLANK, corpus.NO_LETTER}
    assert predictions.keys() == get_texts_by_id(rows).keys()
    assert {
        doc_id for doc_id, row in predictions.items() if row.lang_pred == "und"
    } == no_letter_ids
    assert {predictions[doc_id][2:5] for doc_id in no_letter_ids} == {(0, True, None)}
    assert (predictions[1].lang_pred, predictions[corpus.LONG].lang_pred) == (
        "cc",
        "aa",
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([None], ("und", 0, False)), (["zz", "yy"], ("yy", 0.5, False))],
)
def test_uninformative_labels_cause_no_rejections(spark, labels, expected):
    docs_df = create_documents_df(
        spark, [make_document(i, "the text", lang) for i, lang in enumerate(labels)]
    )
    assert (
        identify_languages(docs_df, fit_language_identifier(docs_df)).first()[1:4]
        == expected
    )


def test_calibration_scores_every_labelled_text_out_of_fold(spark, monkeypatch):
    docs_df = create_documents_df(
        spark, make_labelled_documents(range(40), languages=("aa",))
    )
    max_grams = 4_000
    original_limits = language_id._limits
    entropies = []

    def spy_on_limits(predictions, rejection_rate):
        entropies.extend(row.cross_entropy for row in predictions.collect())
        return original_limits(predictions, rejection_rate)

    monkeypatch.setattr(language_id, "_limits", spy_on_limits)
    fit_language_identifier(docs_df, max_grams=max_grams)
    assert len(set(entropies)) == len(entropies) == 40

    fold_col = pmod(xxhash64("text"), lit(language_id.CALIBRATION_FOLDS))
    fold_by_text = dict(docs_df.select("text", fold_col).collect())
    held_out_text = min(fold_by_text)
    training_texts = pa.array(
        [
            text
            for text in fold_by_text
            if fold_by_text[text] != fold_by_text[held_out_text]
        ]
    )
    ngrams, counts = np.unique(
        extract_char_ngrams(training_texts).values, return_counts=True
    )
    table = pa.table(
        {"lang": ["aa"] * len(ngrams), "gram": ngrams.view(np.int64), "count": counts}
    )
    model = estimate_models(spark.createDataFrame(table), max_grams)["aa"]
    (bits,) = compute_surprisals(
        [model], extract_char_ngrams(pa.array([held_out_text])).values
    )
    assert pytest.approx(bits.mean(), abs=1e-9) in entropies

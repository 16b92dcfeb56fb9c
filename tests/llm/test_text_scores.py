"""Tests for context-mixing probabilities and compression, and for the unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aislepulse.llm import context_mixing
from aislepulse.llm.context_mixing import (
    Mixer,
    compute_code_lengths,
    fit_mixing_model,
    compute_mixing_scores,
)
from aislepulse.llm.unigram import compute_unigram_scores
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_document,
    create_documents_df,
    generate_text,
    get_texts_by_id,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows

TRAINING_DOCUMENTS = [
    make_document(doc_id, generate_text(doc_id, 200)) for doc_id in range(150)
] + EDGE_CASE_DOCUMENTS[:4]


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(
        create_documents_df(spark, TRAINING_DOCUMENTS), table_bits=16
    )


def compute_bits(model, *texts):
    return compute_code_lengths(pa.array(texts), model.counts.value, model.state)


def test_next_byte_probabilities_sum_to_one(model):
    mixer = Mixer(model.state, rate=0.5, caution=1)
    for context in (b" the", b"ing ", b"?#9~"):
        windows = [
            int.from_bytes(context + bytes([byte]), "little") for byte in range(256)
        ]
        inputs, gates = context_mixing.predict_log_odds(
            np.array(windows, np.uint64), model.counts.value
        )
        code_lengths = [
            mixer.code(inputs[[byte]], gates[[byte]]) for byte in range(256)
        ]
        assert sum(2**-bits for bits in code_lengths) == pytest.approx(1, abs=1e-4)
        mixer.learn()


def test_every_training_byte_is_counted_by_every_predictor(model):
    n_bytes = sum(
        len(text.encode()) + 1 for text in get_texts_by_id(TRAINING_DOCUMENTS).values()
    )
    assert (
        model.counts.value[:, 1].sum(dtype=float)
        == 2 * context_mixing.NUM_PREDICTORS * n_bytes
    )


def test_unseen_text_needs_fewer_bits_than_deflate_or_shuffled_text(model):
    text = generate_text("unseen", 2_000)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    text_bits, shuffled_bits = compute_bits(model, text, shuffled)
    assert text_bits < 0.75 * 8 * len(zlib.compress(text.encode(), 9))
    assert 2 * text_bits < shuffled_bits
    assert compute_bits(model, text.upper()) == pytest.approx(text_bits)
    assert text_bits < compute_bits(model._replace(state=Mixer.untrained()), text)


def test_mixer_adapts_online_to_unknown_language(model):
    passage = generate_text(0, 40, "dd")
    single_bits, repeated_bits = compute_bits(model, passage, " ".join([passage] * 200))
    assert repeated_bits < 0.9 * 200 * single_bits


def test_score_is_independent_of_other_rows_and_batch_size(model, monkeypatch):
    texts = [generate_text(i, 300 * i) for i in range(5)]
    batch_bits = compute_bits(model, *texts)
    monkeypatch.setattr(context_mixing, "_WINDOWS_AT_ONCE", 3_000)
    assert [compute_bits(model, text)[0] for text in texts] == pytest.approx(
        batch_bits, rel=1e-6
    )


def test_edge_case_documents_have_finite_scores(spark, model):
    scores = collect_by_id(
        compute_mixing_scores(create_documents_df(spark, EDGE_CASE_DOCUMENTS), model)
    )
    sizes = {
        doc_id: len(text.encode())
        for doc_id, text in get_texts_by_id(EDGE_CASE_DOCUMENTS).items()
    }
    assert {doc_id: row.n_bytes for doc_id, row in scores.items()} == sizes
    assert all(0 < row.bits_per_byte < 40 for row in scores.values())
    assert scores[corpus.NULL_TEXT][1:] == scores[corpus.EMPTY][1:]


def test_untrained_model_uses_eight_bits_per_byte(spark):
    untrained_model = fit_mixing_model(create_documents_df(spark, []), table_bits=8)
    assert compute_bits(untrained_model, "abc") == pytest.approx(32)


@pytest.mark.parametrize(
    "common_words", [0, 500, 10**6], ids=["joined", "mixed", "broadcast"]
)
def test_unigram_scores_match_python_reference(spark, common_words):
    rows = TRAINING_DOCUMENTS + EDGE_CASE_DOCUMENTS
    tokens_by_id = {
        doc_id: [*words_of(text), None]
        for doc_id, text in get_texts_by_id(rows).items()
    }
    counts = Counter(
        token
        for doc_id in get_texts_by_id(TRAINING_DOCUMENTS)
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    expected = [
        (
            *(doc_id, len(tokens), sum(token in counts for token in tokens), total),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_id.items()
    ]
    docs_df, train_df = (
        create_documents_df(spark, dataset) for dataset in (rows, TRAINING_DOCUMENTS)
    )
    assert_same_rows(
        collect_sorted_rows(compute_unigram_scores(docs_df, train_df, common_words)),
        expected,
    )

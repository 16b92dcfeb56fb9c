"""Tests for exact deduplication against an in-memory reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from aislepulse.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import (
    LONG,
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_documents_df,
    generate_text,
    get_texts_by_id,
)
from tests.support import collect_sorted_rows

ROWS = [
    *(make_document(i, generate_text(0 if i % 3 else i // 6, 12)) for i in range(900)),
    *(make_document(1000 + i, text) for i, text in enumerate(["é", "é", "É", "é "])),
    make_document(2000, get_texts_by_id(EDGE_CASE_DOCUMENTS)[LONG]),
    make_document(2001, get_texts_by_id(EDGE_CASE_DOCUMENTS)[LONG][:-1] + "?"),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.fixture(scope="module")
def expected():
    ids_by_text = defaultdict(list)
    for doc_id, text in get_texts_by_id(ROWS).items():
        ids_by_text[text].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_keeps_largest_id_among_exact_duplicates(spark, expected):
    assert (
        collect_sorted_rows(find_exact_duplicates(create_documents_df(spark, ROWS)))
        == expected
    )


def test_resolves_hash_collisions_by_comparing_text(spark, expected):
    result_df = find_exact_duplicates(
        create_documents_df(spark, ROWS), 2, lambda text: length(text) % 3
    )
    assert collect_sorted_rows(result_df.drop("digest")) == [
        row[:-1] for row in expected
    ]

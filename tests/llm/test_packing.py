"""Tests for best-fit packing against a brute-force reference, and for packing invariants."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislepulse.llm.packing import pack_best_fit, pack, pack_documents, pack_token_ids
from aislepulse.llm.queries import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_documents_df,
    get_texts_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

BIT = st.sampled_from([0, 1, 2, 4, 8])
SIZES_SCHEMA = "doc_id bigint, n_tokens int, source string, cluster bigint"


@given(st.lists(st.tuples(st.integers(1, 10), BIT, BIT), min_size=1))
@settings(deadline=None, database=None)
def test_best_fit_selects_fullest_compatible_bin(items):
    bins, expected = [], []
    for item in items:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_items in enumerate(bins)
            if (used := sum(other[0] for other in bin_items)) + item[0] <= 10
            and not any(other[1] & item[1] or other[2] & item[2] for other in bin_items)
        ]
        if not candidates:
            bins.append([])
        neg_used, bin_id = min(candidates, default=(0, len(bins) - 1))
        bins[bin_id].append(item)
        expected.append((bin_id, -neg_used))
    assert list(zip(*pack_best_fit(*zip(*items), 10))) == expected


def validate_and_group_bins(chunks, sizes, capacity, per_source=1):
    """Validate packed chunks and return them grouped by bin ID.

    Chunks must cover each document without gaps or overlaps, be contiguous within
    each bin, and respect the capacity, per-source and per-cluster limits.
    """
    bins = defaultdict(list)
    spans_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        bins[chunk.bin_id].append(chunk)
        spans_by_doc[chunk.doc_id].append((chunk.token_start, chunk.n_tokens))
    assert {doc_id: sorted(spans) for doc_id, spans in spans_by_doc.items()} == {
        doc_id: [
            (start, min(capacity, size - start)) for start in range(0, size, capacity)
        ]
        for doc_id, size in sizes.items()
    }
    for bin_chunks in bins.values():
        *offsets, end = accumulate((chunk.n_tokens for chunk in bin_chunks), initial=0)
        assert [chunk.bin_offset for chunk in bin_chunks] == offsets and end <= capacity
        for column, limit in (("source", per_source), ("cluster", 1)):
            counts = Counter(
                chunk[column] for chunk in bin_chunks if chunk[column] is not None
            )
            assert all(count <= limit for count in counts.values())
    return bins


def test_bin_utilization_stays_high_with_skewed_sources(spark):
    rng = random.Random(0)
    rows = [
        (n, 1 + int(rng.expovariate(1 / 300)), f"s{n % 20}" if n % 3 else "hot", n // 4)
        for n in range(3_000)
    ]
    rows += [(3_000 + n, 5, None, None) for n in range(10)]
    ignored_rows = [
        rows[0],
        (None, 5, "a", 1),
        (4_000, None, "a", 1),
        (4_001, 0, "a", 1),
    ]
    sizes_df = with_conflicting_columns(
        create_df(spark, rows + ignored_rows, SIZES_SCHEMA)
    )
    packed_df = pack(sizes_df, 512, pool_pieces=1_000)

    bins = validate_and_group_bins(
        packed_df.collect(), {row[0]: row[1] for row in rows}, 512
    )
    assert sum(row[1] for row in rows) > 0.97 * 512 * len(bins)
    assert collect_sorted_rows(
        pack(sizes_df.repartition(5), 512, pool_pieces=1_000)
    ) == collect_sorted_rows(packed_df)


def test_higher_per_source_limit_lets_dominant_source_fill_bins(spark):
    rows = [(n, 10, "hot" if n < 900 else None, n // 2) for n in range(1_200)]
    chunks = pack(create_df(spark, rows, SIZES_SCHEMA), 40, per_source=3).collect()
    assert (
        len(
            validate_and_group_bins(
                chunks, {row[0]: 10 for row in rows}, 40, per_source=3
            )
        )
        == 300
    )


def test_pack_documents_covers_all_tokens_and_separates_duplicates(spark):
    rows = [
        *(make_document(doc_id, "the same", source=None) for doc_id in range(5)),
        *EDGE_CASE_DOCUMENTS,
    ]
    chunks = pack_documents(
        create_documents_df(spark, rows), tokenizer_path(), 2_048
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path())
    sizes = {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in get_texts_by_id(rows).items()
    }
    validate_and_group_bins(chunks, sizes, 2_048)
    assert len({chunk.bin_id for chunk in chunks if chunk.doc_id in range(5)}) == 5


def test_packed_sequences_preserve_all_tokens(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    end_id = 7
    sequences = pack_token_ids(docs_df, tokenizer_path(), 512, end_id).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {
        i: [*tokenizer.encode(text).ids, end_id]
        for i, text in get_texts_by_id(EDGE_CASE_DOCUMENTS).items()
    }
    assert max(len(row.ids) for row in sequences) == 512
    assert sorted(
        (doc_id, row.ids[start:stop])
        for row in sequences
        for doc_id, (start, stop) in zip(
            row.doc_ids, pairwise([*row.offsets, None]), strict=True
        )
    ) == sorted(
        (i, ids[i][start : start + 512])
        for i in ids
        for start in range(0, len(ids[i]), 512)
    )
    assert pack_token_ids(docs_df.limit(0), tokenizer_path(), 512, end_id).isEmpty()

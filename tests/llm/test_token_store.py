"""Tests that token IDs match the reference tokenizer and round-trip through files."""

import io
import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislepulse.llm.arrays import Ragged
from aislepulse.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from aislepulse.llm.queries import tokenizer_path
from aislepulse.llm.token_store import read_token_ids, write_token_ids
from aislepulse.llm.tokenizing import Encoder
from aislepulse.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_documents_df,
    generate_text,
    get_texts_by_id,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [*"  \n\n\t\r'.<1sÉ中😀 \u0085 　﻿\x1c", "the", "ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_piecewise_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in encoder.encode(pa.array(texts)).rows()] == expected


def encode_plane_file(ids, layout):
    writer = PlaneWriter(stream := io.BytesIO(), layout)
    writer.append(np.array([4, 7]), Ragged(ids, np.array([0, 1, len(ids)])))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [2, 4])
def test_plane_file_supports_range_reads(plane_bits, id_bytes):
    ids = np.random.default_rng(0).integers(0, 256**id_bytes, 1_003, np.uint32)
    reader = PlaneReader(
        io.BytesIO(encode_plane_file(ids, PlaneLayout(100, id_bytes, plane_bits)))
    )
    assert (reader.doc_ids.tolist(), reader.starts.tolist()) == ([4, 7], [0, 1, 1_003])
    for start, stop in [(0, 1_003), (100, 200), (199, 201), (300, 300), (1_002, 1_003)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_plane_file_is_smaller_than_plain_zstd_and_detects_corruption():
    ids = (
        np.random.default_rng(0)
        .lognormal(7, 1.5, 100_000)
        .clip(0, 50_000)
        .astype(np.uint32)
    )
    content = encode_plane_file(ids, PlaneLayout(1 << 16, 2, 8))
    assert len(content) < 0.95 * len(zstandard.compress(ids.astype("<u2").tobytes()))

    with pytest.raises(ValueError, match="not a whole file"):
        PlaneReader(io.BytesIO(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(content[:500] + b"flaw" + content[504:])).ids(0, 1)


@pytest.mark.parametrize(("plane_bits", "end_id"), [(8, 0), (1, 70_000)])
def test_token_ids_round_trip_in_doc_id_order(spark, tmp_path, plane_bits, end_id):
    rows = [
        *(make_document(500 - n, generate_text(n % 50, n, "bb")) for n in range(200)),
        *EDGE_CASE_DOCUMENTS,
    ]
    path = tmp_path / "token ids"
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = create_documents_df(spark, rows)
        write_token_ids(docs_df, str(path), tokenizer_path(), end_id, 4_096, plane_bits)
    assert len(list(path.glob("*.planes"))) > 2
    (path / "ids-000000-lost.planes").write_bytes(b"what a failed attempt left behind")

    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = get_texts_by_id(rows)
    ids = [[*tokenizer.encode(text).ids, end_id] for text in texts.values()]
    offsets = accumulate(map(len, ids), initial=0)
    serialized_ids = [np.array(row, "<u4").tobytes() for row in ids]
    assert collect_sorted_rows(read_token_ids(spark, str(path))) == [
        *zip(texts, offsets, map(len, ids), serialized_ids)
    ]

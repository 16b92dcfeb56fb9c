"""Best-fit packing of documents into training sequences, with source and cluster constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The pieces are hash-partitioned into pools of bounded size, which spreads even a
dominant source evenly, and each pool is packed independently. A pool's most frequent source is
packed first, since its pieces need separate bins anyway; otherwise pieces are packed longest first.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from aislepulse.llm.frames import deduplicate_by_id, prepare_documents
from aislepulse.llm.tasks import Columns, map_groups, map_texts
from aislepulse.llm.tokenizing import encoder_for, broadcast_tokenizer
from aislepulse.scratch import materialize

POOL_PIECES = 8192

_DOCUMENT_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
_PLACEMENT_SCHEMA = (
    f"{_DOCUMENT_SCHEMA}, piece long, token_start long, bin_id long, bin_offset long"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, per_source: int = 1
) -> DataFrame:
    """Count each document's tokens and apply `pack`, treating identical texts as one cluster.

    `docs` must have `text` and `source` columns. A document's length is the token count of its full
    text plus one end token, so a null or empty text has length 1.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        n_tokens = encoder_for(tokenizer.value).encode(batch["text"]).lengths + 1
        return dict(zip(batch.column_names, batch.columns), n_tokens=n_tokens)

    token_counts = materialize(
        map_texts(_cluster_identical_texts(docs), count_tokens, _DOCUMENT_SCHEMA)
    )
    return pack(token_counts, capacity, per_source)


def pack_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    per_source: int = 1,
) -> DataFrame:
    """Build packed token sequences, with the same layout and edge cases as `pack_documents`.

    Returns one row per `bin_id` with its unpadded token `ids`. `doc_ids` and `offsets` give each
    piece's document and start offset, in order, so a trainer can mask attention across pieces.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batch: pa.RecordBatch) -> Columns:
        ids = encoder_for(tokenizer.value).encode(batch["text"]).with_last(end_id)
        columns = dict(zip(batch.column_names, batch.columns))
        return columns | {"n_tokens": ids.lengths, "ids": ids.to_arrow()}

    def slice_token_ids(placement: Column) -> Column:
        start = placement.token_start.cast("int")
        length = placement.n_tokens.cast("int")
        return placement.withField("ids", F.slice("ids", start + 1, length))

    encoded = materialize(
        map_texts(
            _cluster_identical_texts(docs),
            encode,
            f"{_DOCUMENT_SCHEMA}, ids array<int>",
        )
    )
    placements = collect_list(struct("bin_id", "bin_offset", "token_start", "n_tokens"))
    placements_by_doc = (
        pack(encoded, capacity, per_source)
        .groupBy("doc_id")
        .agg(placements.alias("places"))
    )
    return (
        encoded.join(placements_by_doc, "doc_id")
        .select("doc_id", inline(transform("places", slice_token_ids)))
        .groupBy("bin_id")
        .agg(
            sort_array(collect_list(struct("bin_offset", "doc_id", "ids"))).alias(
                "held"
            )
        )
        .select(
            "bin_id",
            flatten("held.ids").alias("ids"),
            col("held.doc_id").alias("doc_ids"),
            col("held.bin_offset").alias("offsets"),
        )
    )


def pack(
    token_counts: DataFrame,
    capacity: int,
    per_source: int = 1,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack each `doc_id`'s `n_tokens` into bins, with at most one piece per `cluster` in a bin.

    A bin also holds at most `per_source` pieces from the same `source`. A source with many short
    documents therefore leaves bins underfilled unless `per_source` is raised.

    Returns one row per `piece`, whose `n_tokens` start at `token_start` in the document and at
    `bin_offset` in bin `bin_id`. Bin ids are unique but not consecutive.

    Null sources and clusters never conflict, and documents with a null or zero token count produce
    no pieces. Ties in piece length are broken by id. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError(
            "a bin must hold at least one token, and one piece of each source"
        )
    columns = (
        col(name).cast(dtype)
        for name, dtype in map(str.split, _DOCUMENT_SCHEMA.split(","))
    )
    token_counts = deduplicate_by_id(
        token_counts.select(*columns), content="n_tokens"
    ).where("n_tokens > 0")
    last_piece = expr(f"(n_tokens - 1) div {capacity:d}")
    num_pools = -(
        -(token_counts.agg(F.sum(last_piece + 1)).first()[0] or 1) // pool_pieces
    )
    pieces = (
        token_counts.withColumn("piece", explode(sequence(lit(0), last_piece)))
        .withColumn("token_start", col("piece") * capacity)
        .withColumn(
            "n_tokens", least(col("n_tokens") - col("token_start"), lit(capacity))
        )
        .withColumn("pool", pmod(xxhash64("doc_id", "piece"), lit(num_pools)))
    )

    def pack_pool(pool: pa.Table) -> Columns:
        pool = _sort_for_packing(pool)
        source_masks = _build_conflict_masks(pool["source"], per_source)
        cluster_masks = _build_conflict_masks(pool["cluster"], 1)
        bins, offsets = pack_best_fit(
            pool["n_tokens"].to_pylist(), source_masks, cluster_masks, capacity
        )
        bin_ids = (pool["pool"].to_numpy() << 32) + np.array(bins)
        return dict(
            zip(pool.column_names, pool.columns), bin_id=bin_ids, bin_offset=offsets
        )

    return map_groups(pieces, "pool", pack_pool, _PLACEMENT_SCHEMA)


def pack_best_fit(
    lengths: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    capacity: int,
) -> tuple[list[int], list[int]]:
    """Pack items in input order and return each item's bin and its offset in that bin.

    A cluster mask is a single bit, and a source mask has one bit for each piece the source may have
    in a bin. Each bin tracks the bits in use, and open bins are sorted by remaining capacity. The
    search starts at the tightest fit and takes the first bin without a conflict; if there is none,
    a new bin is opened.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    bins, offsets, num_bins = [], [], 0
    for length, source_mask, cluster_mask in zip(
        lengths, source_masks, cluster_masks, strict=True
    ):
        for index in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, used_sources, used_clusters = open_bins[index]
            if (
                used_sources & source_mask != source_mask or not source_mask
            ) and not used_clusters & cluster_mask:
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            used_sources = 0
            used_clusters = 0
            num_bins += 1
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            free_bits = source_mask & ~used_sources
            lowest_free_bit = free_bits & -free_bits
            insort(
                open_bins,
                (
                    remaining - length,
                    bin_id,
                    used_sources | lowest_free_bit,
                    used_clusters | cluster_mask,
                ),
            )
    return bins, offsets


def _cluster_identical_texts(docs: DataFrame) -> DataFrame:
    return prepare_documents(docs, "source").withColumns(
        {"source": col("source").cast("string"), "cluster": xxhash64("text")}
    )


def _sort_for_packing(pool: pa.Table) -> pa.Table:
    tiebreakers = [("doc_id", "ascending"), ("piece", "ascending")]
    pool = pool.sort_by([("n_tokens", "descending"), *tiebreakers])
    sources = pool["source"].to_pylist()
    counts = Counter(source for source in sources if source is not None)
    top_source = max(counts, key=counts.get, default=None)
    return pool.take(
        np.argsort([source != top_source for source in sources], kind="stable")
    )


def _build_conflict_masks(values: pa.ChunkedArray, max_per_bin: int) -> list[int]:
    """Return a bitmask per row, reserving `max_per_bin` bits for each value that can conflict.

    Nulls and values that occur at most `max_per_bin` times cannot conflict and get a mask of 0.
    """
    codes = (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    may_conflict = np.bincount(codes) > max_per_bin
    may_conflict[0] = False
    indexed_codes = enumerate(np.flatnonzero(may_conflict).tolist())
    mask_by_code = {
        code: (2**max_per_bin - 1) << index * max_per_bin
        for index, code in indexed_codes
    }
    return [mask_by_code.get(code, 0) for code in codes.tolist()]

"""Near-duplicate detection on word shingles with SetSketch registers.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Assign sketches that match on a full band of registers to the same LSH bucket.
3. Pair each member with its bucket's most central member, which resolves most buckets.
4. In the remaining buckets, pair members that are still in different components: directly in
   small buckets, and through an exact prefix filter in large ones.
5. Compare the dense groups that the filter cannot prune without materializing pairs (see
   `crowds`). No bucket is truncated.

A candidate pair becomes an edge if it passes the sketch likelihood test and its exact Jaccard
similarity meets the threshold.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from aislepulse.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    hash_words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    texts_to_bytes,
    run_start_mask,
)
from aislepulse.llm.crowds import find_dense_group_edges
from aislepulse.llm.frames import (
    deduplicate_by_id,
    salted_join,
    prepare_documents,
    filter_by_ids,
    exclude_by_ids,
)
from aislepulse.llm.link_groups import find_connected_components
from aislepulse.llm.prefix_filter import candidates_across_components
from aislepulse.llm.setsketch import (
    NUM_REGISTERS,
    JointLikelihood,
    choose_band_width,
    compute_sketches,
)
from aislepulse.llm.tasks import Columns, map_partitions, map_texts
from aislepulse.operators.relational import null_safe_join
from aislepulse.scratch import materialize

# False-negative rate of LSH banding, or of the likelihood test, for a pair at the threshold.
MISS_RATE = 1e-5
# Buckets with more members than this use the prefix filter instead of direct pairing.
MAX_SMALL_BUCKET_SIZE = 16
# Number of tiles probed per dense group in the first pass, and its growth factor in later passes.
SEARCH_BREADTH = 4

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster near-duplicates and return each document's `n_shingles`, `component_id` and `kept`.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each becomes a set of 64-bit hashes
    of its shingles of `shingle_words` words; a shorter text is one shingle, and long texts are not
    truncated. Two documents share an edge if the Jaccard similarity of their sets is at least
    `threshold`. Each component is identified by its minimum id, and that document is kept.

    A null, empty or blank text has an empty set and no edges. Rows with a null id are dropped, rows
    with the same id count as one document, and other columns are ignored. Empty input returns no
    rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = prepare_documents(docs)
    compute_signatures = partial(_compute_signatures, shingle_words=shingle_words)
    sketches = materialize(map_texts(texts, compute_signatures, _SIGNATURE_SCHEMA))
    nonempty = sketches.where(col("n_shingles") > 0)
    duplicates = _find_identical_sets(nonempty)
    members = _assign_lsh_buckets(
        exclude_by_ids(nonempty, duplicates), choose_band_width(threshold, MISS_RATE)
    )

    # Only texts that share a bucket need their full shingle sets.
    candidates = filter_by_ids(texts, members.select("doc_id").distinct())
    signatures = materialize(
        map_texts(
            candidates, compute_signatures, f"{_SIGNATURE_SCHEMA}, shingles array<long>"
        )
    )
    components = _find_duplicate_components(
        members, signatures, Fraction(threshold).limit_denominator(10**6)
    )

    original_id = coalesce("original_id", "doc_id")
    with_original_ids = sketches.join(duplicates, "doc_id", "left").withColumn(
        "original_id", original_id
    )
    components = components.withColumnRenamed("doc_id", "original_id")
    component_id = coalesce("component_id", "original_id")
    return null_safe_join(
        with_original_ids, components, ["original_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the documents marked `kept` by `find_near_duplicates`, preserving all columns."""
    return exclude_by_ids(
        deduplicate_by_id(docs),
        find_near_duplicates(docs, threshold).where(~col("kept")),
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = hash_words(texts)
    # Zero-pad each text so that one shorter than `shingle_words` still produces a shingle.
    padded_offsets = lengths_to_offsets(words.lengths + shingle_words)
    padded_words = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded_words[concat_ranges(padded_offsets[:-1], words.lengths)] = words.values
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(shingle_words):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded_words[offset : offset + len(rolling_hashes)]

    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    shingles = Ragged(
        mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )
    for row in shingles.rows():
        row.sort()
    return shingles.where(
        run_start_mask(shingles.values) | run_start_mask(shingles.owners)
    )


def _compute_signatures(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    shingle_sets = build_shingle_sets(batch["text"], shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": shingle_sets.lengths,
        "digest": [xxhash.xxh3_128_digest(row) for row in shingle_sets.rows()],
        "registers": [row.tobytes() for row in compute_sketches(shingle_sets)],
        "shingles": Ragged(
            shingle_sets.values.view(np.int64), shingle_sets.offsets
        ).to_arrow(),
    }


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to `original_id`, the minimum id with the same shingle set."""
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original_id"), count("*").alias("size")
    )
    duplicate_groups = materialize(groups.where(col("size") > 1))
    members = salted_join(sketches, duplicate_groups, "digest", "size", "doc_id")
    return materialize(
        members.where("doc_id != original_id").select("doc_id", "original_id")
    )


def _assign_lsh_buckets(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return a row per `doc_id` and LSH `bucket`, with the bucket `size`, excluding singletons."""
    band_start = explode(
        sequence(lit(1), lit(NUM_REGISTERS - band_width + 1), lit(band_width))
    )
    bucket = xxhash64("first", substring("registers", col("first"), band_width))
    bands = sketches.withColumn("first", band_start).select(
        "doc_id", bucket.alias("bucket")
    )
    bucket_sizes = bands.groupBy("bucket").agg(count("*").alias("size"))
    shared_buckets = materialize(bucket_sizes.where(col("size") > 1))
    return materialize(salted_join(bands, shared_buckets, "bucket", "size", "doc_id"))


def _find_duplicate_components(
    members: DataFrame, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    # The member with the most LSH collisions is closest to the bucket's common source text.
    centrality = members.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    buckets = members.join(centrality, "doc_id").groupBy("bucket", "size")
    centers = buckets.agg(
        max_by("doc_id", struct("centrality", "doc_id")).alias("partner_id")
    )
    center_pairs = materialize(
        salted_join(
            members.drop("size"), materialize(centers), "bucket", "size", "doc_id"
        )
    )
    edges = _verify_candidate_pairs(center_pairs, signatures, threshold)

    assignments = _with_components(center_pairs, edges)
    pairs = _pairs_in_small_buckets(assignments)
    breadth = SEARCH_BREADTH
    while not (unresolved := _unresolved_in_large_buckets(assignments)).isEmpty():
        shingle_sets = materialize(
            signatures.select("doc_id", "shingles").join(unresolved, "doc_id")
        )
        candidates = candidates_across_components(shingle_sets, threshold)
        is_complete = True
        if candidates.crowded is not None:
            new_edges, is_complete = find_dense_group_edges(
                candidates.crowded, shingle_sets, threshold, breadth
            )
            edges = edges.unionByName(new_edges)
        if is_complete:
            pairs = pairs.unionByName(candidates.pairs)
            break
        assignments = _with_components(center_pairs, edges)
        breadth = breadth * SEARCH_BREADTH
    return find_connected_components(
        edges.unionByName(_verify_candidate_pairs(pairs, signatures, threshold))
    )


def _with_components(center_pairs: DataFrame, edges: DataFrame) -> DataFrame:
    assignments = center_pairs.drop("partner_id").join(
        find_connected_components(edges), "doc_id", "left"
    )
    return materialize(
        assignments.withColumn("component_id", coalesce("component_id", "doc_id"))
    )


def _pairs_in_small_buckets(assignments: DataFrame) -> DataFrame:
    members = assignments.where(col("size").between(3, MAX_SMALL_BUCKET_SIZE))
    partners = members.select(
        "bucket", col("doc_id").alias("partner_id"), col("component_id").alias("other")
    )
    pairs = members.join(partners, "bucket").where(col("component_id") < col("other"))
    return pairs.select("doc_id", "partner_id")


def _unresolved_in_large_buckets(assignments: DataFrame) -> DataFrame:
    members = assignments.where(col("size") > MAX_SMALL_BUCKET_SIZE)
    has_multiple_components = F.min("component_id") != F.max("component_id")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(has_multiple_components.alias("is_mixed"))
        .where("is_mixed")
    )
    unresolved = (
        null_safe_join(members, mixed_buckets, ["bucket"])
        .select("doc_id", "component_id")
        .distinct()
    )
    return materialize(unresolved)


def _verify_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Materialize the (`doc_id`, `partner_id`) pairs that pass the sketch and Jaccard checks."""

    def join_signatures(pairs: DataFrame, *columns: str) -> DataFrame:
        left = signatures.select("doc_id", *columns)
        right = left.toDF("partner_id", *(f"partner_{name}" for name in columns))
        return null_safe_join(
            null_safe_join(pairs, left, ["doc_id"]), right, ["partner_id"]
        )

    sketch_pairs = join_signatures(
        pairs.select("doc_id", "partner_id").distinct(), "n_shingles", "registers"
    )
    filter_partition = partial(
        map, partial(_filter_candidate_pairs, threshold=float(threshold))
    )
    filtered_pairs = map_partitions(
        sketch_pairs, filter_partition, "doc_id long, partner_id long"
    )

    numerator, denominator = threshold.as_integer_ratio()
    intersection_size = size(array_intersect("shingles", "partner_shingles")).cast(
        "long"
    )
    total_size = col("n_shingles") + col("partner_n_shingles")
    meets_threshold = (
        intersection_size * (numerator + denominator) >= total_size * numerator
    )
    edges = join_signatures(filtered_pairs, "n_shingles", "shingles").where(
        meets_threshold
    )
    return materialize(edges.select("doc_id", "partner_id"))


def _filter_candidate_pairs(pairs: pa.RecordBatch, threshold: float) -> Columns:
    prefixes = ("", "partner_")
    left_registers, right_registers = (
        texts_to_bytes(pairs[f"{prefix}registers"]).values.reshape(-1, NUM_REGISTERS)
        for prefix in prefixes
    )
    sizes = tuple(pairs[f"{prefix}n_shingles"].to_numpy() for prefix in prefixes)
    filtered = pairs.filter(
        JointLikelihood(left_registers, right_registers, sizes).may_reach(
            threshold, MISS_RATE
        )
    )
    return {"doc_id": filtered["doc_id"], "partner_id": filtered["partner_id"]}

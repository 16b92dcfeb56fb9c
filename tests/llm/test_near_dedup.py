"""Tests for SetSketch registers and near-duplicate clustering against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aislepulse.llm import crowds, near_dedup, setsketch
from aislepulse.llm.arrays import Ragged, lengths_to_offsets
from aislepulse.llm.link_groups import find_component_roots
from aislepulse.llm.near_dedup import find_near_duplicates, build_shingle_sets
from aislepulse.llm.prefix_filter import (
    MAX_PROBES_PER_SHINGLE,
    candidates_across_components,
)
from tests.llm.corpus import (
    LONG,
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_documents_df,
    replace_words,
    generate_text,
    get_texts_by_id,
    words_of,
)
from tests.support import collect_sorted_rows

ORIGINAL = generate_text("original", 150)


def build_sketches(*sets):
    return setsketch.compute_sketches(
        Ragged(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))
    )


def random_set(seed, size):
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def variant(seed, max_edits):
    rng = random.Random(seed)
    return replace_words(
        ORIGINAL, rng.sample(range(150), rng.randint(1, max_edits)), seed
    )


def make_near_duplicates(n_edits, n_copies):
    original = generate_text(n_edits, 300)
    return [
        replace_words(original, random.Random(seed).sample(range(300), n_edits), seed)
        for seed in range(n_copies)
    ]


def all_candidate_pairs(spark, table):
    """Return the prefix filter's candidate pairs with no shingle treated as a hot key."""
    sets_df = spark.createDataFrame(table)
    return candidates_across_components(
        sets_df, Fraction(4, 5), few_seekers=len(table)
    ).pairs


def build_corpus():
    texts = [generate_text(seed, 60) for seed in range(40)]
    texts += [variant(seed, 8) for seed in range(250)]
    texts += [generate_text("copied", 40)] * 200 + [
        generate_text("copied", 40).upper().replace(" ", " \n")
    ]
    # A chain in which only adjacent texts are similar.
    texts += [
        " ".join(generate_text("chain", 300).split()[start:][:100])
        for start in range(0, 200, 7)
    ]
    # Independent pairs: a 100-shingle text and its prefix of 85, 84, 80 or 79 shingles.
    for size in (85, 84, 80, 79):
        words = generate_text(("cut", size), 104).split()
        texts += [" ".join(words), " ".join(words[: size + 4])]
    texts += [
        f"{generate_text('footer', 80)} {generate_text(('page', size), size)}"
        for size in range(1, 40)
    ]
    texts += [
        "one two",
        "ONE  two",
        "one two three",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts += [
        replace_words(
            get_texts_by_id(EDGE_CASE_DOCUMENTS)[LONG], range(0, 160_000, 200), "long"
        )
    ]
    random.Random(0).shuffle(texts)
    return [*(make_document(*pair) for pair in enumerate(texts)), *EDGE_CASE_DOCUMENTS]


def brute_force_near_dedup(texts_by_id, threshold):
    shingle_sets = {}
    for doc_id, words in zip(texts_by_id, map(words_of, texts_by_id.values())):
        starts = range(max(len(words) - 4, bool(words)))
        shingle_sets[doc_id] = {" ".join(words[start : start + 5]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        ):
            if components[a] is not components[b]:
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    return [
        (i, len(shingle_sets[i]), min(components[i]), i == min(components[i]))
        for i in sorted(shingle_sets)
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_clusters_match_brute_force(spark, threshold):
    result_df = find_near_duplicates(
        create_documents_df(spark, rows := build_corpus()), threshold
    )
    assert collect_sorted_rows(result_df) == brute_force_near_dedup(
        get_texts_by_id(rows), threshold
    )


def test_dense_group_of_variants_avoids_all_pairs_comparison(spark):
    texts = [ORIGINAL, *(variant(i, 6) for i in range(1_500))]
    shingle_sets = [
        row.view(np.int64) for row in build_shingle_sets(pa.array(texts), 5).rows()
    ]
    is_similar = [
        np.isin(row, shingle_sets[0]).sum() / len(np.union1d(row, shingle_sets[0]))
        >= 0.8
        for row in shingle_sets
    ]
    components = [0 if similar else i for i, similar in enumerate(is_similar)]
    table = pa.table(
        {
            "doc_id": range(len(shingle_sets)),
            "component_id": components,
            "shingles": shingle_sets,
        }
    )

    assert 300 < sum(is_similar) < 1_200
    assert all_candidate_pairs(spark, table).count() < 1_500


def test_prefix_filter_has_no_false_negatives_across_components(spark):
    rng = random.Random(0)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(150)]
    components = [i % 40 for i in range(150)]
    table = pa.table(
        {"doc_id": range(150), "component_id": components, "shingles": shingle_sets}
    )
    candidate_pairs = collect_sorted_rows(all_candidate_pairs(spark, table))

    expected_edges = {
        (a, b)
        for a, b in combinations(range(150), 2)
        if components[a] != components[b]
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert len(expected_edges) > 100 and expected_edges <= {
        tuple(sorted(pair)) for pair in candidate_pairs
    }


def test_variants_without_originals_are_clustered_exactly_in_two_passes(
    spark, monkeypatch
):
    """Variants of the first original mostly form one cluster; those of the second stay separate."""
    pass_results = []

    def spy_on_candidates(sets, threshold):
        pass_results.append(candidates_across_components(sets, threshold))
        return pass_results[-1]

    monkeypatch.setattr(crowds, "TILE_SETS", 16)
    monkeypatch.setattr(near_dedup, "candidates_across_components", spy_on_candidates)
    rows = [
        make_document(*pair)
        for pair in enumerate(
            make_near_duplicates(3, 700) + make_near_duplicates(4, 200)
        )
    ]
    result_df = find_near_duplicates(create_documents_df(spark, rows), 0.85)

    assert collect_sorted_rows(result_df) == brute_force_near_dedup(
        get_texts_by_id(rows), 0.85
    )
    assert len(pass_results) == 2


def test_partial_tiling_connects_most_of_dense_group_without_materializing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "TILE_SETS", 64)
    shingle_sets = [
        row.view(np.int64)
        for row in build_shingle_sets(
            pa.array(make_near_duplicates(3, 2_000)), 5
        ).rows()
    ]
    table = pa.table(
        {"doc_id": range(2_000), "component_id": range(2_000), "shingles": shingle_sets}
    )
    sets_df = spark.createDataFrame(table)
    threshold = Fraction(17, 20)
    candidates = candidates_across_components(sets_df, threshold)
    edges_df, is_complete = crowds.find_dense_group_edges(
        candidates.crowded, sets_df, threshold, breadth=4
    )

    _, roots = find_component_roots(np.array(collect_sorted_rows(edges_df)).T)
    assert not is_complete and np.bincount(roots).max() > 1_500
    assert candidates.pairs.count() + edges_df.count() < MAX_PROBES_PER_SHINGLE * 2_000


@pytest.mark.parametrize("counts", [(0, 3), (3, 0), (1, 1), (90, 70)])
def test_intersection_counts_include_frequent_and_rare_values(counts):
    rng = random.Random(0)
    left_sets, right_sets = (
        [
            {*rng.sample(range(1_500), 400), *rng.sample(range(-9_000, 0), 90)}
            for _ in range(count)
        ]
        for count in counts
    )
    arrays = (
        pa.chunked_array([sets], pa.list_(pa.int64()))
        for sets in (left_sets, right_sets)
    )
    intersection_sizes = crowds.count_intersections(*map(Ragged.from_arrow, arrays))
    assert intersection_sizes.tolist() == [
        [len(left & right) for right in right_sets] for left in left_sets
    ]


def test_merged_sketches_equal_sketch_of_union():
    small = random_set(0, 3)
    large = random_set(1, 5_000)
    small_sketch, large_sketch, union_sketch, empty_sketch = build_sketches(
        small, large, np.union1d(small, large), small[:0]
    )
    assert (setsketch.merge(small_sketch, large_sketch) == union_sketch).all()
    assert (setsketch.merge(small_sketch, empty_sketch) == small_sketch).all()


@pytest.mark.parametrize(
    ("shared", "own"), [(17, (1, 2)), (850, (150, 0)), (400, (200, 200))]
)
def test_joint_likelihood_estimates_jaccard_similarity(shared, own):
    unions = [random_set(seed, shared + sum(own)) for seed in range(200)]
    left_sketches = build_sketches(*(union[: shared + own[0]] for union in unions))
    right_sketches = build_sketches(*(union[own[0] :] for union in unions))
    sizes = tuple(np.full(200, shared + count) for count in own)
    likelihood = setsketch.JointLikelihood(left_sketches, right_sketches, sizes)
    true_jaccard = shared / len(unions[0])

    assert likelihood.estimate().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert likelihood.estimate().std() < 0.04
    assert (likelihood.may_reach(0.85, 1e-5) == (true_jaccard >= 0.85)).all()

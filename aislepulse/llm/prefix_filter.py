"""Exact candidate generation by prefix filtering, for similar sets too numerous to compare pairwise.

Shingles are ordered by increasing frequency. Two sets can overlap only from their first shared
shingle onward, which bounds their similarity (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). A copy with many unique edits is therefore pruned before pairing.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, row_number, struct

from aislepulse.llm.frames import salted_join
from aislepulse.operators.relational import null_safe_join, stack
from aislepulse.scratch import materialize

# A shingle probed by more sets than this is treated as a hot key. Does not affect results.
MAX_PROBES_PER_SHINGLE = 32


class Candidates(NamedTuple):
    """Candidate matches: any two sets that may be similar are in `pairs` or share a hot shingle.

    `pairs` has `doc_id` and `partner_id` and may contain duplicates. `crowded` holds the entries
    for hot shingles, with `shingle`, `doc_id`, the set's `size` and `seeks` (whether the entry is a
    probe). It is None if there are no hot shingles.
    """

    pairs: DataFrame
    crowded: DataFrame | None


def candidates_across_components(
    sets: DataFrame, threshold: Fraction, few_seekers: int = MAX_PROBES_PER_SHINGLE
) -> Candidates:
    """Find sets in different components whose similarity may reach the threshold.

    `sets` has `doc_id`, `component_id` and `shingles`. Sets in smaller components probe for matches
    in larger ones, so sets in the largest component are never paired with each other. Each shingle
    of a set produces at most `few_seekers` pairs with that set as the partner.
    """
    component_sizes = materialize(sets.groupBy("component_id").count())
    with_component_size = salted_join(
        sets, component_sizes, "component_id", "count", "doc_id"
    )
    ranks = with_component_size.select(
        "doc_id", struct("count", "component_id").alias("rank")
    )
    prefix_entries = materialize(
        _extract_prefixes(sets, threshold).join(ranks, "doc_id")
    )

    partners = prefix_entries.select(
        "shingle",
        col("doc_id").alias("partner_id"),
        *(col(name).alias(f"partner_{name}") for name in ("size", "reach", "rank")),
    )
    is_candidate = (
        (col("partner_size") <= col("reach"))
        & (col("size") <= col("partner_reach"))
        & (col("rank") < col("partner_rank"))
    )
    # Join each entry to one summary row per partner size. It is a probe only if some size may match.
    summaries = partners.groupBy("shingle", "partner_size").agg(
        F.max("partner_reach").alias("partner_reach"),
        F.max("partner_rank").alias("partner_rank"),
    )
    matched_entries = null_safe_join(prefix_entries, summaries, ["shingle"]).where(
        is_candidate
    )
    probes = materialize(matched_entries.select(*prefix_entries.columns).distinct())
    hot_shingles = materialize(
        probes.groupBy("shingle").count().where(col("count") > few_seekers)
    )

    non_hot_probes = null_safe_join(probes, hot_shingles, ["shingle"], "anti")
    pairs = (
        null_safe_join(partners, non_hot_probes, ["shingle"])
        .where(is_candidate)
        .select("doc_id", "partner_id")
    )
    if hot_shingles.isEmpty():
        return Candidates(pairs, None)
    flagged_entries = stack(
        prefix_entries, probes.withColumn("seeks", lit(True))
    ).fillna(False, "seeks")
    return Candidates(
        pairs,
        null_safe_join(
            flagged_entries.drop("reach", "rank"), hot_shingles, ["shingle"], "semi"
        ),
    )


def _extract_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that can be the first it shares with a similar set.

    `reach` is the largest partner size for which the remaining shingles can meet the threshold.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size = F.size("shingles").cast("long").alias("size")
    entries = sets.select("doc_id", size, "shingles").select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        entries.groupBy("shingle").count().where(col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    return (
        salted_join(entries, shared_shingles, "shingle", "count", "doc_id")
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .withColumn(
            "reach",
            expr(f"remaining * {numerator + denominator} div {numerator} - size"),
        )
        .where(col("reach") * denominator >= col("size") * numerator)
        .select("doc_id", "shingle", "size", "reach")
    )

"""A user's candidate scores are summed without a shuffle, unless too many for one task."""

import re

from aislepulse.learning import recommendations
from aislepulse.learning.recommendations import Recommender
from aislepulse.scratch import materialize
from aislepulse.sources import tables
from tests.support import get_executed_plan, collect_sorted_rows


def test_score_aggregation_avoids_shuffle_and_matches_skew_path(
    spark, awkward_dir, monkeypatch
):
    recommender = Recommender(tables.lake_events(spark, awkward_dir))
    plans = []

    def spy_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    with monkeypatch.context() as patch:
        patch.setattr(recommendations, "materialize", spy_materialize)
        recs = collect_sorted_rows(recommender.recommend())

    agg_pattern = r"HashAggregate\(keys=\[user_id#\d+, product_id#\d+\], functions=\["
    assert re.search(rf"{agg_pattern}sum.*\n.*{agg_pattern}partial_sum", "".join(plans))
    assert any(affinity > 0 for *_, affinity in recs)
    assert collect_sorted_rows(recommender.recommend(crowd=0)) == recs

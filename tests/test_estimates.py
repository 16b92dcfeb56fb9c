"""Tests that approximate aggregates stay within tolerance of the exact values."""

import pytest

from aislepulse.plans import estimates, estimates_sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            estimates.approx_daily_users, estimates_sql.DAILY_USERS, id="daily"
        ),
        pytest.param(
            estimates.approx_weekly_reach, estimates_sql.WEEKLY_REACH, id="weekly"
        ),
    ],
)
def test_user_counts_are_within_five_percent(spark, data_dir, query, statement):
    exact = {
        row[:2]: row[2] for row in collect_sorted_rows(run_sql(data_dir, statement))
    }
    estimated = collect_sorted_rows(query(spark, data_dir))
    assert [row[:2] for row in estimated] == list(exact)
    assert {row[:2]: row[2] for row in estimated} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    totals = dict(collect_sorted_rows(run_sql(data_dir, estimates_sql.USER_TOTALS)))
    estimated = collect_sorted_rows(estimates.approx_score_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (category, p) for category in totals for p in (50, 90, 99)
    ]
    for category, percentile, n_users, score in estimated:
        scores = totals[category]
        assert n_users == len(scores) and score in scores
        assert (
            sum(other < score for other in scores)
            <= (percentile + 0.5) / 100 * n_users + 1
        )
        assert (
            sum(other <= score for other in scores)
            >= (percentile - 0.5) / 100 * n_users - 1
        )

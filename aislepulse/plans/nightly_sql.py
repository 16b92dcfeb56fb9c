"""DuckDB reference SQL for the nightly queries."""

from aislepulse.plans.common_sql import (
    AS_OF,
    DATED_EVENTS,
    PREFERENCES,
    DAILY_PRODUCT_SCORES,
)

_NIGHTLY_WRITES = f"""{PREFERENCES}, {DAILY_PRODUCT_SCORES},
writes AS (
    SELECT 'history' AS store, user_id AS store_key, user_id AS member_id, category_code,
           final_score AS score, run_date
    FROM preferences
    UNION ALL
    SELECT 'yesterday', category_code, product_id, category_code, score, event_day + 1
    FROM product_days
)"""

NIGHTLY_ENTRIES = f"""
WITH {_NIGHTLY_WRITES}
SELECT store, member_id, category_code, score FROM writes WHERE run_date = '2024-03-02'
"""

RUN_STATES = f"""
WITH {DATED_EVENTS}
SELECT run_date,
       CASE WHEN modified_at NOTNULL THEN 'ready'
            WHEN (SELECT max(event_time) FROM dated) >= run_date + INTERVAL '1 day 10 minutes'
            THEN 'marker_missing' ELSE 'open' END AS state,
       modified_at AS marked_at,
       (SELECT count(*) FROM dated WHERE run_date - event_day BETWEEN 1 AND 3) AS input_rows
FROM (SELECT DATE '2024-02-05' + range::INT AS run_date FROM range(28))
LEFT JOIN status_objects ON object_key = 'status/streaming_done_' || run_date || '.done'
"""


def _build_stores_sql(states: str) -> str:
    return f"""
WITH {_NIGHTLY_WRITES},
done AS (
    SELECT *, run_date - lag(run_date) OVER (PARTITION BY store, store_key ORDER BY run_date) AS gap
    FROM writes
    WHERE run_date <= '2024-03-02'
      AND run_date IN (SELECT run_date FROM ({RUN_STATES}) WHERE state IN ({states}))
)
SELECT store, member_id, category_code, score, run_date FROM done
WINDOW same_key AS (PARTITION BY store, store_key)
QUALIFY max(run_date) OVER same_key >= '2024-03-01'
    AND run_date >= max(run_date) FILTER (coalesce(gap, 2) >= 2) OVER same_key
    AND run_date = max(run_date) OVER (PARTITION BY store, member_id, category_code)
"""


BACKFILLED_STORES = _build_stores_sql("'ready'")

RECOVERED_NIGHTLY_RUNS = f"""
SELECT later.*, earlier.store ISNULL AS recovered
FROM ({_build_stores_sql("'ready', 'marker_missing'")}) later LEFT JOIN ({BACKFILLED_STORES}) earlier
  ON later.member_id IS NOT DISTINCT FROM earlier.member_id AND later.store = earlier.store
 AND later.category_code = earlier.category_code AND later.run_date = earlier.run_date
"""

DECAYED_PREFERENCES = f"""
WITH {DATED_EVENTS}
SELECT user_id, category_code,
       sum(if(event_day = '2024-03-01', event_weight, 0))::BIGINT AS score_1,
       sum(if(event_day = '2024-02-29', event_weight, 0))::BIGINT AS score_2,
       sum(if(event_day = '2024-02-28', event_weight, 0))::BIGINT AS score_3,
       (score_1 + 0.7 * score_2 + 0.4 * score_3)::DOUBLE AS final_score
FROM dated WHERE event_day BETWEEN '2024-02-28' AND '2024-03-01'
GROUP BY user_id, category_code
"""

PRODUCT_RANKS = f"""
WITH {DATED_EVENTS}, {DAILY_PRODUCT_SCORES}
SELECT category_code, product_id, score AS daily_score,
       row_number() OVER (PARTITION BY category_code
                          ORDER BY score DESC, product_id DESC NULLS FIRST) AS position
FROM product_days WHERE event_day = '2024-03-01'
"""

PREFERENCE_SNAPSHOTS = f"WITH {PREFERENCES} SELECT * FROM preferences"


def _build_upsert_sql(
    target_table: str, key_column: str, member_column: str, updates_sql: str
) -> str:
    return f"""
WITH {PREFERENCES}, {DAILY_PRODUCT_SCORES},
versions AS (
    SELECT *, false AS is_fresh FROM {target_table}
    QUALIFY max(written_at) OVER (PARTITION BY {key_column}) > {AS_OF} - INTERVAL 48 HOURS
    UNION ALL
    SELECT *, {AS_OF}, true FROM ({updates_sql})
), entries AS (
    SELECT * EXCLUDE (is_fresh) FROM versions
    QUALIFY is_fresh = max(is_fresh) OVER (PARTITION BY {key_column}, {member_column})
)
SELECT *, max(written_at) OVER (PARTITION BY {key_column}) + INTERVAL 48 HOURS AS expires_at FROM entries
"""


UPSERTED_USER_HISTORY = _build_upsert_sql(
    "user_history_store",
    "user_id",
    "category_code",
    "SELECT user_id, category_code, final_score FROM preferences WHERE run_date = '2024-03-02'",
)

UPSERTED_PRODUCT_RANKS = _build_upsert_sql(
    "product_rank_store",
    "category_code",
    "product_id",
    "SELECT category_code, product_id, score FROM product_days WHERE event_day = '2024-03-01'",
)

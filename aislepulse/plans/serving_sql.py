"""DuckDB reference SQL for the serving queries."""

from aislepulse.plans.common_sql import (
    AS_OF,
    MESSAGE_EVENTS,
    build_top_categories_sql,
    build_top_products_sql,
)


def _live(log_table: str, key_col: str, member_col: str, score_col: str) -> str:
    return f"""
SELECT {key_col}, {member_col}, {score_col}, written_at,
       max(written_at) OVER same_key + INTERVAL 24 HOURS AS expires_at
FROM (
    SELECT *, written_at < lag(written_at) OVER (PARTITION BY {key_col} ORDER BY written_at)
                           + INTERVAL 24 HOURS AS in_time
    FROM {log_table} WHERE written_at <= {AS_OF}
)
WINDOW same_key AS (PARTITION BY {key_col})
QUALIFY expires_at > {AS_OF}
    AND written_at >= max(written_at) FILTER (in_time IS NOT TRUE) OVER same_key
    AND row_number() OVER (PARTITION BY {key_col}, {member_col}
                           ORDER BY written_at DESC, batch_id DESC, {score_col} DESC) = 1"""


LIVE_USER_SCORES = _live("user_score_log", "user_id", "category_code", "total_score")

MERGED_PREFERENCES = f"""
WITH today AS ({LIVE_USER_SCORES}),
history AS (
    SELECT * FROM user_history_store WHERE written_at <= {AS_OF}
    QUALIFY max(written_at) OVER (PARTITION BY user_id) > {AS_OF} - INTERVAL 48 HOURS
)
SELECT coalesce(h.user_id, t.user_id) AS user_id,
       coalesce(h.category_code, t.category_code) AS category_code,
       trunc(final_score)::BIGINT AS history_score, total_score AS today_score,
       coalesce(history_score, 0) + coalesce(today_score, 0) AS score
FROM history h FULL JOIN today t
  ON h.user_id IS NOT DISTINCT FROM t.user_id AND h.category_code = t.category_code
"""

USER_TOP_CATEGORIES = build_top_categories_sql(f"({MERGED_PREFERENCES})")

PREFERENCE_SHARES = f"""
SELECT *, score / sum(score) OVER (PARTITION BY user_id) AS share
FROM ({USER_TOP_CATEGORIES}) WHERE score > 0
"""

CATEGORY_TOP_PRODUCTS = f"""
WITH live AS ({_live("product_score_log", "category_code", "product_id", "pop_score")})
{build_top_products_sql("(SELECT *, pop_score AS score FROM live)")}
"""

YESTERDAY_TOP_PRODUCTS = f"""
WITH live AS (
    SELECT *, daily_score AS score FROM product_rank_store WHERE written_at <= {AS_OF}
    QUALIFY max(written_at) OVER (PARTITION BY category_code) > {AS_OF} - INTERVAL 48 HOURS
)
{build_top_products_sql("live", shown="score, written_at")}
"""

PUBLISHED_ANSWERS = f"""
WITH ranked (request, lookup_key, position, member, score) AS (
    SELECT 'preference', * FROM ({USER_TOP_CATEGORIES})
    UNION ALL SELECT 'rank', * FROM ({CATEGORY_TOP_PRODUCTS})
), writes (request, lookup_key, written_at, lifetime) AS (
    SELECT 'preference', user_id, written_at, 24 FROM user_score_log
    UNION ALL SELECT 'preference', user_id, written_at, 48 FROM user_history_store
    UNION ALL SELECT 'rank', category_code, written_at, 24 FROM product_score_log
), live AS (
    SELECT request, lookup_key, max(written_at) + to_hours(lifetime) AS expires_at
    FROM writes WHERE written_at <= {AS_OF}
    GROUP BY request, lookup_key, lifetime HAVING expires_at > {AS_OF}
)
SELECT request, lookup_key, list(member ORDER BY position) AS members,
       list(score ORDER BY position) AS scores, valid_until
FROM ranked
NATURAL JOIN (SELECT request, lookup_key, min(expires_at) AS valid_until FROM live GROUP BY ALL)
GROUP BY ALL
"""

CATEGORY_MENU = f"""
WITH moments AS (SELECT unnest([{AS_OF}, {AS_OF} + INTERVAL 48 HOURS]) AS as_of),
live AS (
    SELECT DISTINCT as_of, category_code FROM moments JOIN product_score_log
      ON written_at <= as_of AND written_at > as_of - INTERVAL 24 HOURS
)
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY category_code)::INT AS position,
       category_code
FROM live
UNION ALL
SELECT as_of, unnest([1, 2]), unnest(['electronics', 'appliances'])
FROM moments ANTI JOIN live USING (as_of)
"""

LATEST_PRODUCT_SCORES = """
SELECT *, count(DISTINCT (written_at, batch_id)) OVER pair AS writes FROM product_score_log
WINDOW pair AS (PARTITION BY category_code, product_id)
QUALIFY row_number() OVER (
    pair ORDER BY written_at DESC, batch_id DESC, pop_score DESC, event_time DESC NULLS LAST) = 1
"""

PRODUCT_SCORE_CHANGES = f"""
WITH {MESSAGE_EVENTS}
SELECT DISTINCT trigger_at, category_code, product_id,
       (sum(event_weight) OVER so_far)::BIGINT AS pop_score,
       max(event_time) OVER so_far AS event_time
FROM (SELECT *, date_trunc('minute', received_at) + INTERVAL 1 MINUTE AS trigger_at
      FROM message_events)
WINDOW so_far AS (PARTITION BY category_code, product_id ORDER BY trigger_at)
"""

KEY_EXPIRIES = f"""
WITH writes (store, store_key, written_at, lifetime) AS (
    SELECT 'user_today', user_id, written_at, 24 FROM user_score_log
    UNION ALL SELECT 'product_today', category_code, written_at, 24 FROM product_score_log
    UNION ALL SELECT 'user_history', user_id, written_at, 48 FROM user_history_store
    UNION ALL SELECT 'product_yesterday', category_code, written_at, 48 FROM product_rank_store
)
SELECT store, store_key, max(written_at) AS last_write,
       last_write + to_hours(lifetime) AS expires_at, expires_at > {AS_OF} AS alive
FROM writes WHERE written_at <= {AS_OF} GROUP BY store, store_key, lifetime
"""

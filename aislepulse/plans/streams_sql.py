"""DuckDB reference SQL for the streaming jobs' output once all input has been processed."""

from aislepulse.plans.common_sql import (
    DATED_EVENTS,
    MESSAGE_EVENTS,
    PREFERENCES,
    build_top_categories_sql,
    build_top_products_sql,
)

_ON_TIME_EVENTS = f"""{MESSAGE_EVENTS},
punctual AS (
    SELECT *, event_time::DATE AS event_day FROM message_events
    WHERE event_time > received_at - INTERVAL 10 MINUTES
      AND event_time < received_at + INTERVAL 10 MINUTES
)"""

# Candidate rows for the refined table. It must contain one row per event that has an on-time copy.
REFINED_EVENTS_WITH_DUPLICATES = f"""
WITH {MESSAGE_EVENTS}
SELECT * EXCLUDE (partition_id, msg_offset, received_at),
       event_time + INTERVAL 10 MINUTES <= max(event_time) OVER (ORDER BY received_at) AS is_late
FROM message_events
"""

USER_SCORES = f"""
WITH {MESSAGE_EVENTS}
SELECT user_id, category_code, sum(event_weight)::BIGINT AS total_score,
       max(event_time) AS event_time
FROM message_events GROUP BY ALL
"""

PRODUCT_SCORES = f"""
WITH {MESSAGE_EVENTS}
SELECT category_code, product_id, sum(event_weight)::BIGINT AS pop_score,
       max(event_time) AS event_time
FROM message_events GROUP BY ALL
"""

DAY_MARKERS = f"""
WITH {MESSAGE_EVENTS}
SELECT DISTINCT event_time::DATE - 1 AS closed_day,
       'status/streaming_done_' || closed_day || '.done' AS object_key
FROM message_events WHERE hour(event_time) > 0 OR minute(event_time) >= 10
"""

STREAMED_TOP_CATEGORIES = f"""
WITH {MESSAGE_EVENTS}, {PREFERENCES},
parts AS (
    SELECT user_id, category_code, event_weight AS part FROM message_events
    UNION ALL
    SELECT user_id, category_code, trunc(final_score) FROM preferences WHERE run_date = '2024-03-02'
), totals AS (SELECT user_id, category_code, sum(part)::BIGINT AS score FROM parts GROUP BY ALL)
{build_top_categories_sql("totals")}
"""

DAILY_USER_SCORES = f"""
WITH {_ON_TIME_EVENTS}
SELECT event_day, user_id, category_code, sum(event_weight)::BIGINT AS total_score,
       max(event_time) AS event_time
FROM punctual GROUP BY ALL
"""

DAILY_TOP_PRODUCTS = f"""
WITH {_ON_TIME_EVENTS},
totals AS (
    SELECT event_day, category_code, product_id, sum(event_weight)::BIGINT AS score
    FROM punctual WHERE product_id <> '' GROUP BY ALL
)
{build_top_products_sql("totals", "event_day, category_code")}
"""

CATEGORY_TRENDS = f"""
WITH {_ON_TIME_EVENTS}
SELECT time_bucket(INTERVAL 10 MINUTES, event_time) - to_minutes(10 * steps) AS window_start,
       category_code, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(event_weight)::BIGINT AS score
FROM (SELECT *, unnest(range(6)) AS steps FROM punctual) GROUP BY ALL
"""

USER_VISITS = f"""
WITH {_ON_TIME_EVENTS},
paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                           + INTERVAL 30 MINUTES AS after_pause
    FROM punctual WHERE user_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM paused
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       sum(event_weight)::BIGINT AS score
FROM numbered GROUP BY user_id, visit
"""

CART_CONVERSIONS = f"""
WITH {_ON_TIME_EVENTS}
SELECT c.user_id, c.product_id, c.event_time AS carted_at, min(p.event_time) AS purchased_at,
       count(p.event_time) > 0 AS converted
FROM punctual c LEFT JOIN (SELECT * FROM punctual WHERE event_type = 'purchase') p
  ON p.user_id = c.user_id AND p.product_id = c.product_id
 AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 60 MINUTES
WHERE c.event_type = 'cart' AND c.user_id <> '' AND c.product_id <> ''
GROUP BY ALL
"""

EXPIRING_USER_SCORES = f"""
WITH {MESSAGE_EVENTS},
spaced AS (
    SELECT *, received_at < lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at)
                            + INTERVAL 24 HOURS AS in_time
    FROM message_events
), remembered AS (
    SELECT *, max(received_at) OVER same_user + INTERVAL 24 HOURS AS expires_at FROM spaced
    WINDOW same_user AS (PARTITION BY user_id)
    QUALIFY received_at >= max(received_at) FILTER (in_time IS NOT TRUE) OVER same_user
        AND expires_at > max(received_at) OVER ()
)
SELECT user_id, category_code, sum(event_weight)::BIGINT AS total_score, expires_at
FROM remembered GROUP BY ALL
"""

DAILY_PRODUCT_TOTALS = f"""
WITH {DATED_EVENTS}
SELECT event_day, category_code, product_id, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(event_weight)::BIGINT AS daily_score
FROM dated GROUP BY ALL
"""

NIGHTLY_RUNS_DURING_STREAMING = f"""
WITH {_ON_TIME_EVENTS},
closed AS (
    SELECT DISTINCT event_day - 1 AS run_date FROM punctual
    WHERE hour(event_time) > 0 OR minute(event_time) >= 10
), lake AS (
    SELECT event_time::DATE AS event_day, user_id, product_id, category_code, event_weight
    FROM lake_events
    UNION ALL
    SELECT event_day, user_id, product_id, category_code, event_weight FROM punctual
    QUALIFY row_number() OVER (PARTITION BY user_id, event_time, product_id, event_type
                               ORDER BY received_at, partition_id, msg_offset) = 1
), parts (run_date, store, member_id, category_code, tenths) AS (
    SELECT event_day + unnest([1, 2, 3]), 'history', user_id, category_code,
           event_weight::BIGINT * unnest([10, 7, 4])
    FROM lake
    UNION ALL
    SELECT event_day + 1, 'yesterday', product_id, category_code, event_weight::BIGINT * 10
    FROM lake
    UNION ALL SELECT event_day, 'lake', NULL, category_code, 10 FROM lake
)
SELECT run_date, store, member_id, category_code, sum(tenths)::DOUBLE / 10 AS score
FROM parts SEMI JOIN closed USING (run_date) GROUP BY ALL
"""

SCORES_FROM_LAKE = f"""
WITH {MESSAGE_EVENTS},
counted AS (
    SELECT user_id, product_id, category_code, event_time, event_weight, true AS in_lake
    FROM lake_events
    UNION ALL
    SELECT m.user_id, m.product_id, m.category_code, m.event_time, m.event_weight, false
    FROM message_events m ANTI JOIN lake_events l
      ON m.event_time = l.event_time AND m.user_id IS NOT DISTINCT FROM l.user_id
     AND m.product_id IS NOT DISTINCT FROM l.product_id
     AND m.event_type IS NOT DISTINCT FROM l.event_type
)
SELECT store, member_id, category_code, sum(if(in_lake, event_weight, 0))::BIGINT AS lake_score,
       sum(event_weight)::BIGINT AS score, max(event_time) AS event_time
FROM (
    SELECT *, unnest(['user', 'product']) AS store, unnest([user_id, product_id]) AS member_id
    FROM counted
)
GROUP BY ALL
"""

_NEWEST_FIRST = (
    "ORDER BY event_time DESC, received_at DESC, partition_id DESC, msg_offset DESC"
)

PRODUCT_CATALOG = rf"""
WITH {MESSAGE_EVENTS},
priced AS (
    SELECT *, CASE WHEN regexp_full_match(price, '[0-9]{{1,12}}(\.[0-9][0-9]?)?')
                   THEN (price::DECIMAL(18, 2) * 100)::BIGINT END AS cents
    FROM parsed WHERE event_time NOTNULL AND product_id <> ''
)
SELECT product_id, any_value(nullif(category_id, '') {_NEWEST_FIRST}) AS category_id,
       any_value(nullif(category_code, '') {_NEWEST_FIRST}) AS category_path,
       any_value(nullif(brand, '') {_NEWEST_FIRST}) AS brand,
       any_value(cents {_NEWEST_FIRST}) AS price_cents,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM priced GROUP BY product_id
"""

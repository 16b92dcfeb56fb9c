"""DuckDB reference SQL for the data quality queries."""

from aislepulse.plans.common_sql import (
    DATED_EVENTS,
    DEDUPLICATED_EVENTS,
    MESSAGE_EVENTS,
    WEIGHT,
    build_top_products_sql,
)

DAILY_PROFILE = """
SELECT event_day, count(*) AS row_count,
       count(*) - count(DISTINCT (user_id, event_time, product_id, event_type)) AS repeated_rows,
       count(*) FILTER (coalesce(user_id, '') = '') AS no_user,
       count(*) FILTER (coalesce(product_id, '') = '') AS no_product,
       count(*) FILTER (coalesce(user_session, '') = '') AS no_session,
       count(*) FILTER (coalesce(event_type, '')
                        NOT IN ('view', 'cart', 'purchase', 'remove_from_cart')) AS unknown_type,
       count(*) FILTER (category_code = 'accessories') AS default_category,
       max(if(user_id <> '', user_rows, 0)) AS top_user_rows
FROM (SELECT *, event_time::DATE AS event_day,
             count(*) OVER (PARTITION BY event_time::DATE, user_id) AS user_rows
      FROM lake_events)
GROUP BY event_day
"""

BOT_DAYS = f"""
WITH {DATED_EVENTS},
paced AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, event_day ORDER BY epoch_us(event_time)
                             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute
    FROM dated WHERE user_id <> ''
)
SELECT user_id, event_day, count(*) AS events, max(in_minute) AS peak_minute,
       count(DISTINCT nullif(product_id, '')) AS products, sum(event_weight)::BIGINT AS score
FROM paced GROUP BY ALL HAVING events >= 200 OR peak_minute >= 30
"""

TOP_PRODUCTS_EXCLUDING_BOTS = f"""
WITH robots AS ({BOT_DAYS}), {DATED_EVENTS},
totals AS (
    SELECT event_day, category_code, product_id,
           (sum(event_weight) FILTER (robots.events ISNULL))::BIGINT AS score,
           sum(if(robots.events NOTNULL, event_weight, 0))::BIGINT AS robot_score
    FROM dated LEFT JOIN robots USING (user_id, event_day)
    WHERE product_id <> '' GROUP BY ALL HAVING count(robots.events) < count(*)
)
SELECT * FROM ({build_top_products_sql("totals", "event_day, category_code")}) NATURAL JOIN totals
"""

WATERMARK_LOSSES = f"""
WITH {MESSAGE_EVENTS},
best_copies AS (
    SELECT event_weight, min(epoch_us(newest_time) - epoch_us(event_time)) // 60000000 AS behind
    FROM (SELECT *, max(event_time) OVER (ORDER BY received_at) AS newest_time FROM message_events)
    WHERE event_time NOTNULL GROUP BY user_id, event_time, product_id, event_type, event_weight
)
SELECT allowance_minutes, count(*) FILTER (behind >= allowance_minutes) AS events_at_risk,
       events_at_risk / count(*) AS share_at_risk,
       sum(if(behind >= allowance_minutes, event_weight, 0))::BIGINT AS score_at_risk
FROM (SELECT *, unnest([1, 5, 10, 30, 60, 360, 1440]) AS allowance_minutes FROM best_copies)
GROUP BY allowance_minutes
"""

PARTITION_HEALTH = f"""
WITH {MESSAGE_EVENTS}
SELECT partition_id, count(*) AS messages, sum(coalesce(step, 1) - 1)::BIGINT AS missing_offsets,
       count(*) - count(event_time) AS untimed,
       count(*) FILTER (received_at - event_time >= INTERVAL 10 MINUTES) AS delayed,
       max(received_at) AS last_received_at
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset)
                  AS step
    FROM message_events
)
GROUP BY partition_id
"""

STREAM_RUNS = """
WITH writes (log, id, category_code, score, batch_id, written_at) AS (
    SELECT 'user', user_id, category_code, total_score, batch_id, written_at FROM user_score_log
    UNION ALL
    SELECT 'product', product_id, category_code, pop_score, batch_id, written_at
    FROM product_score_log
), triggers AS (
    SELECT log, written_at, batch_id, count(*) AS size,
           size - count(DISTINCT (id, category_code)) AS repeats,
           list_sort(list(DISTINCT (id, category_code, score))) AS totals
    FROM writes GROUP BY log, written_at, batch_id
), compared AS (
    SELECT *, batch_id < lag(batch_id) OVER in_order
              OR batch_id = lag(batch_id) OVER in_order
              AND totals IS DISTINCT FROM lag(totals) OVER in_order AS restarts
    FROM triggers WINDOW in_order AS (PARTITION BY log ORDER BY written_at, batch_id)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (restarts) OVER (PARTITION BY log ORDER BY written_at, batch_id)
                  AS run
    FROM compared
)
SELECT log, run, min(written_at) AS first_write, max(written_at) AS last_write, count(*) AS batches,
       sum(size)::BIGINT AS row_count, sum(repeats)::BIGINT AS replayed_rows
FROM numbered GROUP BY ALL
"""

LATE_MESSAGES = f"""
WITH {MESSAGE_EVENTS},
compared AS (
    SELECT *, max(event_time) OVER (ORDER BY received_at) AS newest_time,
           (epoch_us(newest_time) - epoch_us(event_time)) // 1000000 AS seconds_behind
    FROM message_events WHERE event_time NOTNULL
)
SELECT partition_id, msg_offset, event_time, newest_time, seconds_behind,
       min(seconds_behind) OVER (PARTITION BY user_id, event_time, product_id, event_type) >= 600
           AS at_risk
FROM compared QUALIFY seconds_behind >= 600
"""

SCORE_INFLATION = f"""
WITH {DEDUPLICATED_EVENTS},
scores AS (
    SELECT category_code, product_id, sum(live)::BIGINT AS live_score,
           sum(clean)::BIGINT AS clean_score
    FROM (SELECT category_code, product_id, event_weight AS live, 0 AS clean FROM message_events
          UNION ALL SELECT category_code, product_id, 0, event_weight FROM first_copies)
    WHERE product_id <> '' GROUP BY ALL
)
SELECT *, row_number() OVER (category ORDER BY live_score DESC, product_id DESC) AS live_position,
       row_number() OVER (category ORDER BY clean_score DESC, product_id DESC) AS clean_position
FROM scores WINDOW category AS (PARTITION BY category_code)
QUALIFY live_score <> clean_score
"""

WEIGHT_CHANGES = f"""
SELECT event_time::DATE AS event_day, event_type, count(*) AS row_count,
       count(*) FILTER (event_weight <> {WEIGHT}) AS changed_rows,
       sum(event_weight)::BIGINT AS old_total, sum({WEIGHT})::BIGINT AS new_total
FROM lake_events GROUP BY ALL
"""

DUPLICATE_EVENTS = """
SELECT user_id, event_time, product_id, event_type, count(*) - 1 AS removed,
       count(DISTINCT (category_id, category_code, user_session, event_weight)) > 1 AS conflicting
FROM lake_events GROUP BY ALL HAVING removed > 0
"""

ANONYMISED_DAYS = """
WITH sightings AS (
    SELECT user_id, event_time AS seen_at FROM lake_events
    UNION ALL SELECT user_id, written_at FROM user_score_log
    UNION ALL SELECT user_id, written_at FROM user_history_store
), marked AS (
    SELECT *, coalesce(user_id, '') = '' OR user_id IN (
        SELECT user_id FROM sightings WHERE user_id NOTNULL AND seen_at > '2024-02-18 02:00:00+00'
    ) AS stays
    FROM lake_events
)
SELECT event_time::DATE AS event_day, category_code, count(*) AS row_count,
       count(*) FILTER (NOT stays) AS changed_rows,
       count(DISTINCT nullif(user_id, '')) FILTER (stays) AS users,
       count(DISTINCT nullif(user_session, '')) FILTER (stays) AS sessions,
       sum(event_weight)::BIGINT AS score
FROM marked GROUP BY ALL
"""

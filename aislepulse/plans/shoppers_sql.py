"""DuckDB reference SQL for the shopper queries."""

from aislepulse.plans.common_sql import (
    AS_OF,
    DATED_EVENTS,
    PREFERENCES,
    DAILY_PRODUCT_SCORES,
)

_CATEGORY_RANKS = f"""{PREFERENCES},
places AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, user_id
                                 ORDER BY final_score DESC, category_code)::INT AS place
    FROM preferences WHERE user_id <> ''
)"""

TOP_CATEGORY_CHANGES = f"""
WITH {_CATEGORY_RANKS}, favorites AS (SELECT * FROM places WHERE place = 1 AND final_score > 0)
SELECT b.run_date, a.category_code AS from_category, b.category_code AS to_category,
       count(*) AS users
FROM favorites a JOIN favorites b ON a.user_id = b.user_id AND a.run_date + 1 = b.run_date
WHERE a.category_code <> b.category_code GROUP BY ALL
"""

PERSONALIZED_RECOMMENDATIONS = f"""
WITH {_CATEGORY_RANKS}, {DAILY_PRODUCT_SCORES},
products AS (
    SELECT *, row_number() OVER (PARTITION BY category_code
                                 ORDER BY score DESC, product_id DESC)::INT AS product_position
    FROM product_days WHERE event_day = '2024-03-01' AND product_id <> '' AND score > 0
)
SELECT user_id, place AS category_position, product_position, category_code, product_id
FROM places JOIN products USING (category_code)
ANTI JOIN (SELECT user_id, product_id FROM dated
           WHERE event_type = 'purchase' AND event_day < '2024-03-02') USING (user_id, product_id)
WHERE run_date = '2024-03-02' AND final_score > 0 AND place <= 3 AND product_position <= 5
"""

CATEGORY_TOP_USERS = f"""
WITH {PREFERENCES}
SELECT category_code, user_id, final_score,
       rank() OVER (PARTITION BY category_code ORDER BY final_score DESC) AS user_rank,
       count(*) OVER (PARTITION BY category_code) AS interested
FROM preferences WHERE run_date = '2024-03-02' AND user_id <> '' AND final_score > 0
QUALIFY user_rank <= (interested + 9) // 10
"""

HIT_RATES = f"""
WITH {_CATEGORY_RANKS},
outcomes AS (
    SELECT event_day, count(place) > 0 AS has_list,
           min(place) FILTER (p.category_code = d.category_code) AS hit_place
    FROM dated d LEFT JOIN places p ON p.user_id = d.user_id AND run_date = event_day
    WHERE event_type = 'purchase' AND d.user_id <> ''
    GROUP BY event_day, d.user_id, d.category_code
)
SELECT event_day, count(*) AS cases, count(*) FILTER (has_list) AS covered,
       count(*) FILTER (hit_place = 1) AS hits_1, count(*) FILTER (hit_place <= 3) AS hits_3,
       hits_3 / nullif(covered, 0) AS hit_rate
FROM outcomes GROUP BY event_day
"""

WEEKLY_RETENTION = f"""
WITH {DATED_EVENTS},
weeks AS (
    SELECT *, date_trunc('week', min(event_day) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM dated WHERE user_id <> ''
), cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
SELECT cohort_week, ((event_day - cohort_week) // 7)::INT AS weeks_later, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_later, cohort_users
"""

ACCOUNT_GROUPS = """
WITH RECURSIVE users AS (
    SELECT user_id, sum(event_weight) AS score FROM lake_events WHERE user_id <> '' GROUP BY ALL
), members AS (
    SELECT DISTINCT user_session, user_id FROM lake_events
    WHERE user_id <> '' AND user_session <> ''
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM members a JOIN members b USING (user_session)
), reached AS (
    SELECT user_id, user_id AS origin FROM users
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(score) OVER (PARTITION BY group_id))::BIGINT AS group_score
FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY ALL) JOIN users USING (user_id)
"""

SESSION_SUMMARIES = f"""
WITH {DATED_EVENTS}
SELECT user_session, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT nullif(user_id, '')) AS users,
       count(DISTINCT nullif(product_id, '')) AS products, sum(event_weight)::BIGINT AS score,
       first(product_id ORDER BY event_time, product_id) FILTER (product_id <> '') AS entry_product
FROM dated WHERE user_session <> '' GROUP BY ALL
"""

CONVERSION_FUNNEL = f"""
WITH {DATED_EVENTS},
journeys AS (
    SELECT category_code, min(event_time) FILTER (event_type = 'view') AS viewed_at,
           list(event_time) FILTER (event_type = 'cart') AS carts,
           max(event_time) FILTER (event_type = 'purchase') AS bought_at
    FROM dated WHERE user_session <> '' AND product_id <> ''
    GROUP BY user_session, category_code, product_id
)
SELECT category_code, count(*) AS viewed, count(carted_at) AS carted,
       count(*) FILTER (bought_at >= carted_at) AS purchased, purchased / viewed AS conversion
FROM (SELECT *, list_min([cart FOR cart IN carts IF cart >= viewed_at]) AS carted_at FROM journeys)
WHERE viewed_at NOTNULL GROUP BY category_code
"""

ABANDONED_CARTS = f"""
SELECT user_id, product_id, carted_at,
       count(DISTINCT event_time) FILTER (event_type = 'view' AND event_time > carted_at)
           AS views_since
FROM (
    SELECT *, max(event_time) FILTER (event_type = 'cart')
                  OVER (PARTITION BY user_id, product_id) AS carted_at
    FROM lake_events WHERE event_time <= {AS_OF} AND user_id <> '' AND product_id <> ''
)
WHERE carted_at <= {AS_OF} - INTERVAL 24 HOURS AND event_time >= carted_at
GROUP BY ALL HAVING count(*) FILTER (event_type IN ('purchase', 'remove_from_cart')) = 0
"""

VIEWS_BEFORE_PURCHASES = f"""
WITH {DATED_EVENTS}
SELECT p.user_id, p.product_id, p.event_time AS purchased_at, count(DISTINCT v.event_time) AS views,
       min(v.event_time) AS first_view, max(v.event_time) AS last_view,
       (epoch_us(p.event_time) - epoch_us(first_view)) // 1000000 AS lag_seconds
FROM dated p LEFT JOIN (SELECT * FROM dated WHERE event_type = 'view') v
  ON v.user_id = p.user_id AND v.product_id = p.product_id
 AND v.event_time BETWEEN p.event_time - INTERVAL 72 HOURS AND p.event_time
WHERE p.event_type = 'purchase' AND p.user_id <> '' AND p.product_id <> ''
GROUP BY p.user_id, p.product_id, p.event_time
"""

CATEGORY_TRANSITIONS = f"""
WITH {DATED_EVENTS},
steps AS (
    SELECT category_code AS from_category,
           lead(category_code) OVER (PARTITION BY user_session ORDER BY event_time, category_code)
               AS to_category
    FROM (SELECT DISTINCT user_session, event_time, category_code FROM dated)
    WHERE user_session <> ''
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_category) AS share
FROM (SELECT *, count(*) AS moves FROM steps GROUP BY ALL)
"""

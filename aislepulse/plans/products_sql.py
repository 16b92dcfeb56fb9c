"""DuckDB reference SQL for the product queries."""

from aislepulse.plans.common_sql import (
    AS_OF,
    DATED_EVENTS,
    DECODED,
    MESSAGE_EVENTS,
    DAILY_PRODUCT_SCORES,
    WEIGHT,
    build_top_products_sql,
)

INFERRED_CATEGORIES = f"""
WITH {DECODED},
known AS (SELECT * FROM decoded WHERE product_id <> '' AND category_id <> ''),
tally AS (
    SELECT category_id, split_part(category_code, '.', 1) AS inferred_category,
           count(DISTINCT product_id) AS votes
    FROM known WHERE category_code <> '' GROUP BY ALL
), winners AS (
    SELECT *, (sum(votes) OVER (PARTITION BY category_id))::BIGINT AS all_votes FROM tally
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY votes DESC, inferred_category) = 1
)
SELECT DISTINCT product_id, category_id, inferred_category, coalesce(votes, 0) AS votes,
       coalesce(all_votes, 0) AS all_votes
FROM known LEFT JOIN winners USING (category_id) WHERE coalesce(category_code, '') = ''
"""

CATEGORY_TREE_SCORES = f"""
WITH {DECODED},
paths AS (
    SELECT *, string_split(coalesce(nullif(category_code, ''), 'accessories'), '.') AS segments
    FROM decoded
)
SELECT array_to_string(segments[:depth], '.') AS category_path, depth::INT AS depth,
       count(*) AS events, sum({WEIGHT})::BIGINT AS score,
       count(DISTINCT nullif(user_id, '')) AS users,
       count(DISTINCT nullif(product_id, '')) AS products
FROM (SELECT *, generate_subscripts(segments, 1) AS depth FROM paths) GROUP BY ALL
"""

BRAND_REVENUE = rf"""
WITH {MESSAGE_EVENTS},
purchases AS (
    SELECT e.event_time::DATE AS event_day, e.category_code, nullif(brand, '') AS brand,
           CASE WHEN regexp_full_match(price, '\d{{1,9}}(\.\d\d?)?')
                THEN price::DECIMAL(11, 2) * 100 END AS cents
    FROM message_events e JOIN parsed USING (partition_id, msg_offset, received_at)
    WHERE e.event_type = 'purchase' AND e.event_time NOTNULL
    QUALIFY row_number() OVER (PARTITION BY e.user_id, e.event_time, e.product_id
                               ORDER BY received_at, partition_id, msg_offset) = 1
)
SELECT event_day, category_code, brand, count(*) AS purchases, count(*) - count(cents) AS unpriced,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM purchases GROUP BY ALL
"""

CATEGORY_PERIODS = f"""
WITH {DATED_EVENTS},
days AS (
    SELECT product_id, event_day, category_code FROM dated WHERE product_id <> ''
    GROUP BY product_id, event_day, category_code
    QUALIFY row_number() OVER (PARTITION BY product_id, event_day
                               ORDER BY count(*) DESC, category_code) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_day)
            - row_number() OVER (PARTITION BY product_id, category_code ORDER BY event_day)
            AS island
    FROM days
)
SELECT product_id, min(event_day) AS valid_from,
       lead(min(event_day)) OVER (PARTITION BY product_id ORDER BY min(event_day)) AS valid_to,
       category_code, count(*) AS days_seen
FROM islands GROUP BY product_id, category_code, island
"""

RANK_CHANGES = f"""
WITH {DATED_EVENTS}, {DAILY_PRODUCT_SCORES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_day, category_code
                                 ORDER BY score DESC, product_id DESC) AS place
    FROM product_days WHERE product_id <> ''
)
SELECT t.event_day, t.category_code, t.place::INT AS position, t.product_id, t.score,
       y.place AS previous_position, coalesce(y.place > 5, true) AS entered
FROM ranked t LEFT JOIN ranked y
  ON y.event_day = t.event_day - 1 AND y.category_code = t.category_code
 AND y.product_id = t.product_id
WHERE t.place <= 5
"""

TRENDING_PRODUCTS = f"""
WITH {DATED_EVENTS}, {DAILY_PRODUCT_SCORES},
compared AS (
    SELECT t.*, coalesce(sum(p.score), 0)::BIGINT AS prior_score
    FROM product_days t LEFT JOIN product_days p
      ON p.category_code = t.category_code AND p.product_id = t.product_id
     AND p.event_day BETWEEN t.event_day - 3 AND t.event_day - 1
    WHERE t.product_id <> '' GROUP BY ALL
)
SELECT event_day, category_code,
       row_number() OVER (PARTITION BY event_day, category_code
                          ORDER BY 3 * score - prior_score DESC, product_id DESC)::INT AS position,
       product_id, score, prior_score, (3 * score - prior_score) / 3 AS gain
FROM compared WHERE 3 * score > prior_score QUALIFY position <= 5
"""

HOURLY_TOP_PRODUCTS = f"""
WITH standing AS (
    SELECT as_of, category_code, product_id, pop_score AS score
    FROM (SELECT {AS_OF} - to_hours(range) AS as_of FROM range(96))
    JOIN product_score_log ON written_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, category_code, product_id
                               ORDER BY written_at DESC, batch_id DESC, pop_score DESC) = 1
)
{build_top_products_sql("standing", "as_of, category_code")}
"""

COVIEWED_PRODUCTS = """
WITH viewed AS (
    SELECT DISTINCT user_session, product_id FROM lake_events
    WHERE event_type = 'view' AND user_session <> '' AND product_id <> ''
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS sessions
    FROM viewed a JOIN viewed b USING (user_session) WHERE a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id
                          ORDER BY sessions DESC, other_product_id DESC)::INT AS position,
       other_product_id, sessions
FROM pairs QUALIFY position <= 5
"""

FREQUENT_ITEMSETS = """
WITH RECURSIVE items AS (
    SELECT DISTINCT user_session, product_id FROM lake_events
    WHERE event_type IN ('cart', 'purchase') AND user_session <> '' AND product_id <> ''
), grown AS (
    SELECT user_session, [product_id] AS product_ids FROM items
    UNION ALL
    SELECT user_session, list_append(product_ids, product_id)
    FROM grown JOIN items USING (user_session) WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 3
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets
FROM grown WHERE len(product_ids) > 1 GROUP BY ALL
"""

SIMILAR_AUDIENCES = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT user_id, product_id FROM lake_events
          WHERE user_id <> '' AND product_id <> '')
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (user_id) WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING shared_users >= 3 AND similarity >= 0.4
"""

RANDOM_WALK_RANKS = f"""
WITH RECURSIVE {DATED_EVENTS},
steps AS (
    SELECT product_id,
           lead(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) AS goal
    FROM (SELECT DISTINCT user_session, event_time, product_id FROM dated
          WHERE event_type = 'view' AND user_session <> '' AND product_id <> '')
), links AS (
    SELECT product_id, goal, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
    FROM steps WHERE goal <> product_id GROUP BY product_id, goal
), nodes AS (
    SELECT product_id, count(*) FILTER (goal <> product_id) = 0 AS dead_end, count(*) OVER () AS n
    FROM steps GROUP BY product_id
), walk AS (
    SELECT 0 AS iteration, *, 1 / n AS walk_rank FROM nodes
    UNION ALL
    SELECT iteration + 1, product_id, dead_end, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dead_end, walk_rank, 0)) OVER () / n)
    FROM walk LEFT JOIN (
        SELECT goal, sum(walk_rank * share) AS received
        FROM walk JOIN links USING (product_id) GROUP BY goal
    ) ON goal = product_id
    WHERE iteration < 20
)
SELECT product_id, walk_rank FROM walk WHERE iteration = 20
"""

PURCHASE_PROBABILITIES = f"""
WITH RECURSIVE {DATED_EVENTS},
paths AS (
    SELECT DISTINCT user_session, event_time, product_id,
           min(event_time) FILTER (event_type = 'purchase') OVER (PARTITION BY user_session)
               AS bought_at
    FROM dated WHERE user_session <> '' AND product_id <> ''
    QUALIFY event_type = 'view' AND event_time <= coalesce(bought_at, event_time)
), steps AS (
    SELECT product_id, (bought_at NOTNULL)::DOUBLE AS ending,
           lead(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) AS goal
    FROM paths
), chances AS (
    SELECT 0 AS iteration, product_id, count(*) AS step_count, 0::DOUBLE AS probability
    FROM steps GROUP BY product_id
    UNION ALL
    SELECT iteration + 1, s.product_id, count(*), avg(if(goal IS NULL, ending, probability))
    FROM steps s JOIN chances c ON c.product_id = coalesce(goal, s.product_id)
    WHERE iteration < 20 GROUP BY iteration, s.product_id
)
SELECT product_id, step_count, probability FROM chances WHERE iteration = 20
"""

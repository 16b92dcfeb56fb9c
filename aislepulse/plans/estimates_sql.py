"""DuckDB queries that compute exact reference values for the approximate queries."""

from aislepulse.plans.common_sql import DATED_EVENTS

DAILY_USERS = f"""
WITH {DATED_EVENTS}
SELECT event_day, category_code, count(DISTINCT user_id) AS users FROM dated WHERE user_id <> ''
GROUP BY GROUPING SETS ((event_day, category_code), (event_day))
"""

WEEKLY_REACH = f"""
WITH {DATED_EVENTS},
active AS (SELECT DISTINCT event_day, category_code, user_id FROM dated WHERE user_id <> '')
SELECT d.event_day, d.category_code, count(DISTINCT user_id) AS reach
FROM (SELECT DISTINCT event_day, category_code FROM active) d JOIN active a
  ON a.category_code = d.category_code AND a.event_day BETWEEN d.event_day - 6 AND d.event_day
GROUP BY ALL
"""

USER_TOTALS = """
SELECT category_code, list(total) AS totals
FROM (SELECT category_code, user_id, sum(event_weight)::BIGINT AS total FROM lake_events
      WHERE user_id <> '' GROUP BY ALL)
GROUP BY category_code
"""

HEAVY_HITTERS = """
SELECT category_code, product_id, count(*) AS events,
       (sum(count(*)) OVER (PARTITION BY category_code))::BIGINT AS category_events
FROM lake_events WHERE product_id <> '' GROUP BY category_code, product_id
QUALIFY 1000 * events >= category_events
"""

"""Common table expressions shared by the DuckDB queries. All assume a UTC connection."""

AS_OF = "TIMESTAMPTZ '2024-03-03 02:00:00+00'"

WEIGHT = """CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 3 WHEN 'purchase' THEN 10
                            WHEN 'remove_from_cart' THEN -3 ELSE 0 END"""

ENRICHED_COLUMNS = f"""
    event_time, event_type, product_id, category_id,
    split_part(coalesce(nullif(category_code, ''), 'accessories'), '.', 1) AS category_code,
    user_id, user_session, year(event_time)::INT AS year, month(event_time)::INT AS month,
    day(event_time)::INT AS day, {WEIGHT} AS event_weight"""

EXPORT_RECORDS = r"""
split_lines AS (
    SELECT *, [CASE WHEN token LIKE '"%"' THEN replace(token[2:-2], '""', '"') ELSE token END
               FOR token IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
              ] AS fields
    FROM export_lines
), headed AS (
    SELECT *, first(fields) OVER file AS header FROM split_lines
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER file > 1 AND line_text <> ''
), records AS (
    SELECT file_name, line_no, line_text,
           fields[list_position(header, 'event_time')] AS event_time,
           fields[list_position(header, 'event_type')] AS event_type,
           fields[list_position(header, 'product_id')] AS product_id,
           fields[list_position(header, 'category_id')] AS category_id,
           fields[list_position(header, 'category_code')] AS category_code,
           fields[list_position(header, 'brand')] AS brand,
           fields[list_position(header, 'price')] AS price,
           fields[list_position(header, 'user_id')] AS user_id,
           fields[list_position(header, 'user_session')] AS user_session,
           CASE WHEN try_cast(event_time[:19] AS TIMESTAMP)::VARCHAR = event_time[:19]
                THEN try_cast(event_time[:19] AS TIMESTAMPTZ) END AS valid_time
    FROM headed
)"""

DECODED = """
documents AS (
    SELECT *, try(decode(payload)) AS utf8, CASE WHEN json_valid(utf8) THEN utf8 END AS body
    FROM topic_messages
), decoded AS (
    SELECT partition_id, msg_offset, received_at,
           body ->> '$.event_time' AS event_time, body ->> '$.event_type' AS event_type,
           body ->> '$.product_id' AS product_id, body ->> '$.category_id' AS category_id,
           body ->> '$.category_code' AS category_code, body ->> '$.user_id' AS user_id,
           body ->> '$.user_session' AS user_session,
           body ->> '$.brand' AS brand, body ->> '$.price' AS price
    FROM documents
)"""

MESSAGE_EVENTS = rf"""{DECODED},
parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_matches(event_time, '^ *\d\d\d\d-')
             THEN try_cast(trim(replace(event_time, ' UTC', '')) AS TIMESTAMPTZ) END AS event_time)
    FROM decoded
), message_events AS (
    SELECT partition_id, msg_offset, received_at, {ENRICHED_COLUMNS} FROM parsed
)"""

DEDUPLICATED_EVENTS = f"""{MESSAGE_EVENTS},
first_copies AS (
    SELECT * EXCLUDE (partition_id, msg_offset, received_at), count(*) OVER same_event AS copies
    FROM message_events
    WINDOW same_event AS (PARTITION BY user_id, event_time, product_id, event_type)
    QUALIFY row_number() OVER (same_event ORDER BY received_at, partition_id, msg_offset) = 1
)"""

DATED_EVENTS = """
dated AS (SELECT *, event_time::DATE AS event_day FROM lake_events WHERE event_time NOTNULL)"""

PREFERENCES = f"""{DATED_EVENTS},
preferences AS (
    SELECT event_day + age AS run_date, user_id, category_code,
           sum(event_weight::BIGINT * tenths)::DOUBLE / 10 AS final_score
    FROM (SELECT *, unnest([1, 2, 3]) AS age, unnest([10, 7, 4]) AS tenths FROM dated)
    GROUP BY ALL
)"""

# Must follow DATED_EVENTS or PREFERENCES in the WITH clause.
DAILY_PRODUCT_SCORES = """
product_days AS (
    SELECT event_day, category_code, product_id, sum(event_weight)::BIGINT AS score
    FROM dated GROUP BY ALL
)"""


def build_top_products_sql(
    source: str, group_cols: str = "category_code", shown: str = "score"
) -> str:
    """Build a query for the top five products per group in `source`."""
    return f"""
SELECT {group_cols},
       row_number() OVER (PARTITION BY {group_cols}
                          ORDER BY score DESC, product_id DESC NULLS FIRST)::INT AS position,
       product_id, {shown}
FROM {source} QUALIFY position <= 5"""


def build_top_categories_sql(source: str) -> str:
    """Build a query for the top three categories per user in `source`."""
    return f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, category_code)::INT AS position,
       category_code, score
FROM {source} QUALIFY position <= 3"""

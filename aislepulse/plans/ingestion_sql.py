"""DuckDB reference SQL for the ingestion queries."""

from aislepulse.plans.common_sql import (
    DECODED,
    EXPORT_RECORDS,
    DEDUPLICATED_EVENTS,
    MESSAGE_EVENTS,
)

EXPORT_REJECTS = f"""
WITH {EXPORT_RECORDS}
SELECT file_name, line_no, if(event_time <> '', 'bad_time', 'no_time') AS reason, line_text
FROM records WHERE valid_time IS NULL
"""

INGEST_COUNTS = f"""
WITH {EXPORT_RECORDS}
SELECT file_name, valid_time::DATE AS source_day, count(*) AS records,
       count(*) FILTER (hour(valid_time) < 3) AS published,
       count(*) FILTER (hour(valid_time) >= 3) AS skipped,
       count(*) FILTER (valid_time IS NULL) AS rejected
FROM records GROUP BY ALL
"""

DECODED_MESSAGES = (
    f"WITH {DECODED} SELECT * EXCLUDE (received_at, brand, price) FROM decoded"
)

ENRICHED_EVENTS = (
    f"WITH {MESSAGE_EVENTS} SELECT * EXCLUDE (received_at) FROM message_events"
)

QUARANTINED_MESSAGES = f"""
WITH {MESSAGE_EVENTS},
checked AS (
    SELECT partition_id, msg_offset, p.event_time IS NULL AS untimed,
           coalesce(d.event_time, d.event_type, d.product_id, d.category_id, d.category_code,
                    d.user_id, d.user_session) IS NULL AS undecodable,
           CASE WHEN coalesce(d.event_time, '') = '' THEN 'event_time'
                WHEN coalesce(d.event_type, '') = '' THEN 'event_type'
                WHEN coalesce(d.product_id, '') = '' THEN 'product_id'
                WHEN coalesce(d.category_id, '') = '' THEN 'category_id'
                WHEN coalesce(d.user_id, '') = '' THEN 'user_id' END AS missing
    FROM decoded d JOIN parsed p USING (partition_id, msg_offset)
)
SELECT partition_id, msg_offset,
       CASE WHEN undecodable THEN 'undecodable'
            WHEN missing NOTNULL THEN 'missing_field' ELSE 'bad_time' END AS reason,
       CASE WHEN NOT undecodable THEN missing END AS field_name
FROM checked WHERE untimed OR missing NOTNULL
"""

DISTINCT_EVENTS = f"WITH {DEDUPLICATED_EVENTS} SELECT * FROM first_copies"

EVENTS_MISSING_FROM_LAKE = f"""
WITH {DEDUPLICATED_EVENTS}
SELECT * EXCLUDE (copies) FROM first_copies f ANTI JOIN lake_events l
  ON f.user_id IS NOT DISTINCT FROM l.user_id AND f.event_time IS NOT DISTINCT FROM l.event_time
 AND f.product_id IS NOT DISTINCT FROM l.product_id
 AND f.event_type IS NOT DISTINCT FROM l.event_type
"""

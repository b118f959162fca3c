"""DuckDB SQL equivalents of the queries in `quality`."""

from shelfrank.plans.inputs_sql import (
    KNOWN_EVENT,
    PARSED_LINES,
    PRICE_ROWS,
    PROPERTIES,
    VALID_TIMESTAMP,
    VALID_EVENT,
)

# Requires a single-row CTE `counts` with rows_checked and one violation count column per rule.
RULE_REPORT = """
SELECT rule, violations, rows_checked, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule VALUE violations)
"""

RAW_EVENT_VIOLATIONS = f"""
WITH counts AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (visitorid IS NULL) AS visitorid_null,
           count(*) FILTER (itemid IS NULL) AS itemid_null,
           count(*) FILTER (event IS NULL) AS event_null,
           count(*) FILTER (timestamp IS NULL) AS timestamp_null,
           count(*) FILTER (NOT {KNOWN_EVENT}) AS event_unknown,
           count(*) FILTER (NOT {VALID_TIMESTAMP}) AS timestamp_range,
           count(*) FILTER (({VALID_EVENT}) IS NOT TRUE) AS "any"
    FROM shop_events
)
{RULE_REPORT}
"""

INGESTED_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, status, timestamp, visitorid, event, itemid, transactionid FROM parsed_lines
"""

DELIVERY_ORDER = f"""
WITH {PARSED_LINES},
steps AS (
    SELECT file_name, line_id,
           lag(timestamp) OVER (PARTITION BY file_name ORDER BY line_id) - timestamp AS step_back
    FROM parsed_lines
    WHERE status = 'ok'
)
SELECT file_name, count(line_id) AS events, count(*) FILTER (step_back > 0) AS backward_steps,
       greatest(max(step_back), 0) AS largest_step_ms, backward_steps = 0 AS chronological
FROM (SELECT DISTINCT file_name FROM event_lines) LEFT JOIN steps USING (file_name)
GROUP BY file_name
"""

PRICE_PARSE_OUTCOMES = f"""
WITH {PRICE_ROWS},
classified AS (
    SELECT itemid, CASE WHEN value IS NULL THEN 'missing' WHEN number IS NULL THEN 'unreadable'
                        WHEN number <= 0 THEN 'not_positive' ELSE 'ok' END AS result
    FROM price_rows
)
SELECT outcome, count(result) AS row_count, count(DISTINCT itemid) AS item_count
FROM (VALUES ('missing'), ('unreadable'), ('not_positive'), ('ok')) outcomes(outcome)
LEFT JOIN classified ON outcome = result
GROUP BY outcome
"""

# Unpivot every source into one row per cell, cast to text. A placeholder row per column ensures
# that every column appears even if its source is empty.
SOURCE_CELLS = f"""{PROPERTIES},
cells AS (
    SELECT 'events' AS source, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS real FROM shop_events UNION ALL BY NAME SELECT 0 AS real)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (timestamp, visitorid, event, itemid, transactionid))
    UNION ALL
    SELECT 'item_properties', *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS real FROM properties UNION ALL BY NAME SELECT 0 AS real)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (timestamp, itemid, property, value))
    UNION ALL
    SELECT 'category_tree', *
    FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS real FROM category_tree UNION ALL BY NAME SELECT 0 AS real
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (categoryid, parentid))
)"""

COLUMN_PROFILE = f"""
WITH {SOURCE_CELLS}
SELECT source, column_name, sum(real)::BIGINT AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) + least(null_count, 1) AS distinct_values,
       distinct_values = row_count AS is_unique
FROM cells
WHERE source != 'category_tree'
GROUP BY source, column_name
"""

SOURCE_DUPLICATES = f"""
WITH {PROPERTIES}
SELECT 'events' AS source, count(*) AS row_count, 5 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) AS duplicate_rows
FROM shop_events
UNION ALL
SELECT 'item_properties', count(*), 4,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM properties))
FROM properties
UNION ALL
SELECT 'category_tree', count(*), 2,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_tree))
FROM category_tree
"""

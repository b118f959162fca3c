"""DuckDB SQL for the final output of the queries in `streaming` that have no batch equivalent."""

from shelfrank.plans.inputs_sql import RESPONSES, EVENT_TIME, VALID_EVENT, EVENT_WEIGHT

WEEKLY_POPULARITY = f"""
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY score DESC, item_id)::INT AS rank,
       item_id, score
FROM (
    SELECT date_trunc('week', {EVENT_TIME})::DATE AS week_start, itemid AS item_id,
           sum({EVENT_WEIGHT})::BIGINT AS score
    FROM shop_events
    WHERE {VALID_EVENT}
    GROUP BY ALL
)
QUALIFY rank <= 10
"""

TIMESTAMPED_REQUEST_RESPONSES = f"WITH RECURSIVE {RESPONSES} SELECT * FROM answers"

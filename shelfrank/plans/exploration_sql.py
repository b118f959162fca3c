"""DuckDB reference SQL for the queries in `exploration`."""

from shelfrank.plans.inputs_sql import (
    DISTINCT_EVENTS,
    EVENT_TIME,
    FUNNEL_COUNTS,
    KNOWN_EVENT,
    PRICE_ROWS,
    PROPERTIES,
    VALID_TIMESTAMP,
    SCORED_EVENTS,
)
from shelfrank.plans.quality_sql import COLUMN_PROFILE, SOURCE_DUPLICATES

EVENT_TYPE_SHARES = f"""
WITH {DISTINCT_EVENTS}
SELECT event, count(*) AS events, 100e0 * count(*) / sum(count(*)) OVER () AS percent
FROM distinct_events
WHERE event IS NOT NULL
GROUP BY event
"""

OVERALL_FUNNEL = f"""
WITH {DISTINCT_EVENTS},
totals AS (SELECT {FUNNEL_COUNTS} FROM distinct_events),
stages AS (
    SELECT 'View' AS stage, views AS total_events, 1e0 AS conversion_from_view FROM totals
    UNION ALL SELECT 'AddToCart', carts, carts / nullif(views, 0) FROM totals
    UNION ALL SELECT 'Transaction', transactions, transactions / nullif(views, 0) FROM totals
)
SELECT *, 100 * conversion_from_view AS conversion_pct FROM stages
"""

ITEM_FUNNEL = f"""
WITH {DISTINCT_EVENTS}
SELECT itemid AS item_id, {FUNNEL_COUNTS},
       coalesce(transactions / nullif(views, 0), 0) AS conversion
FROM distinct_events
WHERE itemid IS NOT NULL AND {KNOWN_EVENT}
GROUP BY itemid
"""

TOP_ITEMS_BY_EVENT = f"""
WITH {DISTINCT_EVENTS},
ranked AS (
    SELECT event, itemid AS item_id,
           row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, itemid)::INT AS rank
    FROM distinct_events
    WHERE itemid IS NOT NULL AND {KNOWN_EVENT}
    GROUP BY event, itemid
)
SELECT event, rank, item_id, views, carts, transactions
FROM ranked JOIN ({ITEM_FUNNEL}) USING (item_id)
WHERE rank <= 20
"""

ACTIVITY_COUNTS = f"""{DISTINCT_EVENTS},
activity AS (
    SELECT subject, count(*) AS n
    FROM (
        SELECT 'visitor' AS subject, visitorid AS id FROM distinct_events
        UNION ALL SELECT 'item', itemid FROM distinct_events
        UNION ALL SELECT 'buyer', visitorid FROM distinct_events WHERE event = 'transaction'
    )
    WHERE id IS NOT NULL
    GROUP BY subject, id
)"""

ACTIVITY_DISTRIBUTIONS = f"""
WITH {ACTIVITY_COUNTS}
SELECT subject, count(n) AS subjects, count(*) FILTER (n <= 5) AS at_most_5, avg(n) AS mean,
       stddev_samp(n) AS stddev, min(n) AS minimum,
       quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75,
       quantile_cont(n, 0.9) AS p90, quantile_cont(n, 0.95) AS p95, quantile_cont(n, 0.99) AS p99,
       max(n) AS maximum
FROM (VALUES ('visitor'), ('item'), ('buyer')) names(subject) LEFT JOIN activity USING (subject)
GROUP BY subject
"""

ITEM_LONG_TAIL = f"""
WITH {DISTINCT_EVENTS}
SELECT events, count(*) AS item_count
FROM (SELECT count(*) AS events FROM distinct_events WHERE itemid IS NOT NULL GROUP BY itemid)
WHERE events <= 50
GROUP BY events
"""

MATRIX_DENSITY = """
SELECT count(DISTINCT visitorid) AS user_count, count(DISTINCT itemid) AS item_count,
       count(*) FILTER (visitorid IS NOT NULL AND itemid IS NOT NULL) AS pair_count,
       user_count::DOUBLE * item_count AS possible_pairs,
       pair_count / nullif(possible_pairs, 0) AS density, 1 - density AS sparsity
FROM (SELECT DISTINCT visitorid, itemid FROM shop_events)
"""

WEEKDAY_EVENT_COUNTS = f"""
WITH {DISTINCT_EVENTS}
SELECT day_no::INT AS day_no, dayname(DATE '2023-12-31' + day_no::INT) AS weekday, events
FROM range(1, 8) week(day_no)
LEFT JOIN (
    SELECT isodow({EVENT_TIME}) AS day_no, count(*) AS events FROM distinct_events GROUP BY ALL
) USING (day_no)
"""

DAILY_FUNNEL = f"""
WITH {DISTINCT_EVENTS}
SELECT {EVENT_TIME}::DATE AS event_date, {FUNNEL_COUNTS}
FROM distinct_events
WHERE {VALID_TIMESTAMP} AND {KNOWN_EVENT}
GROUP BY ALL
"""

DAILY_EVENT_COUNTS = f"""
SELECT *, row_number() OVER (ORDER BY event_date DESC) <= 15 AS in_last_15 FROM ({DAILY_FUNNEL})
"""

SCORED_EVENTS_SUMMARY = f"""
WITH {SCORED_EVENTS}
SELECT count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT item_id) AS item_count,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       (epoch_ms(last_time) - epoch_ms(first_time)) // 86400000 AS span_days,
       count(*) FILTER (score = 1) AS score_1, count(*) FILTER (score = 2) AS score_2,
       count(*) FILTER (score = 3) AS score_3,
       100e0 * score_1 / nullif(count(score), 0) AS pct_1,
       100e0 * score_2 / nullif(count(score), 0) AS pct_2,
       100e0 * score_3 / nullif(count(score), 0) AS pct_3
FROM scored_events
"""

SCORED_EVENTS_CHECKLIST = f"""
WITH {SCORED_EVENTS},
facts AS (
    SELECT 5 * count(*) - count(user_id) - count(item_id) - count(score) - count(value)
               - count(timestamp) AS null_cells,
           coalesce(list_sort(list(DISTINCT coalesce(score, 0))), []) AS scores,
           count(*) FILTER (value <= 0) AS not_positive,
           count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
    FROM scored_events
)
SELECT 'no_nulls' AS check_name, null_cells AS observed, null_cells = 0 AS passed FROM facts
UNION ALL SELECT 'ordinal_scores', len(scores), scores = [1, 2, 3] FROM facts
UNION ALL SELECT 'positive_values', not_positive, not_positive = 0 FROM facts
UNION ALL SELECT 'enough_users', users, users > 1000 FROM facts
UNION ALL SELECT 'enough_items', items, items > 1000 FROM facts
"""

PROPERTY_FREQUENCY = f"""
WITH {PROPERTIES}
SELECT row_number() OVER (ORDER BY count(*) DESC, property)::INT AS rank, property,
       count(*) AS row_count
FROM properties
WHERE property IS NOT NULL
GROUP BY property
QUALIFY rank <= 20
"""

CATEGORY_COVERAGE = f"""
WITH {PROPERTIES}
SELECT count(listed) AS categorized_items, count(browsed) AS event_items,
       count(*) FILTER (listed = browsed) AS shared_items,
       shared_items / nullif(event_items, 0) AS covered_share
FROM (SELECT DISTINCT itemid AS listed FROM properties WHERE property = 'categoryid')
FULL JOIN (SELECT DISTINCT itemid AS browsed FROM shop_events) ON listed = browsed
"""

TOP_CATEGORIES = f"""
WITH {PROPERTIES}
SELECT row_number() OVER (ORDER BY count(DISTINCT itemid) DESC, value)::INT AS rank,
       value AS category, count(DISTINCT itemid) AS item_count
FROM properties
WHERE property = 'categoryid' AND itemid IS NOT NULL AND value IS NOT NULL
GROUP BY value
QUALIFY rank <= 15
"""

CATEGORY_FUNNEL_ROLLUP = f"""
WITH RECURSIVE {PROPERTIES},
branches AS (
    SELECT categoryid AS top, categoryid AS member FROM category_tree
    UNION
    SELECT top, categoryid FROM branches JOIN category_tree ON parentid = member
),
items AS (
    SELECT itemid AS item_id, try_cast(value AS BIGINT) AS member
    FROM properties
    WHERE property = 'categoryid' AND itemid IS NOT NULL AND timestamp IS NOT NULL
      AND regexp_full_match(value, '[0-9]{{1,18}}')
    QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY timestamp DESC, member DESC) = 1
)
SELECT top AS categoryid, count(DISTINCT member) AS branch_size, count(item_id) AS item_count,
       coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(carts), 0)::BIGINT AS carts,
       coalesce(sum(transactions), 0)::BIGINT AS transactions
FROM branches LEFT JOIN items USING (member) LEFT JOIN ({ITEM_FUNNEL}) USING (item_id)
GROUP BY top
"""

_TRIMMED_PRICES = """
trimmed AS (
    SELECT number AS value FROM price_rows
    WHERE number > 0
    QUALIFY 100 * (rank() OVER (ORDER BY number) - 1) <= 99 * (count(*) OVER () - 1)
)"""

LOG_PRICE_HISTOGRAM = f"""
WITH {PRICE_ROWS}, {_TRIMMED_PRICES},
logs AS (SELECT ln(1 + value) AS x FROM trimmed),
scale AS (SELECT min(x) AS low, (max(x) - min(x)) / 40 AS width FROM logs HAVING count(*) > 0),
counts AS (
    SELECT CASE WHEN width = 0 THEN 0 ELSE least(floor((x - low) / width), 39) END AS bin,
           count(*) AS n
    FROM logs, scale
    GROUP BY ALL
)
SELECT bin::INT AS bin, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge,
       coalesce(n, 0) AS observations
FROM scale CROSS JOIN range(40) bins(bin) LEFT JOIN counts USING (bin)
"""

PRICE_STATISTICS = f"""
WITH {SCORED_EVENTS}, {_TRIMMED_PRICES}
SELECT population, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS minimum, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS maximum
FROM (VALUES ('trimmed_observations'), ('item_values'), ('event_values')) names(population)
LEFT JOIN (
    SELECT 'trimmed_observations' AS population, value FROM trimmed
    UNION ALL SELECT 'item_values', value FROM item_values
    UNION ALL SELECT 'event_values', value FROM scored_events
) USING (population)
GROUP BY population
"""

REPORT_TABLES = {
    "source_duplicate_counts": SOURCE_DUPLICATES,
    "column_profile": COLUMN_PROFILE,
    "event_type_shares": EVENT_TYPE_SHARES,
    "activity_distributions": ACTIVITY_DISTRIBUTIONS,
    "matrix_density": MATRIX_DENSITY,
    "item_long_tail": ITEM_LONG_TAIL,
    "weekday_event_counts": WEEKDAY_EVENT_COUNTS,
    "daily_event_counts": DAILY_EVENT_COUNTS,
    "top_items_by_event": TOP_ITEMS_BY_EVENT,
    "overall_funnel": OVERALL_FUNNEL,
    "item_funnel": ITEM_FUNNEL,
    "property_frequency": PROPERTY_FREQUENCY,
    "category_coverage": CATEGORY_COVERAGE,
    "top_categories": TOP_CATEGORIES,
    "log_price_histogram": LOG_PRICE_HISTOGRAM,
    "price_statistics": PRICE_STATISTICS,
    "scored_events_summary": SCORED_EVENTS_SUMMARY,
}

REPORT_CONTENTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({statement})"
    for name, statement in REPORT_TABLES.items()
)

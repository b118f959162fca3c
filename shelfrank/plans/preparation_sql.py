"""DuckDB SQL equivalents of the queries in `preparation`."""

from shelfrank.plans.inputs_sql import (
    EVENT_TIME,
    INTERACTIONS,
    LABELLED_INTERACTIONS,
    PARSED_LINES,
    PRICES,
    SCORED_EVENTS,
    SPLITS,
    EVENT_WEIGHT,
)

LATEST_ITEM_PRICES = f"WITH {PRICES} SELECT * FROM prices"

DEDUPLICATED_EVENTS = f"""
SELECT *, {EVENT_TIME} AS event_time, event_time::DATE AS event_date, dayname(event_time) AS weekday
FROM (SELECT *, count(*) AS copies FROM shop_events GROUP BY ALL)
"""

CONSOLIDATED_EVENTS = f"WITH {INTERACTIONS} SELECT * FROM consolidated"

ASOF_PRICED_EVENTS = f"""
WITH {INTERACTIONS}
SELECT user_id, e.item_id, event, timestamp, o.value AS value_then, observed_ms,
       e.value AS latest_value
FROM consolidated e
ASOF LEFT JOIN observations o ON e.item_id = o.item_id AND epoch_ms(timestamp) >= observed_ms
"""

EXPORTED_SCORED_EVENTS = f"WITH {SCORED_EVENTS} SELECT * FROM scored_events"

WEIGHTED_INTERACTIONS = f"WITH {INTERACTIONS} SELECT * FROM interactions"

INTERACTIONS_BY_STRATEGY = f"""
WITH {INTERACTIONS}
SELECT strategy, user_id, item_id,
       CASE strategy WHEN 'weighted' THEN sum({EVENT_WEIGHT}) WHEN 'doubled' THEN 2 * sum({EVENT_WEIGHT})
                     ELSE max({EVENT_WEIGHT}) END::BIGINT AS score,
       max(value) AS value, max(timestamp) AS timestamp
FROM consolidated, (VALUES ('weighted'), ('doubled'), ('strongest')) strategies(strategy)
GROUP BY strategy, user_id, item_id
"""

MERGED_INTERACTIONS = f"""
WITH {INTERACTIONS}, {PARSED_LINES},
all_events AS (
    SELECT *, false AS delivered FROM consolidated
    UNION ALL
    SELECT visitorid, item_id, event, value, {EVENT_TIME}, true
    FROM parsed_lines JOIN prices ON itemid = item_id
    WHERE status = 'ok'
)
SELECT user_id, item_id, sum({EVENT_WEIGHT})::BIGINT AS score, max(value) AS value,
       max(timestamp) AS timestamp,
       CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM all_events
GROUP BY user_id, item_id
"""

TEMPORAL_SPLIT = f"WITH {LABELLED_INTERACTIONS} SELECT * FROM labelled"

KCORE_SPLITS = f"WITH RECURSIVE {SPLITS} SELECT * FROM splits"

KCORE_CONVERGENCE = f"""
WITH RECURSIVE {LABELLED_INTERACTIONS},
thresholds(min_user) AS (VALUES (2), (5)),
passes AS (
    SELECT min_user, 0 AS pass_no, user_id, item_id, true AS strong
    FROM labelled, thresholds
    WHERE split = 'train'
    UNION ALL
    SELECT min_user, pass_no + 1, user_id, item_id,
           count(*) OVER (PARTITION BY min_user, user_id) >= min_user
               AND count(*) OVER (PARTITION BY min_user, item_id) >= 5
    FROM (
        SELECT *, bool_and(strong) OVER (PARTITION BY min_user) AND pass_no > 0 AS settled
        FROM passes
    )
    WHERE strong AND NOT settled
),
sizes AS (
    SELECT min_user, coalesce(pass_no, 0) AS pass_no, count(*) FILTER (strong) AS row_count,
           count(DISTINCT user_id) FILTER (strong) AS user_count,
           count(DISTINCT item_id) FILTER (strong) AS item_count,
           count(*) FILTER (NOT strong) AS removed
    FROM thresholds LEFT JOIN passes USING (min_user)
    GROUP BY min_user, pass_no
)
SELECT * FROM sizes
UNION ALL
SELECT min_user, pass_no + 1, 0, 0, 0, 0 FROM sizes WHERE row_count = 0
"""

SPLIT_SUMMARY = f"""
WITH RECURSIVE {SPLITS}
SELECT stage, split, count(score) AS row_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT item_id) AS item_count, min(timestamp) AS first_time,
       max(timestamp) AS last_time, median(score)::DOUBLE AS median_score, max(score) AS max_score
FROM (VALUES ('before'), ('after')) stages(stage)
CROSS JOIN (VALUES ('train'), ('val'), ('test')) names(split)
LEFT JOIN (
    SELECT 'before' AS stage, * FROM labelled UNION ALL SELECT 'after', * FROM splits
) USING (stage, split)
GROUP BY stage, split
"""

USER_SPLIT_OVERLAP = f"""
WITH {LABELLED_INTERACTIONS},
users AS (
    SELECT bit_or(CASE split WHEN 'train' THEN 4 WHEN 'val' THEN 2 ELSE 1 END) AS bits,
           count(*) AS row_count
    FROM labelled
    GROUP BY user_id
)
SELECT bits & 4 > 0 AS in_train, bits & 2 > 0 AS in_val, bits & 1 > 0 AS in_test,
       count(row_count) AS user_count, coalesce(sum(row_count), 0)::BIGINT AS interactions,
       in_test AND NOT in_train AS cold_start
FROM range(1, 8) combinations(bits) LEFT JOIN users USING (bits)
GROUP BY bits
"""

TRAIN_MATRIX = f"""
WITH RECURSIVE {SPLITS},
numbered AS (SELECT *, row_number() OVER (ORDER BY timestamp, user_id, item_id) AS n FROM train),
firsts AS (
    SELECT *, min(n) OVER (PARTITION BY user_id) AS user_first,
           min(n) OVER (PARTITION BY item_id) AS item_first
    FROM numbered
)
SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_first) - 1 AS user_index,
       dense_rank() OVER (ORDER BY item_first) - 1 AS item_index, ln(1 + score) AS score
FROM firsts
"""

USER_SEEN_ITEMS = f"""
WITH RECURSIVE {SPLITS}
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, count(*) AS seen_count
FROM train
GROUP BY user_id
"""

COLD_START_USERS = f"""
WITH {LABELLED_INTERACTIONS}
SELECT user_id, count(*) AS test_rows, min(timestamp) AS first_time
FROM labelled
WHERE split = 'test' AND user_id NOT IN (SELECT user_id FROM labelled WHERE split = 'train')
GROUP BY user_id
"""

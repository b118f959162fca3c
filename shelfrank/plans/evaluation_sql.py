"""DuckDB reference SQL for the queries in `evaluation`."""

from shelfrank.plans.inputs_sql import (
    ITEM_NEIGHBORS,
    METRICS,
    NEIGHBOR_LISTS,
    PRODUCTION_LISTS,
    METRIC_COLUMNS,
    SPLITS,
)

_CATALOG_SIZE = "(SELECT count(*) FROM popularity) AS catalog_size"
_RELEVANT = """
relevant AS (SELECT split AS truth, user_id, item_id, value FROM splits WHERE score >= 3)"""
_LISTS = "lists AS (SELECT n_neighbors AS system, user_id, rank, item_id FROM neighbor_lists)"

# CTEs that compute validation and test metrics for each neighbor count in the `settings` table.
NEIGHBOR_METRICS = f"""{_LISTS}, {_RELEVANT},
cases AS (
    SELECT n_neighbors AS system, truth, {_CATALOG_SIZE}
    FROM settings, (VALUES ('val'), ('test')) held_out(truth)
), {METRICS}"""

PRODUCTION_METRICS = f"""
WITH RECURSIVE {PRODUCTION_LISTS}, {NEIGHBOR_METRICS}
SELECT users, {METRIC_COLUMNS} FROM metrics WHERE truth = 'test'
"""

STAGE_LOG = f"""
WITH RECURSIVE {ITEM_NEIGHBORS}, settings(n_neighbors) AS (VALUES (50), (20)),
{NEIGHBOR_LISTS}, {NEIGHBOR_METRICS},
invocations(invocation, n_neighbors, actions) AS (
    VALUES (1, 50, ['ran', 'ran', 'not_reached']), (2, 50, ['skipped', 'skipped', 'ran']),
           (3, 50, ['skipped', 'skipped', 'skipped']), (4, 20, ['skipped', 'ran', 'ran'])
),
steps AS (
    SELECT *, unnest(['preprocess', 'train', 'evaluate']) AS stage, unnest(actions) AS action
    FROM invocations
)
SELECT invocation, stage, action,
       CASE WHEN stage = 'preprocess' THEN (SELECT count(*) FROM interactions)
            WHEN stage = 'train' THEN (SELECT count(*) FROM neighbors WHERE rank <= n_neighbors)
            WHEN action != 'not_reached' THEN 1 END AS output_rows,
       CASE WHEN stage = 'evaluate' AND action != 'not_reached' THEN ndcg END AS ndcg
FROM steps JOIN metrics ON system = n_neighbors AND truth = 'test'
"""

POPULARITY_METRICS = f"""
WITH RECURSIVE {SPLITS},
variants AS (
    SELECT 'unfiltered' AS variant, * FROM labelled UNION ALL SELECT 'kcore', * FROM splits
),
rankings AS (
    SELECT variant, item_id,
           row_number() OVER (PARTITION BY variant ORDER BY sum(score) DESC, item_id) AS rank
    FROM variants
    WHERE split = 'train'
    GROUP BY variant, item_id
),
known AS (SELECT DISTINCT variant, user_id FROM variants WHERE split = 'train'),
lists AS (
    SELECT variant AS system, user_id, rank, item_id
    FROM known JOIN rankings USING (variant)
    WHERE rank <= 10
),
relevant AS (
    SELECT variant AS truth, user_id, item_id, value
    FROM variants JOIN known USING (variant, user_id)
    WHERE split = 'test' AND score >= 3
),
cases AS (
    SELECT variant AS system, variant AS truth, count(item_id) AS catalog_size
    FROM (VALUES ('unfiltered'), ('kcore')) names(variant) LEFT JOIN rankings USING (variant)
    GROUP BY variant
), {METRICS}
SELECT system AS variant, users, {METRIC_COLUMNS} FROM metrics
"""

RELEVANT_ITEMS = f"""
WITH RECURSIVE {SPLITS}
SELECT split, user_id, list(item_id ORDER BY item_id) AS item_ids, count(*) AS relevant_count,
       sum(value) AS relevant_value
FROM splits
WHERE split != 'train' AND score >= 3
GROUP BY split, user_id
"""

USER_RANKING_METRICS = f"""
WITH RECURSIVE {PRODUCTION_LISTS}, {NEIGHBOR_METRICS}
SELECT * EXCLUDE (system, truth, first_hit) FROM per_user WHERE truth = 'test'
"""

EXTERNAL_LIST_METRICS = f"""
WITH RECURSIVE {SPLITS}, {_RELEVANT},
newest AS (
    FROM outside_lists
    WHERE user_id IS NOT NULL AND slot IS NOT NULL AND item_id IS NOT NULL
    QUALIFY list_id = max(list_id) OVER (PARTITION BY recommender, user_id)
),
lists AS (
    SELECT recommender AS system, user_id, item_id,
           row_number() OVER (PARTITION BY recommender, user_id ORDER BY min(slot), item_id) AS rank
    FROM newest
    GROUP BY recommender, user_id, item_id
),
cases AS (
    SELECT DISTINCT recommender AS system, 'test' AS truth, {_CATALOG_SIZE} FROM outside_lists
),
{METRICS}
SELECT system AS recommender, users, users_with_list, {METRIC_COLUMNS} FROM metrics
"""

METRICS_BY_THRESHOLD = f"""
WITH RECURSIVE {PRODUCTION_LISTS},
lists AS (
    SELECT 'itemknn' AS system, user_id, rank, item_id FROM neighbor_lists
    UNION ALL
    SELECT 'popularity', user_id, rank, item_id
    FROM (SELECT DISTINCT user_id FROM train), popularity
    WHERE rank <= 10
),
truths AS (
    SELECT split, threshold, split || threshold AS truth
    FROM (VALUES ('val'), ('test')) held_out(split), (VALUES (3), (2), (1)) levels(threshold)
),
relevant AS (
    SELECT truth, user_id, item_id, value
    FROM splits JOIN truths USING (split)
    WHERE score >= threshold
),
cases AS (
    SELECT system, truth, {_CATALOG_SIZE}
    FROM truths, (VALUES ('popularity'), ('itemknn')) models(system)
), {METRICS}
SELECT system AS model, split, threshold, users, {METRIC_COLUMNS}
FROM metrics JOIN truths USING (truth)
"""

FIRST_HITS = f"""
WITH RECURSIVE {PRODUCTION_LISTS}, {NEIGHBOR_METRICS}
SELECT truth AS split, count(user_id) AS users, count(first_hit) AS users_with_hit,
       coalesce(users_with_hit / nullif(users, 0), 0) AS hit_share,
       median(first_hit)::DOUBLE AS median_rank, avg((first_hit <= 3)::INT) AS top_share,
       avg((first_hit >= 8)::INT) AS bottom_share
FROM cases LEFT JOIN per_user USING (truth)
GROUP BY truth
"""

METRICS_BY_PURCHASE_SIGNAL = f"""
WITH RECURSIVE {PRODUCTION_LISTS}, {_LISTS},
relevant AS (
    SELECT 'score_proxy' AS truth, user_id, item_id, value
    FROM splits
    WHERE split = 'test' AND score >= 3
    UNION ALL
    SELECT 'purchase', user_id, item_id, value
    FROM splits SEMI JOIN (FROM consolidated WHERE event = 'transaction') USING (user_id, item_id)
    WHERE split = 'test'
),
cases AS (
    SELECT n_neighbors AS system, truth, {_CATALOG_SIZE}
    FROM settings, (VALUES ('score_proxy'), ('purchase')) signals(truth)
), {METRICS}
SELECT truth, relevant_pairs, users, {METRIC_COLUMNS} FROM metrics
"""

POPULARITY_BIAS = f"""
WITH RECURSIVE {PRODUCTION_LISTS},
items AS (
    SELECT (10 * (rank - 1) // count(*) OVER () + 1)::INT AS decile, score, coalesce(n, 0) AS n
    FROM popularity
    LEFT JOIN (
        SELECT item_id, count(*) AS n FROM neighbor_lists WHERE rank <= 10 GROUP BY item_id
    ) USING (item_id)
)
SELECT decile, count(*) AS item_count, sum(score) / sum(sum(score)) OVER () AS train_share,
       sum(n)::BIGINT AS slots, coalesce(sum(n) / nullif(sum(sum(n)) OVER (), 0), 0) AS slot_share,
       avg((n > 0)::INT) AS coverage
FROM items
GROUP BY decile
"""

METRICS_BY_USER_SEGMENT = f"""
WITH RECURSIVE {PRODUCTION_LISTS},
relevant AS (
    SELECT CASE WHEN user_id IN (SELECT user_id FROM train) THEN 'known'
                WHEN user_id IN (SELECT user_id FROM labelled WHERE split = 'train') THEN 'thinned'
                ELSE 'new' END AS truth,
           user_id, item_id, value
    FROM labelled
    WHERE split = 'test' AND score >= 3
),
systems(system) AS (VALUES ('alone'), ('with_fallback')),
lists AS (
    SELECT system, user_id, rank, item_id FROM systems, neighbor_lists
    UNION ALL
    SELECT DISTINCT 'with_fallback', user_id, rank, popularity.item_id
    FROM relevant, popularity
    WHERE rank <= 10 AND user_id NOT IN (SELECT user_id FROM neighbor_lists)
),
cases AS (
    SELECT system, truth, {_CATALOG_SIZE}
    FROM systems, (VALUES ('known'), ('thinned'), ('new')) segments(truth)
), {METRICS}
SELECT system AS serving, truth AS segment, users, {METRIC_COLUMNS} FROM metrics
"""

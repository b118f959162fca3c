"""DuckDB SQL equivalents of the popularity and ItemKNN queries in `models`."""

from shelfrank.plans.inputs_sql import (
    RESPONSES,
    ITEM_NEIGHBORS,
    PRODUCTION_LISTS,
    SPLITS,
)

POPULARITY_RANKING = f"WITH RECURSIVE {SPLITS} SELECT * FROM popularity"

POPULARITY_RECOMMENDATIONS = f"""
WITH RECURSIVE {SPLITS}
SELECT user_id, rank::INT AS rank, item_id, score
FROM (SELECT DISTINCT user_id FROM interactions), popularity
WHERE rank <= 10
"""

BM25_WEIGHTS = f"WITH RECURSIVE {ITEM_NEIGHBORS} SELECT * FROM weights"

NEAREST_NEIGHBORS = (
    f"WITH RECURSIVE {ITEM_NEIGHBORS} SELECT * FROM neighbors WHERE rank <= 50"
)

ITEMKNN_RECOMMENDATIONS = f"""
WITH RECURSIVE {PRODUCTION_LISTS}
SELECT user_id, rank, item_id, score FROM neighbor_lists WHERE rank <= 10
"""

REQUEST_RESPONSES = (
    f"WITH RECURSIVE {RESPONSES} SELECT * EXCLUDE (requested_at) FROM answers"
)

RESPONSES_WITH_FALLBACK = f"""
WITH RECURSIVE {RESPONSES}
SELECT request_id, user_id, k,
       CASE WHEN len(a.recommendations) > 0 THEN 'itemknn' ELSE 'popularity' END AS served_by,
       user_id NOT IN (SELECT user_id FROM train) AS cold_start,
       CASE WHEN len(a.recommendations) > 0 THEN a.recommendations ELSE coalesce(popular, []) END
           AS recommendations
FROM answers a
LEFT JOIN (
    SELECT k, list(item_id ORDER BY rank) AS popular
    FROM (SELECT DISTINCT k FROM answers) JOIN popularity ON rank <= k
    GROUP BY k
) USING (k)
WHERE status = 'ok'
"""

REVIEW_LISTS = f"""
WITH RECURSIVE {PRODUCTION_LISTS},
earliest AS (
    SELECT row_number() OVER (ORDER BY min(timestamp), user_id)::INT AS sample_no, user_id
    FROM train
    GROUP BY user_id
)
SELECT sample_no, user_id,
       coalesce(list(item_id ORDER BY rank) FILTER (rank <= 10), []) AS recommendations
FROM earliest LEFT JOIN neighbor_lists USING (user_id)
WHERE sample_no <= 5
GROUP BY sample_no, user_id
"""

"""DuckDB reference SQL for the item-KNN grid search in `experiments`."""

from shelfrank.plans.evaluation_sql import NEIGHBOR_METRICS
from shelfrank.plans.inputs_sql import ITEM_NEIGHBORS, NEIGHBOR_LISTS, METRIC_COLUMNS

METRICS_BY_NEIGHBOR_COUNT = f"""
WITH RECURSIVE {ITEM_NEIGHBORS}, settings(n_neighbors) AS (VALUES (10), (20), (50), (100)),
{NEIGHBOR_LISTS}, {NEIGHBOR_METRICS}
SELECT system AS n_neighbors, users, {METRIC_COLUMNS},
       row_number() OVER (ORDER BY round(ndcg, 9) DESC, round(hit_rate, 9) DESC, system) = 1
           AS chosen
FROM metrics
WHERE truth = 'val'
"""

"""DuckDB SQL equivalents of the queries in `tracking`."""

from shelfrank.plans.evaluation_sql import NEIGHBOR_METRICS
from shelfrank.plans.inputs_sql import (
    RESPONSES,
    DECIMAL_PATTERN,
    ITEM_NEIGHBORS,
    NEIGHBOR_LISTS,
    METRIC_COLUMNS,
)

CURRENT_RUN_METRICS = """
SELECT run_id, metric, last(metric_value ORDER BY logged_at, metric_value) AS metric_value,
       count(*) AS times_logged
FROM (
    SELECT * REPLACE (
        CASE WHEN metric IN ('precision', 'recall', 'ndcg', 'hit_rate')
                  THEN 'model.' || metric || '_at_k'
             WHEN metric = 'coverage' THEN 'business.coverage'
             WHEN metric = 'revenue' THEN 'business.revenue_at_k'
             ELSE metric END AS metric)
    FROM run_metrics
    WHERE isfinite(metric_value)
)
GROUP BY run_id, metric
"""

TYPED_RUN_PARAMS = f"""
WITH entries AS (
    SELECT run_id, generate_subscripts(params, 1)::INT AS entry_no, unnest(params) AS entry
    FROM model_runs
),
classified AS (
    SELECT *, trim(entry.param_text, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') AND try_cast(bare AS BIGINT) IS NOT NULL
                     THEN 'int'
                WHEN regexp_full_match(bare, {DECIMAL_PATTERN})
                     AND isfinite(try_cast(bare AS DOUBLE)) THEN 'float'
                ELSE 'text' END AS kind
    FROM entries
)
SELECT run_id, entry_no, entry.param AS param, kind,
       CASE kind WHEN 'int' THEN try_cast(bare AS BIGINT) END AS int_value,
       CASE kind WHEN 'float' THEN try_cast(bare AS DOUBLE) END AS float_value,
       CASE kind WHEN 'text' THEN entry.param_text END AS text_value
FROM classified
"""

FINAL_MODEL_COMPARISON = f"""
WITH finals AS (
    SELECT experiment_id, tags.model_type AS model_type, run_id
    FROM model_runs
    WHERE tags.phase = 'final' AND tags.model_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, tags.model_type ORDER BY start_time DESC, run_id) = 1
)
SELECT experiment_id, model_type, run_id,
       max(metric_value) FILTER (metric = 'model.precision_at_k') AS precision,
       max(metric_value) FILTER (metric = 'model.recall_at_k') AS recall,
       max(metric_value) FILTER (metric = 'model.ndcg_at_k') AS ndcg,
       max(metric_value) FILTER (metric = 'model.hit_rate_at_k') AS hit_rate,
       max(metric_value) FILTER (metric = 'business.coverage') AS coverage,
       max(metric_value) FILTER (metric = 'business.revenue_at_k') AS revenue
FROM finals LEFT JOIN ({CURRENT_RUN_METRICS}) USING (run_id)
GROUP BY experiment_id, model_type, run_id
"""

BEST_LOGGED_BASELINE = f"""
SELECT experiment_id, model_type, run_id, ndcg, hit_rate,
       coalesce([entry.param || '=' || entry.param_text FOR entry IN params
                 IF entry.param != 'recommendation_k' AND entry.param_text IS NOT NULL], [])
           AS config
FROM ({FINAL_MODEL_COMPARISON}) JOIN model_runs USING (experiment_id, run_id)
WHERE model_type != 'popularity' AND ndcg IS NOT NULL AND hit_rate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY experiment_id ORDER BY ndcg DESC, hit_rate DESC, model_type) = 1
"""

RUN_METRIC_DELTAS = f"""
SELECT run_id, metric, experiment_id, metric_value, lag(run_id) OVER by_start AS previous_run_id,
       lag(metric_value) OVER by_start AS previous_value, metric_value - previous_value AS delta
FROM ({CURRENT_RUN_METRICS}) JOIN model_runs USING (run_id)
WHERE tags.source = 'dvc_pipeline'
WINDOW by_start AS (PARTITION BY experiment_id, metric ORDER BY start_time, run_id)
"""

_ALIASES = """
aliases AS (
    SELECT experiment_id, alias_name, model_version, run_id
    FROM alias_moves
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, alias_name ORDER BY moved_at DESC, move_id DESC) = 1
)"""

STAGED_VERSIONS = f"""
WITH {_ALIASES}
SELECT experiment_id, run_id,
       (SELECT coalesce(max(model_version), 0) + 1 FROM alias_moves m
        WHERE m.experiment_id = r.experiment_id) AS model_version,
       (SELECT model_version FROM aliases a
        WHERE a.experiment_id = r.experiment_id AND alias_name = 'staging') AS previous_version
FROM model_runs r
WHERE tags.source = 'dvc_pipeline' AND tags.model_type = 'itemknn'
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) = 1
"""

REGISTRY_AFTER_PROMOTION = f"""
WITH {_ALIASES},
promoted AS (
    SELECT * REPLACE ('production' AS alias_name) FROM aliases WHERE alias_name = 'staging'
)
SELECT experiment_id, alias_name, coalesce(p.model_version, a.model_version) AS model_version,
       coalesce(p.run_id, a.run_id) AS run_id,
       CASE WHEN a.run_id IS NULL THEN 'inserted'
            WHEN p.run_id != a.run_id OR p.model_version != a.model_version THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM aliases a FULL JOIN promoted p USING (experiment_id, alias_name)
"""

METRICS_BY_ALIAS = f"""
WITH RECURSIVE {ITEM_NEIGHBORS},
settings(n_neighbors, alias_name) AS (VALUES (50, 'production'), (20, 'staging')),
{NEIGHBOR_LISTS}, {NEIGHBOR_METRICS},
entries AS (
    SELECT system, count(*) OVER (PARTITION BY user_id, item_id) = 2 AS shared
    FROM matched
    WHERE truth = 'val' AND item_id IS NOT NULL
)
SELECT alias_name, users, {METRIC_COLUMNS},
       (SELECT coalesce(avg(shared::INT), 0) FROM entries WHERE system = n_neighbors)
           AS shared_share
FROM metrics JOIN settings ON system = n_neighbors
WHERE truth = 'val'
"""

PRODUCTION_LINEAGE = f"""
WITH {_ALIASES},
cutoffs AS (
    SELECT run_id, last(int_value ORDER BY entry_no) AS k
    FROM ({TYPED_RUN_PARAMS})
    WHERE param = 'recommendation_k'
    GROUP BY run_id
),
scores AS (
    SELECT run_id,
           max(metric_value) FILTER (metric = 'model.precision_at_k') AS precision,
           max(metric_value) FILTER (metric = 'model.recall_at_k') AS recall,
           max(metric_value) FILTER (metric = 'model.ndcg_at_k') AS ndcg,
           max(metric_value) FILTER (metric = 'model.hit_rate_at_k') AS hit_rate,
           max(metric_value) FILTER (metric = 'business.coverage') AS coverage,
           max(metric_value) FILTER (metric = 'business.revenue_at_k') AS revenue
    FROM ({CURRENT_RUN_METRICS})
    GROUP BY run_id
)
SELECT p.experiment_id, p.model_version, run_id,
       (SELECT model_version FROM aliases
        WHERE alias_name = 'staging' AND experiment_id = p.experiment_id) AS staging_version,
       r.tags.model_type AS model_type, r.status,
       CASE WHEN r.run_id IS NOT NULL THEN r.tags.source IS NOT DISTINCT FROM 'dvc_pipeline' END
           AS from_pipeline,
       k,
       CASE WHEN r.run_id IS NOT NULL THEN (
           SELECT count(*) FROM model_runs n
           WHERE n.experiment_id = p.experiment_id AND n.tags.source = 'dvc_pipeline'
             AND n.start_time > r.start_time) END AS newer_runs,
       {METRIC_COLUMNS}
FROM aliases p
LEFT JOIN model_runs r USING (run_id)
LEFT JOIN cutoffs USING (run_id)
LEFT JOIN scores USING (run_id)
WHERE alias_name = 'production'
"""

RESPONSES_BY_RELEASE = f"""
WITH RECURSIVE {RESPONSES}
SELECT round_no, request_id, user_id, k, model_version::BIGINT AS model_version,
       CASE WHEN a.status = 'ok' AND round_no = 1 THEN 'unavailable' ELSE a.status END AS status,
       CASE WHEN a.status = 'ok' AND round_no = 2 THEN popular[1:k]
            WHEN round_no = 3 THEN a.recommendations END AS recommendations
FROM answers a,
     (VALUES (1, NULL), (2, 1), (3, 2)) releases(round_no, model_version),
     (SELECT coalesce(list(item_id ORDER BY rank), []) AS popular FROM popularity)
"""

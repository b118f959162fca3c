"""Tests for the bounds that sampling, estimation and tuning queries must meet with default settings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pandas as pd
import pytest

from shelfrank.evaluation.metrics import METRICS
from shelfrank.plans import (
    evaluation_sql,
    experiments_sql,
    inputs_sql,
    models_sql,
    get_named_queries,
    preparation_sql,
)
from tests.support import connect_duckdb, get_data_dir

USER_ITEM_COLUMNS = ["user_id", "item_id"]
METRIC_COLUMNS = ["users", *METRICS]
# Accuracy checks need at least a few hundred items to be meaningful.
LARGER_SAMPLE_QUERIES = {
    "train_als_model",
    "approx_als_recommendations",
    "train_bpr_model",
    "train_neural_model",
    "rerank_neighbor_candidates",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries in a thread pool. Each test must be named `test_<query>`."""
    queries = get_named_queries()
    pool = ThreadPoolExecutor(6)

    @cache
    def submit_query(name):
        data_dir = get_data_dir(
            "sf0.01" if name in LARGER_SAMPLE_QUERIES else "sf0.001"
        )
        return pool.submit(lambda: queries[name](spark, data_dir).toPandas())

    for item in request.session.items:
        if item.module is request.module:
            submit_query(item.name.removeprefix("test_"))
    yield lambda name: submit_query(name).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(request, results) -> pd.DataFrame:
    return results(request.node.name.removeprefix("test_"))


@cache
def sql(statement: str, size: str = "sf0.001") -> pd.DataFrame:
    with connect_duckdb(get_data_dir(size)) as connection:
        return connection.execute(statement).df()


def split(name: str, size: str = "sf0.001") -> pd.DataFrame:
    return sql(preparation_sql.KCORE_SPLITS, size).query(f"split == '{name}'")


def is_within_sampling_error(count, expected) -> bool:
    return bool(np.all(np.abs(count - expected) <= 6 * np.sqrt(expected) + 6))


def compute_all_scores(factors: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the full user-item score matrix and a mask of the pairs in the training set."""
    users, items = (
        factors[factors.kind == kind].sort_values("id") for kind in ("user", "item")
    )
    seen = pd.crosstab(
        *(split("train", "sf0.01")[column] for column in USER_ITEM_COLUMNS)
    )
    assert list(users.id) == list(seen.index) and list(items.id) == list(seen.columns)
    assert np.stack(factors.factors).shape[1] == 100
    scores = np.stack(users.factors) @ np.stack(items.factors).T + np.asarray(
        items.get("bias", 0)
    )
    return pd.DataFrame(scores, seen.index, seen.columns), seen.to_numpy() > 0


def compute_train_auc(factors: pd.DataFrame) -> float:
    scores, seen = map(np.asarray, compute_all_scores(factors))
    user_idx, item_idx = np.nonzero(seen)
    correctly_ranked = (scores[user_idx] < scores[user_idx, item_idx][:, None]) & ~seen[
        user_idx
    ]
    return np.mean(correctly_ranked.sum(axis=1) / (~seen[user_idx]).sum(axis=1))


def test_tune_from_parameter_file(rows):
    assert rows.groupby("model").config.nunique().to_dict() == {"itemknn": 4, "svd": 24}
    assert "25_300_0.005_0.1" in set(rows.config) and not rows.diverged.any()
    assert (rows.test_ndcg.notna() == rows.chosen).all()
    for _, grid in rows.groupby("model"):
        assert list(grid[grid.chosen].ndcg) == pytest.approx(
            [grid.ndcg.max()], abs=1e-9
        )
    knn_trials, svd_trials = (rows[rows.model == model] for model in ("itemknn", "svd"))
    expected = sql(experiments_sql.METRICS_BY_NEIGHBOR_COUNT).sort_values("n_neighbors")
    assert np.allclose(knn_trials[METRIC_COLUMNS], expected[METRIC_COLUMNS])
    assert list(knn_trials.chosen) == list(expected.chosen)
    assert knn_trials.train_rmse.isna().all()
    assert (svd_trials.train_rmse < np.log1p(split("train").score).std(ddof=0)).all()


def test_baseline_experiment(rows):
    phases = dict(list(rows.groupby("phase")))
    assert sorted(phases["baseline"].model) == [
        "als",
        "bpr",
        "itemknn",
        "popularity",
        "svd",
    ]
    (best_model,) = set(rows[rows.chosen].model)
    assert rows.chosen.sum() == 3 and set(phases["tuning"].model) == {best_model}
    assert set(phases["final"].model) == {"popularity", "svd", best_model}
    expected = sql(experiments_sql.METRICS_BY_NEIGHBOR_COUNT).query("n_neighbors == 20")
    assert np.allclose(
        phases["baseline"].query("model == 'itemknn'").ndcg, expected.ndcg
    )


def test_neural_experiment(rows):
    assert rows.phase.value_counts().to_dict() == {"dev": 4, "tuning": 1, "final": 3}
    assert rows.chosen.sum() == 3 and rows[rows.chosen].config.nunique() == 1
    assert (rows.epochs_trained.between(1, 50) == (rows.model == "mlp")).all()
    assert np.allclose(
        rows.query("config == '50'").ndcg, sql(evaluation_sql.PRODUCTION_METRICS).ndcg
    )


def test_retrain_and_compare_runs(rows):
    rows = rows.set_index("run_no").sort_index()
    assert (
        list(rows.run_group)
        == ["itemknn_n_neighbors20"] + ["itemknn_n_neighbors50"] * 3
    )
    assert list(rows.k) == [10, 5, 10, 10]
    assert list(rows.data_version.factorize()[0]) == [0, 0, 0, 1]
    before_merge, after_merge = map(
        sql,
        (preparation_sql.WEIGHTED_INTERACTIONS, preparation_sql.MERGED_INTERACTIONS),
    )
    assert list(rows.row_count) == [len(before_merge)] * 3 + [len(after_merge)]
    assert np.allclose(
        rows.loc[[3], METRIC_COLUMNS], sql(evaluation_sql.PRODUCTION_METRICS)
    )

    comparison = rows[["previous_run", "same_data", "ndcg_delta"]]
    assert comparison.loc[[1, 2]].isna().all(axis=None)
    assert list(comparison.loc[3]) == pytest.approx(
        [1, True, rows.ndcg[3] - rows.ndcg[1]], abs=1e-9
    )
    assert list(comparison.loc[4]) == pytest.approx(
        [3, False, rows.ndcg[4] - rows.ndcg[3]], abs=1e-9
    )


def test_train_als_model(rows):
    assert list(rows.columns) == ["kind", "id", "factors"]
    assert compute_train_auc(rows) >= 0.85


def test_approx_als_recommendations(rows, results):
    scores, seen = compute_all_scores(results("train_als_model"))
    user_idx = scores.index.get_indexer(rows.user_id)
    item_idx = scores.columns.get_indexer(rows.item_id)
    unseen_scores = np.where(seen, -np.inf, scores)
    assert list(rows.columns) == ["user_id", "rank", "item_id", "score"]
    assert len(rows) == len(rows.drop_duplicates(USER_ITEM_COLUMNS)) == 10 * len(scores)
    assert rows["rank"].max() == 10
    assert np.allclose(rows.score, unseen_scores[user_idx, item_idx])
    assert (
        np.mean(rows.score >= np.sort(unseen_scores, axis=1)[user_idx, -10] - 1e-9)
        >= 0.9
    )


def test_train_bpr_model(rows):
    assert not rows[rows.kind == "user"].bias.any()
    assert compute_train_auc(rows) >= 0.65


def test_train_neural_model(rows):
    (best,) = rows[rows.kept].itertuples()
    assert sorted(rows.epoch) == list(range(1, min(50, best.epoch + 5) + 1))
    assert best.epoch == rows[rows.improved].epoch.max() and best.holdout_loss < 0.5


def test_rerank_neighbor_candidates(rows):
    candidates = sql(
        f"WITH RECURSIVE {inputs_sql.PRODUCTION_LISTS} FROM neighbor_lists WHERE rank <= 100",
        "sf0.01",
    )
    counts = candidates.groupby("user_id").size()
    matched = rows.merge(candidates, on=USER_ITEM_COLUMNS, suffixes=("", "_offered"))
    assert (
        len(matched) == len(rows)
        and (matched.candidate_rank == matched.rank_offered).all()
    )
    assert (rows.candidates == rows.user_id.map(counts)).all()
    assert (
        rows.groupby("user_id").item_id.nunique().to_dict()
        == counts.clip(upper=10).to_dict()
    )
    sorted_rows = rows.sort_values(
        ["user_id", "score", "item_id"], ascending=[True, False, True]
    )
    assert (sorted_rows["rank"] == sorted_rows.groupby("user_id").cumcount() + 1).all()

    relevant = split("val", "sf0.01").query("score >= 3")
    random_hits = 10 * len(relevant) / split("train", "sf0.01").item_id.nunique()
    assert (
        rows.merge(relevant, on=USER_ITEM_COLUMNS).user_id.nunique() > 3 * random_hits
    )


def test_score_scaling_study(rows):
    targets = {"raw": split("train").score, "log1p": np.log1p(split("train").score)}
    assert sorted(zip(rows.scaling, map(float, rows.learning_rate), strict=True)) == [
        (scaling, rate) for scaling in sorted(targets) for rate in (0.005, 0.02)
    ]
    for row in rows.itertuples():
        target = targets[row.scaling]
        assert (row.max_target, row.mean_rmse) == pytest.approx(
            (target.max(), target.std(ddof=0))
        )
        assert row.diverged == np.isnan(row.train_rmse) == np.isnan(row.ndcg)
        assert row.scaling == "raw" or row.train_rmse < row.mean_rmse


def test_item_bias_popularity_correlation(rows):
    popularity = split("train").groupby("item_id").score.sum().to_dict()
    assert set(rows.epochs) == {20, 100, 300}
    for _, items in rows.groupby("epochs"):
        assert items.set_index("item_id").popularity.to_dict() == popularity
        assert np.allclose(
            items.spearman, items.bias.rank().corr(items.popularity.rank())
        )


def test_approx_item_neighbors(rows):
    exact = sql(models_sql.NEAREST_NEIGHBORS)
    matched = rows.merge(exact, on=["item_id", "neighbor_id"])
    assert list(rows.columns) == list(exact.columns) and set(rows.item_id) == set(
        exact.item_id
    )
    assert len(matched) >= 0.9 * len(exact) and np.allclose(
        matched.similarity_x, matched.similarity_y
    )


def test_approx_split_cutoffs(rows):
    timestamps = sql(preparation_sql.WEIGHTED_INTERACTIONS).timestamp
    quantiles = {"train_end": 0.6, "val_end": 0.8}
    assert sorted(rows.boundary) == list(quantiles)
    for row in rows.itertuples():
        tolerance = 0.001 + 1 / len(timestamps)
        assert (timestamps < row.cutoff).mean() <= quantiles[row.boundary] + tolerance
        assert (timestamps <= row.cutoff).mean() >= quantiles[row.boundary] - tolerance
        assert (row.rows_through, row.total_rows) == (
            (timestamps <= row.cutoff).sum(),
            len(timestamps),
        )


def test_labelled_training_pairs(rows):
    train, (negatives, positives) = split("train"), (
        group for _, group in rows.groupby("label")
    )
    assert len(rows) == 5 * len(train)
    assert not rows.duplicated(["user_id", "positive_item_id", "draw"]).any()
    assert (
        len(positives.merge(train, on=USER_ITEM_COLUMNS))
        == len(positives)
        == len(train)
    )
    assert not positives.draw.any()
    seen = pd.crosstab(train.user_id, train.item_id)
    history_lengths = seen.sum(axis=1)
    item_count = seen.shape[1]
    collision_prob = (history_lengths / item_count) ** 11
    assert is_within_sampling_error(
        len(negatives.merge(train, on=USER_ITEM_COLUMNS)),
        (4 * history_lengths * collision_prob).sum(),
    )
    per_unseen_item = (
        history_lengths * (1 - collision_prob) / (item_count - history_lengths)
    ).fillna(0)
    expected = 4 * (collision_prob @ seen + per_unseen_item @ (1 - seen))
    assert is_within_sampling_error(
        negatives.item_id.value_counts().reindex(seen.columns, fill_value=0), expected
    )


def test_loss_holdout_split(rows):
    train = split("train").merge(rows, on=USER_ITEM_COLUMNS)
    holdout_count = len(train) - 9 * len(train) // 10
    assert len(rows) == len(train) and (train.role == "holdout").sum() == holdout_count
    for column in ("timestamp", *USER_ITEM_COLUMNS):
        lower_half = train.sort_values(column).head(len(train) // 2)
        assert is_within_sampling_error(
            (lower_half.role == "holdout").sum(), holdout_count / 2
        )


def test_price_text_sample(rows):
    population = sql(
        f"WITH {inputs_sql.PRICE_ROWS} SELECT DISTINCT itemid, timestamp, value FROM price_rows"
    )
    assert sorted(rows.merge(population).sample_no) == list(range(1, 21))

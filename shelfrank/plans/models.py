"""Queries that train models and generate recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.serve import publish_lists, publish_reranked, serve_requests
from shelfrank.jobs.train import train
from shelfrank.models import (
    BiasedSvd,
    ImplicitAls,
    ItemKnn,
    Model,
    NeuralScorer,
    BayesianPersonalizedRanking,
    PopularityRecommender,
)
from shelfrank.models.als import recommend_approx
from shelfrank.models.embeddings import get_factor_table
from shelfrank.models.itemknn import compute_bm25_weights, get_item_neighbors
from shelfrank.operators.frames import create_local_df
from shelfrank.plans.inputs import QueryInputs
from shelfrank.serving import answer_with_fallback, review_lists
from shelfrank.settings import PRODUCTION_PARAMETERS
from shelfrank.sources.shop import REQUESTS_TABLE


def _publish_and_read_lists(
    inputs: QueryInputs, model: Model, users: DataFrame | None = None
) -> DataFrame:
    return publish_lists(model, inputs.location("lists"), users).read("ranked")


def _load_requests(inputs: QueryInputs) -> DataFrame:
    return inputs.shop.table(REQUESTS_TABLE).drop("requested_at")


def popularity_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all items in the train split by total score."""
    return QueryInputs(spark, sf_dir).fit(PopularityRecommender()).table("ranking")


def popularity_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the 10 most popular items to every user, including cold-start users."""
    inputs = QueryInputs(spark, sf_dir)
    return inputs.fit(PopularityRecommender()).recommend(inputs.interactions)


def bm25_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training rows with the BM25 weights used to compute item similarities."""
    weights_df = compute_bm25_weights(QueryInputs(spark, sf_dir).splits.train).entries
    return weights_df.select("user_id", "item_id", "x", "idf", "weight")


def train_itemknn_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the production ItemKNN model and return each item's 50 nearest neighbours."""
    inputs = QueryInputs(spark, sf_dir)
    interactions_path = inputs.interactions_store.location
    model = train(
        spark,
        interactions_path,
        inputs.workspace.model,
        inputs.ledger,
        PRODUCTION_PARAMETERS,
    )
    return get_item_neighbors(model)


def approx_item_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the production model's item neighbours with at least 90% recall.

    Avoids generating every item pair for users with long interaction histories.
    """
    recommender = ItemKnn(**PRODUCTION_PARAMETERS.model_config, recall=0.9)
    return get_item_neighbors(QueryInputs(spark, sf_dir).fit(recommender))


def itemknn_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the production model's top 10 unseen items for every known user."""
    inputs = QueryInputs(spark, sf_dir)
    return _publish_and_read_lists(inputs, inputs.production_model)


def serve_request_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the production model's top-k response to each request, using the requested k."""
    inputs = QueryInputs(spark, sf_dir)
    store = serve_requests(
        _load_requests(inputs), inputs.production_model, inputs.location("served")
    )
    return store.read("answers")


def serve_with_popularity_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve valid requests, falling back to popular items if the production model returns none."""
    inputs = QueryInputs(spark, sf_dir)
    return answer_with_fallback(
        _load_requests(inputs), *inputs.production_and(PopularityRecommender())
    )


def staging_review_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return production recommendations for the five earliest users, for manual review."""
    return review_lists(QueryInputs(spark, sf_dir).production_model)


def train_als_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the implicit-feedback ALS model and return its user and item factors."""
    return get_factor_table(QueryInputs(spark, sf_dir).fit(ImplicitAls()))


def als_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ALS model's top 10 unseen items for every known user."""
    inputs = QueryInputs(spark, sf_dir)
    return _publish_and_read_lists(inputs, inputs.fit(ImplicitAls()))


def approx_als_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the ALS recommendations by scoring each user against only some item clusters."""
    return recommend_approx(QueryInputs(spark, sf_dir).fit(ImplicitAls()))


def train_svd_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the biased SVD model and return its biases, factors and global mean."""
    model = QueryInputs(spark, sf_dir).fit(BiasedSvd())
    factors_df = get_factor_table(model)
    global_mean = model.params["global_mean"]
    mean_rows = [] if global_mean is None else [("global", 0, global_mean, [])]
    return factors_df.unionByName(
        create_local_df(spark, mean_rows, factors_df.schema.simpleString())
    )


def svd_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the biased SVD model's top 10 items for every user, including cold-start users."""
    inputs = QueryInputs(spark, sf_dir)
    return _publish_and_read_lists(inputs, inputs.fit(BiasedSvd()), inputs.interactions)


def train_bpr_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the Bayesian Personalized Ranking (BPR) model and return factors and item biases."""
    return get_factor_table(
        QueryInputs(spark, sf_dir).fit(BayesianPersonalizedRanking())
    )


def bpr_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the BPR model's top 10 unseen items for every known user."""
    inputs = QueryInputs(spark, sf_dir)
    return _publish_and_read_lists(inputs, inputs.fit(BayesianPersonalizedRanking()))


def train_neural_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the neural scorer and return per-epoch losses, marking the checkpointed epoch."""
    return QueryInputs(spark, sf_dir).fit(NeuralScorer()).table("loss_curve")


def neural_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the neural scorer's top 10 unseen items for every known user."""
    inputs = QueryInputs(spark, sf_dir)
    return _publish_and_read_lists(inputs, inputs.fit(NeuralScorer()))


def rerank_neighbor_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerank each user's 100 ItemKNN candidates with the neural scorer and return the top 10."""
    inputs = QueryInputs(spark, sf_dir)
    model_paths = (
        model.store.location for model in inputs.production_and(NeuralScorer())
    )
    return publish_reranked(spark, *model_paths, inputs.location("lists")).read(
        "ranked"
    )

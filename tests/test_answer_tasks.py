"""Test task sizing when serving recommendation requests."""

from __future__ import annotations

import re

from shelfrank.models import ItemKnn, PopularityRecommender, itemknn
from shelfrank.operators import sizing
from shelfrank.streaming import tables
from shelfrank.streaming.runner import await_all
from tests.support import assert_same_rows, get_final_plan, make_interactions
from tests.test_item_neighbors import to_train_df, generate_score_matrix


def test_repartitions_long_history_votes_before_aggregation(spark, monkeypatch):
    model = ItemKnn(n_neighbors=7).fit(to_train_df(spark, generate_score_matrix(90)))
    expected = model.recommend(k=5).collect()
    monkeypatch.setattr(itemknn, "SHORT_HISTORY", 30)
    monkeypatch.setattr(itemknn, "TASK_VOTES", 100)
    recommendations_df = model.recommend(k=5)
    assert_same_rows(recommendations_df.collect(), expected)
    repartition_pattern = (
        r"hashpartitioning\(user_id#\d+L, item_id#\d+L, 10\), REPARTITION_BY_NUM"
    )
    assert re.search(repartition_pattern, get_final_plan(recommendations_df))


def test_large_request_batch_uses_more_shuffle_partitions(spark, tmp_path, monkeypatch):
    model = PopularityRecommender().fit(make_interactions(spark, [(1, 1, 1)]))
    plans = []
    spark.range(20_000).toDF("user_id").write.parquet(
        source_path := str(tmp_path / "requests")
    )

    def capture_plan(batch_df, _):
        plans.append(get_final_plan(batch_df.distinct()))
        return batch_df.limit(1)

    monkeypatch.setattr(sizing, "TASK_BYTES", 2000)
    monkeypatch.setattr(tables, "answer_requests", capture_plan)
    requests_df = spark.readStream.schema("user_id bigint").parquet(source_path)
    await_all(tables.keep_answering(requests_df, model, str(tmp_path / "answers")))
    assert int(re.search(r"hashpartitioning\(user_id#\d+L, (\d+)\)", plans[0])[1]) >= 20

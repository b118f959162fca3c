"""Tests for how users are partitioned into blocks for ranking."""

from __future__ import annotations

from unittest.mock import Mock

from shelfrank.models import ItemKnn, itemknn
from tests.support import make_interactions


def test_rare_item_users_are_colocated_and_hot_item_users_are_distributed(
    spark, monkeypatch
):
    rare_item_rows = [(user, 1 + user % 40, 1) for user in range(400)]
    hot_item_rows = [(user, 0, 1) for user in range(1600)]
    model = ItemKnn(n_neighbors=5).fit(
        make_interactions(spark, rare_item_rows + hot_item_rows)
    )
    monkeypatch.setattr(itemknn, "BLOCK_VOTES", 1250)
    monkeypatch.setattr(itemknn, "map_blocks", Mock(wraps=itemknn.map_blocks))
    model.recommend()
    blocks_df, _, num_blocks, *_ = itemknn.map_blocks.call_args.args
    assert blocks_df.filter("neighbor_id IS NOT NULL").count() == 40 + num_blocks
    assert (
        max(row["count"] for row in blocks_df.groupBy("block").count().collect())
        < 2 * 2000 / num_blocks
    )

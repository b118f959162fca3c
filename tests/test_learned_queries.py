"""Tests for holdout accuracy and output invariants of queries that depend on model training."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shelfrank.concurrency import run_concurrently
from shelfrank.models import ImplicitAls
from shelfrank.models.als import recommend_approx
from shelfrank.plans import preparation_sql
from shelfrank.plans.inputs import QueryInputs
from tests.support import connect_duckdb, get_data_dir


@pytest.fixture(scope="module")
def splits():
    with connect_duckdb(get_data_dir("sf0.01")) as connection:
        return dict(
            list(connection.execute(preparation_sql.KCORE_SPLITS).df().groupby("split"))
        )


def assert_full_unseen_lists(
    recommendations_pdf: pd.DataFrame, train_pdf: pd.DataFrame
) -> None:
    assert recommendations_pdf.groupby(
        "user_id"
    ).item_id.nunique().to_dict() == dict.fromkeys(train_pdf.user_id, 10)
    assert recommendations_pdf.merge(train_pdf, on=["user_id", "item_id"]).empty
    sorted_pdf = recommendations_pdf.sort_values(
        ["user_id", "score", "item_id"], ascending=[True, False, True]
    )
    assert (sorted_pdf["rank"] == sorted_pdf.groupby("user_id").cumcount() + 1).all()


def test_approximate_recommendations_have_high_overlap_with_exact(spark, splits):
    model = QueryInputs(spark, get_data_dir("sf0.01")).fit(
        ImplicitAls(factors=30, iterations=5)
    )
    exact_pdf, approx_pdf = run_concurrently(
        spark, model.recommend().toPandas, lambda: recommend_approx(model).toPandas()
    )
    assert_full_unseen_lists(approx_pdf, splits["train"])
    assert len(approx_pdf.merge(exact_pdf, on=["user_id", "item_id"])) > 0.93 * len(
        exact_pdf
    )

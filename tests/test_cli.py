"""Test the CLI end to end, from loading CSV exports to serving the production model."""

from __future__ import annotations

import shlex

import pytest

from shelfrank import cli
from shelfrank.sources.csv_files import write_csv
from shelfrank.sources.shop import EXPORT_SCHEMAS
from shelfrank.sources.store import MissingOutputError, TableStore
from tests.shops import write_simple_shop


@pytest.fixture
def shop(spark, tmp_path):
    return write_simple_shop(spark, tmp_path / "sources")


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str) -> str:
        cli.run(
            spark, cli.parse_args([*shlex.split(command), "--workspace", str(tmp_path)])
        )
        return capsys.readouterr().out

    return run_command


def test_production_model_keeps_serving_while_newer_model_is_staged(
    spark, run, shop, tmp_path
):
    sources_arg = f"--sources {shop.folder}"
    params_arg = f"--params {tmp_path}/newer.yaml"
    (tmp_path / "newer.yaml").write_text("model: {type: popularity}")

    def serve_cold_start_user():
        run(f"serve {sources_arg}")
        return (
            TableStore(spark, tmp_path / "served")
            .read("answers")
            .filter("user_id = 999")
            .first()
        )

    def count_cold_start_recommendations():
        return len(serve_cold_start_user().recommendations)

    run(f"reproduce {sources_arg}")
    with pytest.raises(MissingOutputError, match="no model in production"):
        run("recommend")
    assert serve_cold_start_user().status == "unavailable"
    run("promote --stage staging")
    assert "|5 " in run("review --alias staging")
    assert "inserted" in run("promote --stage production")

    run(f"train {params_arg}")
    assert "ndcg" in run(f"evaluate {params_arg}")
    assert run("deltas").count("model.ndcg_at_k") == 2
    run(f"promote --stage staging {params_arg}")
    assert "shared_share" in run("compare")
    assert count_cold_start_recommendations() == 0
    assert "updated" in run("promote --stage production")
    assert count_cold_start_recommendations() == 10
    assert "ranked, lists" in run("recommend")
    assert "|popularity|FINISHED|true " in run("lineage")

    (tmp_path / "shorter.yaml").write_text("{model: {type: popularity}, k: 5}")
    assert run(f"retrain --params {tmp_path}/shorter.yaml").count("|NULL ") == 2 * 3
    assert run("deltas").count("model.ndcg_at_k") == 2

    # Training commits a model, then its metadata. Versions 1 and 3 were promoted; 7 is the latest model.
    run(f"train {params_arg}")
    expired_paths = run(f"expired {tmp_path}/model").split()
    assert expired_paths == [
        f"{tmp_path}/model/v00000{version}" for version in (2, 4, 5, 6)
    ]


def test_data_commands_read_upstream_outputs(spark, run, shop, tmp_path):
    for name in EXPORT_SCHEMAS:
        write_csv(shop.table(name), f"{tmp_path}/exports/{name}.csv")
    loaded_arg = f"--sources {tmp_path}/loaded"
    sources_arg = f"--sources {shop.folder}"

    assert "|181 " in run(
        f"load --exports {tmp_path}/exports {loaded_arg} --single-line"
    )
    assert "timestamp_null" in run(f"validate {loaded_arg}")
    assert "unreadable" in run(f"audit-prices {loaded_arg} --strict")
    assert "result" in run(f"query overall_funnel {loaded_arg}")
    assert "prices" in run(f"stream prices {loaded_arg}")
    assert "quarantine" in run(f"ingest {sources_arg}")
    run(f"export {loaded_arg}")
    run(f"preprocess {loaded_arg}")
    run(f"merge {sources_arg}")
    assert (
        TableStore(spark, tmp_path / "interactions").read("interactions").count() == 181
    )
    assert run(f"experiment grid {loaded_arg}").count("|tuning|") == 4

"""Test reading and writing CSV exports."""

from __future__ import annotations

import pytest

from shelfrank.jobs.exchange import convert_exports_to_parquet
from shelfrank.sources.csv_files import (
    CsvShopSource,
    RowCountError,
    read_csv,
    write_csv,
)
from shelfrank.sources.shop import EXPORT_SCHEMAS
from tests.support import rows_of, session_settings

SCHEMA = "id bigint, text string"


@pytest.fixture(scope="module")
def exported(odd_shop, tmp_path_factory):
    csv_source = CsvShopSource(odd_shop.spark, tmp_path_factory.mktemp("exports"))
    row_counts = {
        name: write_csv(odd_shop.table(name), csv_source.path(name))
        for name in EXPORT_SCHEMAS
    }
    return csv_source, row_counts


def read_text(spark, data_dir, content):
    (data_dir / "file.csv").write_bytes(content.encode())
    return rows_of(read_csv(spark, str(data_dir / "file.csv"), SCHEMA))


def test_round_trip_preserves_values_except_empty_strings(odd_shop, exported, tmp_path):
    csv_source, row_counts = exported
    parquet_source = convert_exports_to_parquet(csv_source, tmp_path, row_counts)
    for name in EXPORT_SCHEMAS:
        assert rows_of(parquet_source.table(name)) == rows_of(
            odd_shop.table(name).replace("", None)
        )


def test_detects_row_count_mismatch(exported, tmp_path):
    csv_source, row_counts = exported
    with pytest.raises(RowCountError, match="category_tree"):
        convert_exports_to_parquet(
            csv_source,
            tmp_path,
            row_counts | {"category_tree": row_counts["category_tree"] + 1},
        )


def test_reports_missing_export_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_events.csv"):
        convert_exports_to_parquet(CsvShopSource(spark, tmp_path), tmp_path / "loaded")
    assert not list(tmp_path.iterdir())


def test_resolves_columns_by_name_and_ignores_extras(spark, tmp_path):
    assert read_text(spark, tmp_path, "text,extra,id\nNA,x,1\n,,\n") == [
        (1, "NA"),
        (None, None),
    ]


def test_preserves_embedded_newlines_in_spreadsheet_export(spark, tmp_path):
    content = '\ufeffid,text\r\n1,"a\nb"\r\n2,c\r\n'
    assert read_text(spark, tmp_path, content) == [(1, "a\nb"), (2, "c")]


def test_rejects_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns .'text'"):
        read_text(spark, tmp_path, "id,other\n1,a\n")


def test_rejects_value_of_wrong_type(spark, tmp_path):
    with pytest.raises(Exception, match="file.csv"):
        read_text(spark, tmp_path, "id,text\n1.5,a\n")


def test_rejects_directory_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,text\n1,a\n")
    (tmp_path / "b.csv").write_bytes(b"id,text\r\n2,b\r\n")
    with pytest.raises(ValueError, match="CR LF"):
        read_csv(spark, str(tmp_path), "id int, text string")


def test_only_single_line_exports_are_split_into_partitions(spark, tmp_path):
    (tmp_path / "category_tree.csv").write_text(
        "categoryid,parentid\n" + "1,2\n" * 1000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for single_line_tables, expected_partitions in [
            (["shop_events"], 1),
            (["category_tree"], 5),
        ]:
            df = CsvShopSource(spark, tmp_path, single_line_tables).table(
                "category_tree"
            )
            assert (df.count(), df.rdd.getNumPartitions()) == (
                1000,
                expected_partitions,
            )

"""End-to-end tests with one case for each of the five stages. The email address is synthetic."""

from __future__ import annotations

import corpus_pipeline
from shelfrank.llm import queries
from shelfrank.llm.pieces import SentencePieceCodec
from tests.llm.corpora import EDGE_CASE_ROWS, documents, keeps_extras, generate_prose
from tests.support import append_parquet_file


def write_sources(spark, data_dir, rows, labels, benchmark_items) -> str:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    append_parquet_file(data_dir, "labels", labels, "doc_id bigint, quality int")
    append_parquet_file(
        data_dir, "benchmark", enumerate(benchmark_items), "item_id bigint, text string"
    )
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {n: generate_prose(90, n) for n in range(60)}
    low_quality_docs = {
        n: generate_prose(90, n).upper().replace(" ", "!! ") for n in range(100, 130)
    }
    benchmark_item = generate_prose(25, 500)
    pii_text = f"{generate_prose(50, 501)} ann@example.org {generate_prose(50, 502)}"
    stage_cases = {
        200: clean_docs[7].replace(" ", "  "),
        201: f"{generate_prose(50, 503)} {benchmark_item}",
        202: pii_text,
    }
    labels = [(n, 1) for n in range(40)] + [(n, 0) for n in range(100, 120)]
    data_dir = write_sources(
        spark,
        tmp_path,
        [*(clean_docs | low_quality_docs | stage_cases).items(), *EDGE_CASE_ROWS],
        labels,
        [benchmark_item],
    )

    codec = SentencePieceCodec(
        queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    rows = codec.decode(corpus_pipeline.run(spark, data_dir)).collect()
    redacted_text = pii_text.replace("ann@example.org", "<EMAIL>")
    texts = {row.doc_id: row.text for row in rows if row.doc_id in range(300)}
    assert texts == clean_docs | {202: redacted_text}
    assert {row.n_chars for row in rows} == {None, len(redacted_text)} and all(
        map(keeps_extras, rows)
    )
    doc_ids = [row.doc_id for row in rows]
    assert (doc_ids.count(1005), doc_ids.count(None)) == (2, 1)


def test_empty_sources(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_sources(spark, tmp_path, [], [], [])).collect()
        == []
    )

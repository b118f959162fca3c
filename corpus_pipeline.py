"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes (spark, docs, source directory) and processes the previous stage's full output.
All but the last preserve the columns of `docs`, including extra ones, and empty input yields empty
output. The source directory contains the ``documents``, quality ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.decontamination import Decontaminator
from shelfrank.llm.frames import unique_column_name
from shelfrank.llm.pieces import SentencePieceCodec
from shelfrank.llm.pii import PiiBootstrapper
from shelfrank.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    fit_quality_model,
    read_table,
    get_tokenizer_path,
)
from shelfrank.llm.simhash import SimHash
from shelfrank.session import build_session
from shelfrank.sources.scratch import releasing_shuffles, restage, scratch_scope


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null and empty texts are scored like any
    other text. If there are no labels, all documents are kept."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "score")
    return model.score(docs, score_col).filter(F.col(score_col) >= 0.5).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per SimHash group. All null and
    blank texts form a single group."""
    return SimHash().drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item. Null and empty texts are kept."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. Rows without PII are unchanged."""
    original_hash_col = unique_column_name(docs, "_before")
    redacted_df = (
        PiiBootstrapper()
        .search(docs)
        .redact(docs.withColumn(original_hash_col, F.xxhash64("text")))
    )
    is_changed = F.xxhash64("text") != F.col(original_hash_col)
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with SentencePiece ids using BPE-dropout. Null or empty text has no ids."""
    return (
        SentencePieceCodec(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
        .encode(docs)
        .drop("text")
    )


STAGES = [
    ("quality_classifier", keep_high_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    staged = None
    for _, stage_fn in STAGES:
        with releasing_shuffles(spark):
            staged = restage(staged, stage_fn(spark, docs, sf_dir))
        docs = staged.rows
    return docs


def main() -> None:
    """Entry point for ``spark-submit corpus_pipeline.py SOURCES OUTPUT``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "sources", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    with build_session() as spark, scratch_scope(spark):
        run(spark, args.sources).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Queries that run each text operator with production settings, given (spark, source folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import warc
from shelfrank.llm.decontamination import Decontaminator
from shelfrank.llm.frames import in_fold
from shelfrank.llm.language_model import LogBilinearTrainer
from shelfrank.llm.pieces import SentencePieceCodec
from shelfrank.llm.pii import SEED_PATTERNS, PiiBootstrapper
from shelfrank.llm.quality_classifier import QualityClassifier, QualityModel
from shelfrank.llm.quality_rules import with_quality_verdict
from shelfrank.llm.repeats import RepeatedSpanRemover
from shelfrank.llm.simhash import SimHash
from shelfrank.llm.token_files import with_checksum, write_tokens
from shelfrank.sources.scratch import new_scratch_dir

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2

# (number of folds the ids are hashed into, index of the fold held out from training)
LABEL_HOLDOUT_FOLD = (3, 1)
TEXT_HOLDOUT_FOLD = (10, 0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the source folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, holding out one third of the labels."""
    return QualityClassifier().fit(docs, labels.filter(~in_fold(*LABEL_HOLDOUT_FOLD)))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remainder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (
        RepeatedSpanRemover()
        .remove(docs)
        .select(
            "doc_id",
            "n_bytes",
            "n_removed",
            F.size("removed_spans").cast("long").alias("n_spans"),
            F.sha2("kept_bytes", 256).alias("kept_sha256"),
        )
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's validated PII match counts and digest, and all spans as a string."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    seed_spans = F.filter("spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_seed_spans(kind: str) -> Column:
        return F.size(F.filter(seed_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return (
        PiiBootstrapper()
        .search(docs)
        .with_spans(docs)
        .select(
            "doc_id",
            *(count_seed_spans(kind).alias(f"n_{kind}") for kind in SEED_PATTERNS),
            F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
        )
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and how closely they match."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (
        Decontaminator().flag(docs, read_table(spark, folder, "benchmark")).drop("text")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(*TEXT_HOLDOUT_FOLD)
    scores = LogBilinearTrainer().fit(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, then read back the capture metadata for each page."""
    output_dir = new_scratch_dir(spark, "archives").path
    warc.write_archives(read_table(spark, folder, "pages"), output_dir)
    return warc.assemble_captures(
        warc.read_records(spark, output_dir, payloads=False)
    ).select(
        warc.extract_page_id("metadata").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        warc.extract_page_id("original_metadata").alias("refers_to"),
        F.get("requests", 0)["start_line"].alias("request_line"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = fit_quality_model(docs, read_table(spark, folder, "labels")).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*LABEL_HOLDOUT_FOLD).alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, distances to the nearest language, and pass/fail flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return with_quality_verdict(docs).drop("text", "lang")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    docs = read_table(spark, folder, "documents")
    output_dir = new_scratch_dir(spark, "tokens").path
    files = write_tokens(
        docs, output_dir, get_tokenizer_path(BYTE_BPE_FILE), EOS_TOKEN_ID
    )
    return with_checksum(files.documents()).drop("token_ids")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    components = SimHash().components(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids with BPE-dropout, and whether they round-trip."""
    docs = read_table(spark, folder, "documents")
    encoded = SentencePieceCodec(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).encode(
        docs
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")

"""Web archives: write pages as WARC files, read records, and assemble them into captures."""

from __future__ import annotations

import io
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.llm.frames import with_kernel_columns, broadcast_if_small, map_batches
from shelfrank.llm.kernels.text import BATCH_BYTES
from shelfrank.llm.kernels.warc_records import records, serialize_transaction
from shelfrank.operators.joins import lookup_join
from shelfrank.sources.scratch import stage

RECORD_SCHEMA = """archive string, record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, declared_digest string, start_line string,
    fields map<string,string>, payload_bytes long, payload_digest string, payload binary,
    error string"""

# Estimated memory overhead of a parsed record, excluding its payload.
_RECORD_BYTES = 1_000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    pages_per_file: int = 4_000,
    compression_level: int = 1,
) -> None:
    """Write (``page_id``, ``url``, ``html``) rows to a new folder of gzipped WARC files.

    Each page produces a request, a response, and a metadata record containing its id. Payloads are
    deduplicated: the page with the largest id gets the response and the others get revisit records.
    A null html becomes an empty payload, a null url becomes ``about:blank``, and null ids sort first.

    Record ids are hashes of the row, so duplicate rows and repeated exports yield the same capture.
    Files are committed by Spark's built-in writer, which works on any file system and is safe under
    task retries; it names them ``part-*.txt``.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8("url").alias("url")
    captures = (
        pages.select(F.col("page_id").cast("long"), url, payload.alias("text"))
        .withColumn("content", F.sha2("text", 256))
        .withColumn("capture", F.md5(F.to_json(F.struct("page_id", "url", "content"))))
    )
    content_hashes = stage(
        captures.select("content", "page_id", "capture").distinct()
    ).rows
    originals = content_hashes.groupBy("content").agg(
        F.max(F.struct("page_id", "capture"))["capture"].alias("original")
    )
    duplicates = lookup_join(content_hashes, originals, "content").filter(
        "capture <> original"
    )
    revisits = stage(duplicates.select("capture", "original"))
    captures = lookup_join(
        captures, broadcast_if_small(revisits.rows, revisits.count), "capture", "left"
    )

    def serialize_batch(batch):
        return {
            "line": [
                serialize_transaction(page, date, compression_level)[:-1]
                for page in batch.to_pylist()
            ]
        }

    input_cols = map(F.col, ("page_id", "url", "text", "capture", "original"))
    lines = with_kernel_columns(
        captures, serialize_batch, "line binary", *input_cols
    ).select(F.col("line").cast("string"))
    # The line separator restores the trailing zero byte stripped from each transaction.
    lines.write.option("maxRecordsPerFile", pages_per_file).text(
        folder, "none", lineSep="\0"
    )


def read_records(
    spark: SparkSession, path: str, payloads: bool = True, stream_above: int = 64 << 20
) -> DataFrame:
    """Read plain or gzipped WARC files from a folder or glob pattern, one row per record.

    ``fields`` holds a record's HTTP headers or metadata fields. ``payload_bytes`` and
    ``payload_digest`` are computed from the payload as stored; ``payload`` itself is null unless
    `payloads` is true. A corrupt file yields the records before the corruption, plus one row with
    ``error`` set.

    Spark loads files of up to `stream_above` bytes in full. Larger files are streamed record by
    record, which requires a file system that Arrow supports (local, S3, GCS, Azure or HDFS).
    """
    files = spark.read.format("binaryFile").load(path)
    small_files = files.filter(F.col("length") <= stream_above).select(
        "path", "content"
    )
    large_files = files.filter(F.col("length") > stream_above).select(
        "path", F.lit(None).cast("binary")
    )
    column_names = StructType.fromDDL(RECORD_SCHEMA).names

    def parse_archives(batches):
        buffer, buffered_bytes = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            with _open_archive(**archive) as source:
                for record in records(source):
                    record |= {"archive": archive["path"]} | (
                        {} if payloads else {"payload": None}
                    )
                    buffer.append(record)
                    buffered_bytes += _RECORD_BYTES + len(record.get("payload") or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield {
                            name: [row.get(name) for row in buffer]
                            for name in column_names
                        }
                        buffer, buffered_bytes = [], 0
        yield {name: [row.get(name) for row in buffer] for name in column_names}

    return map_batches(small_files.union(large_files), parse_archives, RECORD_SCHEMA)


def assemble_captures(parsed_records: DataFrame) -> DataFrame:
    """Build one nested row per response or revisit, regardless of record order or source file.

    ``requests`` and ``metadata`` list the records linked to the capture by a concurrent-to
    identifier in either direction, sorted by record id; metadata may also be linked through one of
    the capture's requests. Both default to empty arrays. Records with no id or no matching capture
    are dropped, and the rest are deduplicated by id. A revisit takes its payload columns and
    ``original_metadata`` from the response it refers to, or nulls if that response is missing.
    """
    record_type = F.col("record_type")
    unique_records = stage(
        parsed_records.filter(F.col("record_id").isNotNull()).dropDuplicates(
            ["record_id"]
        )
    ).rows
    capture_record_ids = _get_capture_record_ids(unique_records)
    details = F.struct("record_id", "start_line", "fields").alias("details")
    child_records = unique_records.filter(
        record_type.isin("request", "metadata")
    ).select("record_id", record_type, details)

    def collect_sorted(type_name: str) -> Column:
        collected = F.collect_list(F.when(record_type == type_name, F.col("details")))
        return F.array_sort(
            collected, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )

    aggregations = {
        "requests": collect_sorted("request"),
        "metadata": collect_sorted("metadata"),
    }
    children_by_capture = (
        lookup_join(capture_record_ids, child_records, "record_id")
        .groupBy("capture_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    captures = (
        unique_records.filter(record_type.isin("response", "revisit"))
        .withColumnRenamed("record_id", "capture_id")
        .join(children_by_capture, "capture_id", "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in aggregations})
    )
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    responses = captures.filter(record_type == "response")
    originals = responses.select(
        F.col("capture_id").alias("refers_to"),
        F.col("metadata").alias("original_metadata"),
        *payload_cols,
    )
    revisits = lookup_join(
        captures.filter(record_type == "revisit").drop(*payload_cols),
        originals,
        "refers_to",
        "left",
    )
    return revisits.unionByName(responses, allowMissingColumns=True).select(
        "capture_id",
        "record_type",
        "target_uri",
        F.try_to_timestamp("date").alias("captured_at"),
        "requests",
        F.struct(
            "archive", "start_line", "fields", "declared_digest", *payload_cols
        ).alias("response"),
        "metadata",
        "refers_to",
        "original_metadata",
    )


def extract_page_id(metadata_col: str) -> Column:
    """Extract the page id written by `write_archives` from an array of metadata records."""
    return F.get(metadata_col, 0)["fields"]["page-id"].try_cast("long")


def _get_capture_record_ids(unique_records: DataFrame) -> DataFrame:
    """Return distinct (``capture_id``, ``record_id``) pairs mapping captures to their records."""
    target_types = unique_records.select(
        F.col("record_id").alias("far"), F.col("record_type").alias("far_type")
    )
    references = unique_records.select(
        "record_id", "record_type", F.explode("concurrent_to").alias("far")
    )
    source = F.struct(
        F.col("record_id").alias("id"), F.col("record_type").alias("type")
    )
    target = F.struct(F.col("far").alias("id"), F.col("far_type").alias("type"))
    # Orient each link from child to parent, whichever record declares it: from metadata to a
    # request or capture, or from a request to a capture.
    source_is_child = (F.col("record_type") == "metadata") | F.col("far_type").isin(
        "response", "revisit"
    )
    links = lookup_join(references, target_types, "far").select(
        F.when(source_is_child, source).otherwise(target).alias("child"),
        F.when(source_is_child, target).otherwise(source).alias("parent"),
    )
    links = stage(links.filter(F.col("child.type").isin("request", "metadata"))).rows
    direct_links = links.filter(
        F.col("parent.type").isin("response", "revisit")
    ).select(
        F.col("parent.id").alias("capture_id"), F.col("child.id").alias("record_id")
    )
    request_metadata = links.filter(
        "child.type = 'metadata' AND parent.type = 'request'"
    ).select(
        F.col("parent.id").alias("request_id"), F.col("child.id").alias("record_id")
    )
    indirect_links = lookup_join(
        request_metadata, direct_links.toDF("capture_id", "request_id"), "request_id"
    )
    return direct_links.unionByName(indirect_links.drop("request_id")).distinct()


def _open_archive(path: str, content: bytes | None) -> io.BytesIO | pa.NativeFile:
    if content is not None:
        return io.BytesIO(content)
    file_system, file_path = FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return file_system.open_input_file(file_path)

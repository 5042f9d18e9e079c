"""Writes pages to ``.warc.gz`` archives with payload deduplication, and reads archives back.

Each file is written or read by a single task, so the directory must be accessible from all executors.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from evenstep.functions.sql import named_exprs
from evenstep.llm.arrays import Batches, blocks
from evenstep.llm.frames import Keyed, salt_expr, salted_join, store
from evenstep.llm.warc_records import (
    CorruptRecordError,
    Record,
    compute_digest,
    build_gzip_member,
    read_records,
)
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import spread, with_totals
from evenstep.sources.filesystems import resolve_file_system, qualify_path

# Header field for the page id; WARC allows custom fields.
_PAGE_ID = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _serialize_page(page: dict, run_id: uuid.UUID, date: str, level: int) -> bytes:
    """Serialize a page as a gzipped response record, or as a revisit record if it has an ``original``."""
    payload = page["payload"]
    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(run_id, str(page['key'])).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        _PAGE_ID: page["page_id"],
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{uuid.uuid5(run_id, str(page['original'])).urn}>"
        fields["WARC-Refers-To-Date"] = date
    return build_gzip_member(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload), level
    )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the key of the page whose payload this one duplicates, or null. Only digests are grouped."""
    digests = pages.where(F.length("payload") >= min_revisit_bytes).selectExpr(
        "key", "page_id IS NOT NULL AS has_id", "unhex(sha2(payload, 256)) AS digest"
    )
    original_key = "coalesce(max(if(has_id, key, NULL)), max(key))"
    groups = with_totals(
        store(digests, "payload-digests"),
        ["digest"],
        salt_expr(pages, "key"),
        original=original_key,
    )
    return Lookup.of(groups.where("key != original").select("key", "original")).join_to(
        pages, ["key"], "left"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = 1 << 28,
    level: int = 1,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id, url, html``), and return the ``path`` and size of each file.

    The payload is the UTF-8 encoded html, or empty if it is null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the largest id becomes the response record and the others, including duplicate
    rows, become revisit records. A page without an id is the response only if none of them has an id. A missing URL is
    written as ``about:blank``, and spaces and control characters in a URL are percent-encoded.

    A file is moved to its final name only once it is complete. A task that fails after that may leave an orphaned file
    that its retry duplicates, so read from the returned manifest, which is also stored in ``folder/_manifest``.
    """
    spark = pages.sparkSession
    folder, run_id = qualify_path(spark, folder), uuid.uuid4()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        fs, base_path = resolve_file_system(folder)
        rows = (
            row for batch in blocks(batches, "payload") for row in batch.to_pylist()
        )
        members = (_serialize_page(row, run_id, date, level) for row in rows)
        for first_member in members:
            name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
            fs.create_dir(base_path)
            with fs.open_output_stream(
                f"{base_path}/{name}.open", compression=None, buffer_size=1 << 20
            ) as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    n_records += 1
                    if (n_bytes := stream.tell()) >= max_file_bytes:
                        break
            fs.move(f"{base_path}/{name}.open", f"{base_path}/{name}")
            yield pa.record_batch(
                {
                    "path": [f"{folder}/{name}"],
                    "n_records": [n_records],
                    "n_bytes": [n_bytes],
                }
            )

    rows = Keyed.of(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).rows.selectExpr(
        "key",
        "bigint(row.page_id) AS page_id",
        "make_valid_utf8(string(row.url)) AS url",
        "binary(coalesce(string(row.html), '')) AS payload",
    )
    manifest = _mark_duplicate_payloads(rows, min_revisit_bytes).mapInArrow(
        write_partition, "path string, n_records long, n_bytes long"
    )
    manifest = store(manifest, "archive-files")
    manifest.write.parquet(f"{folder}/_manifest", mode="append")
    return manifest


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every ``.warc.gz`` file under ``folder``, for archives without a manifest."""
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return files.select("path")


def _record_to_row(path: str, record: Record) -> dict:
    field_names = (
        "warc-record-id",
        "warc-type",
        _PAGE_ID.lower(),
        "warc-target-uri",
        "warc-date",
        "warc-refers-to",
    )
    values = (record.fields.get(name) for name in (*field_names, "warc-payload-digest"))
    return dict(
        zip(
            _RECORD_SCHEMA.names,
            (path, record.offset, *values, record.payload, record.error),
            strict=True,
        )
    )


def read_archives(files: DataFrame, strict: bool = True) -> DataFrame:
    """Read one row per record from the archives at ``files.path``, verifying block and payload digests.

    The columns are ``path, offset, record_id, record_type, page_id, url, date, original_id, payload_digest, payload,
    error``; missing fields are null. A corrupt record fails the job if ``strict``. Otherwise its row has an ``error``
    and no payload, and reading resumes at the next gzip member. An empty file yields no rows.
    """

    def read_file(path: str) -> Iterator[dict]:
        fs, fs_path = resolve_file_system(path)
        with fs.open_input_file(fs_path) as stream:
            for record in read_records(stream):
                if strict and record.error:
                    raise CorruptRecordError(
                        f"{path} at byte {record.offset}: {record.error}"
                    )
                yield _record_to_row(path, record)

    def read_partition(batches: Batches) -> Batches:
        buffer, n_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_file(path)
        ):
            buffer.append(row)
            n_bytes += len(row["payload"] or b"") + _ROW_BYTES
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    records = spread(files.select("path"), "path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def build_catalog(records: DataFrame) -> DataFrame:
    """Build a catalog from ``read_archives`` rows, replacing the payload with ``payload_bytes`` and resolving revisits.

    A revisit gets the size of its original's payload, and that record's page id as ``refers_to``. Both are null if the
    original is not among the records or has a different digest.
    """
    metadata = store(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        ),
        "records",
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        metadata.where(~is_revisit)
        .groupBy(*named_exprs(reference="concat(record_id, payload_digest)"))
        .agg(*named_exprs(refers_to="max(page_id)", payload_bytes="max(payload_bytes)"))
    )
    join_key = F.concat("original_id", "payload_digest")
    revisits = (
        metadata.where(is_revisit)
        .drop("payload_bytes")
        .withColumn("reference", join_key)
    )
    resolved = salted_join(revisits, originals, "reference", "record_id", "left").drop(
        "reference"
    )
    return metadata.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from evenstep.llm import queries, statements, warc
from evenstep.llm.warc_records import compute_digest, build_gzip_member, read_records
from tests.helpers import assert_result, collect_rows, sample_dir
from tests.llm.made_up import EDGE_CASE_TEXTS, pages, make_prose, query_sample_tables


def make_warc_member(payload, **headers):
    return build_gzip_member(
        {
            "WARC-Type": "resource",
            "WARC-Payload-Digest": compute_digest(payload),
            **headers,
        },
        payload,
        6,
    )


def replace_in_record(record, old, new):
    return gzip.compress(gzip.decompress(record).replace(old, new))


@pytest.mark.usefixtures("as_if_huge")
def test_round_trips_edge_case_pages_and_heavily_duplicated_payload(spark, tmp_path):
    fake_warc_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        fake_warc_header,
        make_prose("long", 400_000),
        *["<p>hot</p>"] * 50,
    ]
    rows = [(i, f"http://a.test/{i}", text) for i, text in enumerate(texts)]
    files_df = warc.write_archives(
        pages(spark, rows), str(tmp_path), max_file_bytes=4000
    )
    assert files_df.count() > 3
    payloads = {i: (text or "").encode() for i, _, text in rows}
    canonical_ids = {payload: i for i, payload in payloads.items()}

    records_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    expected_records = [
        (i, url, payloads[i] if canonical_ids[payloads[i]] == i else b"")
        for i, url, _ in rows
    ]
    assert_result(records_df.select("page_id", "url", "payload"), expected_records)
    catalog_df = warc.build_catalog(warc.read_archives(files_df))
    assert_result(
        catalog_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        [
            (
                i,
                len(data),
                f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}",
            )
            + (
                ("response", None)
                if canonical_ids[data] == i
                else ("revisit", canonical_ids[data])
            )
            for i, data in payloads.items()
        ],
    )
    for path, offset in collect_rows(catalog_df.select("path", "offset")):
        assert gzip.decompress(
            Path(path.removeprefix("file:")).read_bytes()[offset:]
        ).startswith(b"WARC/1.1\r\n")


def test_handles_small_payloads_and_edge_case_urls_and_ids(spark, tmp_path):
    rows = [
        (1, None, "ab"),
        (2, "http://a.test/é b\r\nX: y", "ab"),
        *((i, "u", "long") for i in (3, 3, None)),
    ]
    catalog_df = warc.build_catalog(
        warc.read_archives(warc.write_archives(pages(spark, rows), str(tmp_path), 3))
    )
    assert_result(
        catalog_df.select("page_id", "url", "record_type", "refers_to"),
        [
            (1, "about:blank", "response", None),
            (2, "http://a.test/é%20b%0D%0AX:%20y", "response", None),
            (3, "u", "response", None),
            (3, "u", "revisit", 3),
            (None, "u", "revisit", 3),
        ],
    )


# These records are all intentionally corrupted.
@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            replace_in_record(make_warc_member(b"middle"), b"middle", b"muddle"),
            "warc-block-digest",
        ),
        (
            make_warc_member(
                b"middle", **{"WARC-Payload-Digest": compute_digest(b"other")}
            ),
            "warc-payload-digest",
        ),
        (
            replace_in_record(make_warc_member(b"middle"), b"Length: 6", b"Length: 5"),
            "frame",
        ),
        (
            replace_in_record(
                make_warc_member(b"middle"), b"Length: 6", b"Length: 600"
            ),
            "frame",
        ),
        (
            replace_in_record(make_warc_member(b"middle"), b"Length: 6", b"Length: x"),
            "missing",
        ),
        (make_warc_member(b"middle")[:-8] + bytes(8), "incorrect data check"),
        (gzip.compress(b"no record\r\n\r\n"), "not a WARC"),
        (b"no gzip", "header check"),
    ],
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, error):
    large_payload = random.Random(0).randbytes(200_000)
    records = list(
        read_records(
            io.BytesIO(
                make_warc_member(large_payload) + damaged + make_warc_member(b"last")
            )
        )
    )
    assert [record.payload for record in records] == [large_payload, None, b"last"]
    assert error in records[1].error


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut short.warc.gz").write_bytes(
        (make_warc_member(b"whole") + make_warc_member(b"cut"))[:-20]
    )
    files_df = warc.list_archives(spark, str(tmp_path))
    records_df = warc.read_archives(files_df, strict=False).select("payload", "error")
    assert_result(
        records_df, [(b"whole", None), (None, "the archive ends inside a record")]
    )
    with pytest.raises(Exception, match="ends inside a record"):
        warc.read_archives(files_df).collect()


def test_handles_empty_input(spark, tmp_path):
    assert warc.build_catalog(
        warc.read_archives(warc.write_archives(pages(spark, []), str(tmp_path)))
    ).isEmpty()


def test_sample_pages_match_reference_sql(spark):
    assert_result(
        queries.warc_round_trip(spark, sample_dir()),
        query_sample_tables(statements.ARCHIVED_PAGES_SQL),
    )

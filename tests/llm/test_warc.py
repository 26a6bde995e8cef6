"""Tests for the WARC source and sink, using synthetic pages and corrupted archives."""

import gzip
import hashlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.llm.definitions import ARCHIVED_PAGES_SQL
from feedlake.llm.page_archive import archive_pages, describe_archive
from feedlake.llm.queries import archived_pages
from feedlake.llm.warc import RECORD_SCHEMA, WarcReader, read_warc
from feedlake.llm.warc_records import MalformedRecord, encode_record
from feedlake.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import sort_rows, get_physical_plan, prose, query_rows

FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def pages(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    return df.withColumns({"payload": F.lit(1), "digest": F.lit(2)}).repartition(2)


def record(kind, block, level=None, **headers):
    return encode_record({"WARC-Type": kind, **headers}, block, level)


def read_payloads_locally(path, filters=(), **options):
    schema = StructType().add("record_type", "string").add("payload", "binary")
    reader = WarcReader(schema, {"path": f"file:{path}", **options})
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [payload for batch in batches for payload in batch["payload"].to_pylist()]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archive_round_trip_preserves_pages(spark, tmp_path, compression):
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = prose(1, 200_000)
    expected = [
        (7, large_html, 3),
        (3, large_html, None),
        (3, large_html, None),
        (None, large_html, 3),
        (1, small_html, None),
        (2, small_html, None),
        (4, None, None),
        (5, "", None),
        (6, FAKE_WARC_RECORD, None),
        (8, long_html, None),
    ]
    rows = [
        (n, None if n == 4 else "http://a.example/\r\nX: y", html)
        for n, html, _ in expected
    ]
    archive_pages(
        pages(spark, rows), str(tmp_path), compression=compression, file_bytes=1_000
    )
    assert len(list(tmp_path.iterdir())) > 2

    def make_expected_row(page_id, html, refers_to):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )

    result = describe_archive(spark, str(tmp_path))
    assert sort_rows(result.collect()) == sort_rows(
        make_expected_row(*page) for page in expected
    )
    if compression == "gzip":
        assert all(
            gzip.decompress(f.read_bytes())[:5] == b"WARC/" for f in tmp_path.iterdir()
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path / "new"))
    assert describe_archive(spark, str(tmp_path / "new")).collect() == []


def test_header_predicate_pushdown_follows_sql_semantics(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        record("warcinfo", b"0")
        + record(
            "response",
            b"11",
            **{"WARC-Target-URI": "http://a", "warc-ip-address": "::1"},
        )
        + record("request", b"222", **{"WARC-Target-URI": "https://b"})
    )
    df = read_warc(spark, str(tmp_path), f"{RECORD_SCHEMA}, warc_ip_address string")
    for condition, expected in [
        ("record_type IN ('response', 'request') AND content_length < 3", [b"11"]),
        ("NOT target_uri LIKE 'https%'", [b"11"]),
        ("warc_ip_address IS NULL", [b"0", b"222"]),
    ]:
        filtered_df = df.where(condition)
        assert [row.payload for row in filtered_df.collect()] == expected
        assert "Filter " not in get_physical_plan(filtered_df)
    assert df.count() == 3, "the filters of one query do not stick to the next"
    assert df.where("offset = 0").count() == 1


def test_filtered_out_payloads_are_not_decoded(tmp_path):
    corrupted = bytearray(record("resource", prose(1, 20_000).encode(), level=6))
    corrupted[-2_000:-1_000] = bytes(1_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + record("metadata", b"wanted", level=6)
    )
    assert read_payloads_locally(
        tmp_path, [datasource.EqualTo(("record_type",), "metadata")]
    ) == [b"wanted"]
    with pytest.raises(MalformedRecord, match="a.warc.gz"):
        read_payloads_locally(tmp_path)


def test_reads_gzip_members_from_other_writers(tmp_path):
    blocks = [prose(n, 30_000).encode() for n in range(4)]
    members = [
        gzip.compress(record(f"kind{n % 2}", block)) for n, block in enumerate(blocks)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    assert read_payloads_locally(tmp_path) == blocks
    assert (
        read_payloads_locally(tmp_path, [datasource.EqualTo(("record_type",), "kind1")])
        == blocks[1::2]
    )


@pytest.mark.parametrize("level", [None, 1])
def test_truncated_file_raises_unless_skip_damaged_is_set(tmp_path, level):
    archive = record("resource", b"first", level) + record(
        "resource", prose(1, 99).encode(), level
    )
    (tmp_path / "a.warc").write_bytes(archive[:-50])
    with pytest.raises(MalformedRecord):
        read_payloads_locally(tmp_path)
    assert read_payloads_locally(tmp_path, skip_damaged="true") == [b"first"]


def test_packs_files_into_partitions_and_skips_in_progress_files(tmp_path):
    for name, size in {
        "a.warc": 2_000_000,
        "b.warc.gz": 9,
        "c.warc": 9,
        "d.warc.open": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        StructType(), {"path": f"file:{tmp_path}", "partition_bytes": "1000000"}
    )
    names = [
        [path.rpartition("/")[2] for path in part.value] for part in reader.partitions()
    ]
    assert names == [["a.warc"], ["b.warc.gz", "c.warc"]]


def test_archived_pages_matches_sql_definition(spark, tables):
    with ThreadPoolExecutor() as pool_without_session:
        result = pool_without_session.submit(archived_pages, spark, tables).result()
    assert_same_rows(collect_records(result), query_rows(ARCHIVED_PAGES_SQL, tables))

"""Tests for WARC format compliance and payload round trips."""

import gzip
import hashlib
import zlib
from collections import Counter
from datetime import datetime, timezone
from unittest import mock

import pytest
from pyspark.errors import PythonException

from hearthline.errors import InputError
from hearthline.llm import jobs, warc
from tests.llm.texts import collect_by_id, with_clashing_columns
from tests.support.compare import assert_matches_sql
from tests.support.failures import Stopped, fail_on_call
from tests.support.reads import get_shuffle_write_bytes

# Synthetic pages. Pages 2 and 8 contain text that mimics WARC record framing.
SHARED, SHORT = "é" * 500, "x" * 999
PAGES = {
    1: ("http://a.example/1", SHARED),
    2: ("http://a.example/2 \r\nWARC-Type: revisit", SHARED),
    3: (None, SHARED),
    4: ("http://a.example/4", SHORT),
    5: ("http://a.example/4", SHORT),
    6: ("http://a.example/6", None),
    7: ("", ""),
    8: (
        "http://a.example/8",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\r\n\r\n\r\n\0\r\n\r",
    ),
    9: ("http://a.example/9", "long " * 3_500_000 + "\r\n"),
}


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(page_id, *page) for page_id, page in PAGES.items()]
    pages_df = spark.createDataFrame(
        [*rows, rows[0], (None, "u", SHARED)], "page_id long, url string, html string"
    )
    return warc.build_response_records(
        with_clashing_columns(pages_df), datetime(2024, 5, 6, tzinfo=timezone.utc)
    )


@pytest.fixture(scope="module")
def archives(responses, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    warc.write_archives(warc.deduplicate(responses), str(archive_dir))
    return archive_dir


def test_revisits_resolve_to_largest_page_id(spark, archives):
    resolved = collect_by_id(
        warc.resolve_revisits(warc.read_archives(spark, str(archives))), "page_id"
    )
    assert resolved.keys() == PAGES.keys()
    for page_id, (_, html) in PAGES.items():
        payload = (html or "").encode()
        type_and_target = ("revisit", 3) if page_id < 3 else ("response", None)
        assert resolved[page_id][:5] == (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_target,
        )


def test_deduplicating_twice_preserves_payloads(spark, archives, tmp_path):
    deduplicated_df = warc.deduplicate(
        warc.read_archives(spark, str(archives)), min_bytes=1
    )
    warc.write_archives(deduplicated_df, str(tmp_path / "again"))
    restored = collect_by_id(
        warc.restore_payloads(warc.read_archives(spark, str(tmp_path / "again"))),
        "page_id",
    )
    assert {page_id: row.payload.decode() for page_id, row in restored.items()} == {
        page_id: page[1] or "" for page_id, page in PAGES.items()
    }
    assert {
        page_id for page_id, row in restored.items() if row.record_type == "revisit"
    } == {1, 2, 4}
    assert len({row.record_id for row in restored.values()}) == len(PAGES)


def test_each_record_is_a_gzip_member_with_standard_headers(archives):
    records = []
    for file in archives.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            records.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    headers = {}
    for record in filter(None, records):
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        headers[int(fields["WARC-Page-ID"])] = fields
    assert headers.keys() == PAGES.keys()
    assert headers[2]["WARC-Refers-To"] == headers[3]["WARC-Record-ID"]
    assert headers[2]["WARC-Payload-Digest"] == headers[3]["WARC-Payload-Digest"]
    assert (
        headers[2]["WARC-Target-URI"]
        == "http://a.example/2%20%0D%0AWARC-Type:%20revisit"
    )
    assert headers[2]["WARC-Refers-To-Date"] == "2024-05-06T00:00:00Z"
    assert int(headers[2]["Content-Length"]) < 100


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    # The record body is deliberately shorter than its Content-Length.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nonly this")
    )
    with pytest.raises(PythonException, match="cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_shuffles_only_revisit_payloads(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic, incompressible 13 KB pages. One in twenty duplicates the previous page.
    html_expr = "concat_ws('', transform(sequence(1, 200), at -> sha2(concat(id - int(id % 20 = 1), '-', at), 256)))"
    pages_df = spark.range(1_000).selectExpr(
        "id AS page_id", "'http://a.example' AS url", f"{html_expr} AS html"
    )
    records_df = warc.deduplicate(warc.build_response_records(pages_df))
    bytes_before = get_shuffle_write_bytes(spark)
    assert Counter(row.record_type for row in records_df.collect()) == {
        "response": 950,
        "revisit": 50,
    }
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 80 * 13_000


def test_tasks_write_final_file_names_and_incomplete_output_is_rejected(
    spark, responses, tmp_path
):
    subset_df = responses.filter("page_id < 9").coalesce(1)
    archive_dir = tmp_path / "new archives"
    with mock.patch.object(warc.folders, "rename") as mock_rename:
        warc.write_archives(subset_df, str(archive_dir), records_per_file=1)
    assert len(list(archive_dir.glob("*.warc.gz"))) == 8 and not mock_rename.called
    with fail_on_call(warc.folders, "materialized", 1), pytest.raises(Stopped):
        warc.write_archives(subset_df, str(tmp_path / "stopped"))
    with pytest.raises(InputError, match="incomplete"):
        warc.read_archives(spark, str(tmp_path / "stopped"))


def test_names_archives_correctly_on_hadoop_only_file_system(
    spark, responses, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archive.link./site", tmp_path.as_uri()
    )
    warc.write_archives(responses.filter("page_id < 9"), "viewfs://archive/site/pages")
    assert warc.read_archives(spark, str(tmp_path / "pages")).count() == 8


def test_job_matches_python_reference_on_sample_data(spark, sample_dir):
    pages = (
        spark.read.parquet(f"{sample_dir}/pages.parquet").orderBy("page_id").collect()
    )
    payloads = {page.page_id: (page.html or "").encode() for page in pages}
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1_000
    }
    result = collect_by_id(jobs.archived_pages(spark, sample_dir), "page_id")
    assert result.keys() == payloads.keys()
    for page_id, payload in payloads.items():
        type_and_target = (
            ("response", None)
            if max_id_by_payload.get(payload, page_id) == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        assert result[page_id] == (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_target,
        )


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    assert_matches_sql(
        jobs.archived_pages(spark, sample_dir), jobs.ARCHIVED_PAGES_SQL, sample_dir
    )
    spark.read.parquet(f"{sample_dir}/pages.parquet").limit(0).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert jobs.archived_pages(spark, str(tmp_path)).collect() == []

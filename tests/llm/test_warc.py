import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from ratesmith.llm import queries, warc
from tests.llm.support import (
    make_documents,
    random_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"

# Synthetic pages, including one whose payload looks like a WARC record.
PAGES = [
    (1, "http://example.org/a", "<p>same é</p>"),
    (7, "http://example.org/b c\r\nWARC-Type: forged", "<p>same é</p>"),
    (None, "http://example.org/c", "<p>same é</p>"),
    (2, None, None),
    (3, "", ""),
    *[(4, "http://example.org/d", "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n")]
    * 2,
    (5, "http://example.org/e", random_text(1, 200_000)),
]


def get_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_corpus_round_trip(spark, medium_dir):
    pages = read_rows(medium_dir, "pages")
    expected = [
        (
            page["page_id"],
            *get_payload_length_and_digest(page["html"]),
            "response",
            None,
        )
        for page in pages
    ]
    assert_same_rows(queries.warc_round_trip(spark, medium_dir).collect(), expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    output_dir = str(tmp_path / "a folder")
    index_df = warc.write_archives(
        with_clashing_columns(make_documents(spark, PAGES, SCHEMA)), output_dir
    )
    records_df = warc.read_records(index_df, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "refers_to"
    )
    original_ids = {1: 7, None: 7, 2: 3}
    assert_same_rows(
        records_df.collect(),
        [
            (page_id, *get_payload_length_and_digest(html), original_ids.get(page_id))
            for page_id, _, html in PAGES
        ],
    )
    pages_df = warc.read_pages(warc.read_index(spark, output_dir), output_dir)
    assert_same_rows(
        pages_df.collect(), [(page_id, url, html or "") for page_id, url, html in PAGES]
    )


def test_index_points_to_valid_warc_records_and_rerun_adds_no_files(spark, tmp_path):
    df = make_documents(spark, PAGES, SCHEMA).coalesce(1)
    date = datetime(2020, 1, 2, tzinfo=UTC)
    for _ in range(2):
        index_rows = warc.write_archives(
            df, str(tmp_path), min_revisit_bytes=1, file_bytes=900, date=date
        ).collect()
    assert {path.name for path in (tmp_path / "archives").iterdir()} == {
        row.file for row in index_rows
    }
    assert len({row.file for row in index_rows}) > 1
    assert {row.page_id for row in index_rows if row.record_type == "revisit"} == {
        1,
        None,
    }
    for row in index_rows:
        record = gzip.decompress(
            (tmp_path / "archives" / row.file).read_bytes()[row.offset :][: row.length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        assert (
            header.endswith(b"Content-Length: %d" % (len(block) - 4))
            and b"\nWARC-Type: forged" not in header
        )


def test_reads_only_selected_records_and_validates_digests(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "id AS page_id", "concat('u', id) AS url", "string(id % 2 * id) AS html"
    )
    index_df = warc.write_archives(df, str(tmp_path))
    records_df = warc.read_records(
        index_df.filter("url IN ('u2', 'u2001')"), str(tmp_path)
    )
    actual = records_df.select("page_id", "refers_to", "payload").collect()
    assert_same_rows(actual, [(2, 2998, None), (2001, None, b"2001")])
    with pytest.raises(PythonException, match="does not match the index"):
        warc.read_records(
            index_df.withColumn("payload_digest", lit("other")), str(tmp_path)
        ).collect()


def test_coalesces_nearby_byte_ranges():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 25, 100, 110, 120, 130, 140)
    ]
    groups = warc.coalesce_ranges(entries, max_gap=5, max_bytes=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [100, 110, 120, 130],
        [140],
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    index_df = warc.write_archives(make_documents(spark, [], SCHEMA), str(tmp_path))
    assert warc.read_records(index_df, str(tmp_path)).collect() == []

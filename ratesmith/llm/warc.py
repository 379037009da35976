"""Write indexed WARC archives and read them back with sorted, coalesced byte-range reads.

Every record is a separate gzip member, so the index's offset and length are enough to fetch it. Tasks access the
files through Arrow's file systems, which support shared mounts, HDFS, S3, GCS and Azure.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    floor,
    isnull,
    length,
    lit,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratesmith.llm.rows import join_skewed_lookup
from ratesmith.sources.storage import (
    join_path,
    materialize,
    materialized,
    qualified_uri,
    write_table,
)

Batches = Iterator[pa.RecordBatch]

RESPONSE, REVISIT = "response", "revisit"

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_digest", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_CONTENT_FIELDS = [
    ("payload_bytes", pa.int64()),
    ("refers_to", pa.int64()),
    ("payload", pa.binary()),
]
_RECORD_SCHEMA = pa.schema(_METADATA_FIELDS + _CONTENT_FIELDS)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_END_OF_HEADERS = b"\r\n\r\n"
_ROWS_PER_SLICE = 512
_RECORDS_PER_FILE = 200_000
_BYTES_PER_READER = 32 << 20


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _encode_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_HEADERS


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_END_OF_HEADERS)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _encode_record(page: dict, digest: str, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["record_type"] == REVISIT
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block += b"" if is_revisit else payload
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(
            page["page_id"], digest, *([page["url"]] if page["page_id"] is None else [])
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["original"], digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["original"] if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_headers("WARC/1.1", headers) + block + _END_OF_HEADERS,
        compresslevel=3,
        mtime=0,
    )


def _decode_record(member: bytes, entry: dict) -> dict:
    headers, body = _parse_message(gzip.decompress(member))
    http_headers, payload = _parse_message(body[: int(headers["Content-Length"])])
    is_revisit = headers["WARC-Type"] == REVISIT
    digest = (
        headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if is_revisit
        else payload_digest(payload)
    )
    if digest != entry["payload_digest"]:
        raise ValueError(
            f"the record at byte {entry['offset']} of {entry['file']} does not match the index"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": entry["url"],
        "record_type": headers["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "refers_to": refers_to,
        "payload": None if is_revisit else payload,
    }


def _write_files(folder: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    """Write pages to WARC files and yield their index entries.

    Each file is written to a hidden temporary path and then renamed to its content hash, so retries are idempotent.
    """
    file_system, root = fs.FileSystem.from_uri(folder)
    file_system.create_dir(root)
    pages = _iter_rows(batches)
    for first_page in pages:
        temp_path, entries, file_hash = (
            f"{root}/.{uuid.uuid4().hex}.open",
            [],
            hashlib.sha1(),
        )
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for page in chain([first_page], pages):
                digest = payload_digest(page["payload"])
                member = _encode_record(page, digest, date)
                location = {
                    "payload_digest": digest,
                    "offset": stream.tell(),
                    "length": len(member),
                }
                entries.append(
                    {name: page[name] for name in ("page_id", "url", "record_type")}
                    | location
                )
                stream.write(member)
                file_hash.update(member)
                if stream.tell() >= file_bytes or len(entries) >= _RECORDS_PER_FILE:
                    break
        name = f"{file_hash.hexdigest()}.warc.gz"
        if file_system.get_file_info(f"{root}/{name}").is_file:
            file_system.delete_file(temp_path)
        else:
            file_system.move(temp_path, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": name} for entry in entries], _INDEX_SCHEMA
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    date: datetime | None = None,
    key: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write a record for every page under ``folder/archives``, and return the index, stored as ``folder/index``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a
    response record and the others get revisit records. The index has ``page_id``, ``url``, ``record_type``,
    ``payload_digest``, ``file``, ``offset`` and ``length``. It is committed last, and only the files that it
    references belong to the archive.

    Null HTML becomes an empty payload, and long HTML is never truncated. A null URL stays null in the index.
    Duplicate rows each get a record of the same type. A page with a null id is never the target of a revisit.
    Other columns are ignored, and an empty input produces an empty index.
    """
    payload = coalesce(col(html_col), lit("")).cast("binary")
    df = pages.select(col(key).cast("long"), url_col, payload, sha2(payload, 256))
    df = df.toDF("page_id", "url", "payload", "content")
    by_content = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = by_content.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    ).where("pages > 1")

    warc_date = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_files,
        qualified_uri(pages.sparkSession, join_path(folder, "archives")),
        warc_date,
        file_bytes,
    )
    record_type = when(
        isnull("original") | equal_null("original", "page_id"), RESPONSE
    ).otherwise(REVISIT)
    with materialized(duplicates) as originals:
        joined = join_skewed_lookup(df, originals, "content", "pages")
        records = joined.select(
            "page_id", "url", "payload", "original", record_type.alias("record_type")
        )
        return write_table(
            records.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)), folder, "index"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        join_path(folder, "index")
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, so that each group can be fetched in a single range read."""
    group = []
    for entry in entries:
        if group:
            gap = entry["offset"] - group[-1]["offset"] - group[-1]["length"]
            if (
                gap > max_gap
                or entry["offset"] + entry["length"] - group[0]["offset"] > max_bytes
            ):
                yield group
                group = []
        group.append(entry)
    if group:
        yield group


def _read_ranges(
    folder: str, max_gap: int, max_bytes: int, batches: Batches
) -> Batches:
    file_system, root = fs.FileSystem.from_uri(folder)
    for name, entries in groupby(_iter_rows(batches), itemgetter("file")):
        with file_system.open_input_file(f"{root}/{name}") as archive:
            for group in coalesce_ranges(entries, max_gap, max_bytes):
                range_start = group[0]["offset"]
                data = memoryview(
                    archive.read_at(
                        group[-1]["offset"] + group[-1]["length"] - range_start,
                        range_start,
                    )
                )
                members = (
                    bytes(data[entry["offset"] - range_start :][: entry["length"]])
                    for entry in group
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_decode_record, members, group)), _RECORD_SCHEMA
                )


def read_records(
    entries: DataFrame,
    folder: str,
    *,
    max_gap: int = 64 << 10,
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Fetch the record for each row of ``entries``, which is the index or any subset of it.

    Records at most ``max_gap`` bytes apart are fetched together, up to ``max_bytes`` per read. The result has
    ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``payload_bytes``, ``refers_to`` and ``payload``,
    which is null for a revisit. The job fails if a record's digest does not match the index.
    """
    spark = entries.sparkSession
    selected = entries.select("file", "offset", "length", "url", "payload_digest")
    total_bytes = selected.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _BYTES_PER_READER,
        min(total_bytes // max_bytes + 1, spark.sparkContext.defaultParallelism),
    )
    partitioned = selected.repartition(
        num_partitions, "file", floor(col("offset") / max_bytes)
    )
    read = partial(
        _read_ranges,
        qualified_uri(spark, join_path(folder, "archives")),
        max_gap,
        max_bytes,
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(entries: DataFrame, folder: str) -> DataFrame:
    """Return ``(page_id, url, html)`` for each row of ``entries``, resolving revisits to their response's payload."""
    digest_counts = materialize(entries.groupBy("payload_digest").count())
    responses = read_index(entries.sparkSession, folder).where(
        col("record_type") == RESPONSE
    )
    source_entries = responses.join(
        digest_counts, "payload_digest", "left_semi"
    ).dropDuplicates(["payload_digest"])
    payloads = read_records(source_entries, folder).select(
        "payload_digest", col("payload").cast("string").alias("html")
    )
    lookup = materialize(payloads.join(digest_counts, "payload_digest"))
    joined = join_skewed_lookup(
        entries.select("page_id", "url", "payload_digest"),
        lookup,
        "payload_digest",
        "count",
    )
    return joined.select("page_id", "url", "html")

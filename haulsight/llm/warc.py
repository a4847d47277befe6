"""Read and write WARC 1.1 archives of web pages, with an index for byte-range reads of selected records."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm.batches import to_column_batches, map_partitions
from haulsight.llm.corpus import materialize_lookup, text_bytes, with_group_stats
from haulsight.sources.folders import qualify_path

MAX_FILE_BYTES = 1 << 30
MAX_READ_BYTES = 2 << 20
MAX_GAP_BYTES = 64 << 10

_SUMMARY_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
_INDEX_SCHEMA = f"{_SUMMARY_SCHEMA}, file string, offset long, length long"
_RECORD_SCHEMA = f"{_SUMMARY_SCHEMA}, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), rest


def _serialize_record(page: dict, date: str) -> tuple[tuple, bytes]:
    """Return a page's index metadata and its record as one gzip member. Revisit records contain only HTTP headers."""
    payload = page["html"]
    refers_to = page["refers_to"]
    digest = _digest(payload)
    record_type = "response" if refers_to is None else "revisit"
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    member = gzip.compress(
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE,
        compresslevel=1,
        mtime=0,
    )
    return (
        page["page_id"],
        page["url"],
        record_type,
        refers_to,
        len(payload),
        digest,
    ), member


def _parse_record(member: bytes, entry: dict) -> tuple:
    """Parse a record from its gzip member and verify its digest against the index entry."""
    fields, rest = _split_header(gzip.decompress(member))
    http_headers, body = _split_header(rest[: int(fields["Content-Length"])])
    payload = body if fields["WARC-Type"] == "response" else None
    digest = (
        fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is None
        else _digest(payload)
    )
    if digest != entry["payload_digest"]:
        raise ValueError(
            f"the record at {entry['offset']} of {entry['file']} does not have its indexed digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        entry["url"],
        fields["WARC-Type"],
        refers_to,
        int(http_headers["Content-Length"]),
        digest,
        payload,
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Group nearby index entries so each group needs one range read. Entries must be sorted by file and offset."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > max_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _with_revisit_refs(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to`: the smallest id among pages with the same payload, or null if that is the page's own id."""
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    hashed = pages.withColumn("content", F.unhex(F.sha2("html", 256)))
    grouped = with_group_stats(
        hashed, ["content"], F.min("page_id").alias("first"), min_members=2, how="left"
    )
    is_revisit = (F.octet_length("html") >= min_bytes) & ~F.col("page_id").eqNullSafe(
        F.col("first")
    )
    return grouped.select(
        *pages.columns, F.when(is_revisit, F.col("first")).alias("refers_to")
    )


class WarcArchive:
    """A folder that all executors share, with `records/*.warc.gz` and the Parquet table `index`.

    Every task attempt writes files of its own, and Spark commits only the index entries of those that succeed.
    So a lost executor leaves at worst a file that the index does not name, and that is never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._index = f"{path}/index"
        self._records = quote(
            qualify_path(spark, f"{path}/records"), safe=":/@"
        ).replace("s3a://", "s3://", 1)

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        fetched_at: datetime | None = None,
        max_file_bytes: int = MAX_FILE_BYTES,
    ) -> None:
        """Write one record per row of `page_id`, `url` and `html`. The archive must not already exist.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
        a response record and the rest become revisit records. Rows tied for that id are all responses, and null
        ids sort last. Null html is written as an empty payload. In the record, a null or empty URL becomes
        `about:blank` and characters not allowed in a header are percent-encoded; the index keeps the original URL.
        """
        date = (
            (fetched_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        records_uri = self._records

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            file_system, folder = FileSystem.from_uri(records_uri)
            records = (
                _serialize_record(page, date)
                for batch in batches
                for page in batch.to_pylist()
            )
            for first_record in records:
                name = f"{uuid.uuid4().hex}.warc.gz"
                file_system.create_dir(folder)
                with file_system.open_output_stream(
                    f"{folder}/{name}", compression=None, buffer_size=1 << 20
                ) as file:
                    for summary, member in chain([first_record], records):
                        yield *summary, name, file.tell(), len(member)
                        file.write(member)
                        if file.tell() >= max_file_bytes:
                            break

        url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
        pages = _with_revisit_refs(
            pages.select(F.col("page_id").cast("long"), url, text_bytes("html")),
            min_revisit_bytes,
        )
        map_partitions(
            pages,
            lambda batches: to_column_batches(write_partition(batches)),
            _INDEX_SCHEMA,
        ).write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return one entry per record: the columns of `read` except `payload`, plus `file`, `offset` and `length`."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self._index)

    def responses(self, entries: DataFrame) -> DataFrame:
        """Resolve `entries` to the index entries of the responses holding their payloads, following revisit references."""
        response_id = F.coalesce("refers_to", "page_id").alias("page_id")
        response_keys = materialize_lookup(
            entries.select(response_id, "payload_digest").distinct(),
            "page_id",
            "payload_digest",
        )
        return response_keys.join(self.index(), "left_semi", skewed=False)

    def read(
        self,
        entries: DataFrame,
        max_gap: int = MAX_GAP_BYTES,
        max_bytes: int = MAX_READ_BYTES,
    ) -> DataFrame:
        """Read the records for index `entries`, coalescing ranges up to `max_gap` apart into reads of up to `max_bytes`.

        Returns `page_id`, `url`, `record_type`, `refers_to`, and the full payload's `payload_bytes` and
        `payload_digest` (base32 SHA-1). `payload` is null for revisit records. A corrupt record fails the job.
        """
        records_uri = self._records

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            file_system, folder = FileSystem.from_uri(records_uri)
            for group in coalesce_ranges(
                (entry for batch in batches for entry in batch.to_pylist()),
                max_gap,
                max_bytes,
            ):
                start, stop = (
                    group[0]["offset"],
                    group[-1]["offset"] + group[-1]["length"],
                )
                with file_system.open_input_file(
                    f"{folder}/{group[0]['file']}"
                ) as file:
                    data = memoryview(file.read_at(stop - start, start))
                members = (
                    bytes(data[entry["offset"] - start :][: entry["length"]])
                    for entry in group
                )
                yield list(zip(*map(_parse_record, members, group)))

        ranges = entries.select("file", "offset", "length", "url", "payload_digest")
        partitioned = ranges.repartition("file", F.floor(F.col("offset") / max_bytes))
        return map_partitions(
            partitioned.sortWithinPartitions("file", "offset"),
            read_partition,
            _RECORD_SCHEMA,
        )

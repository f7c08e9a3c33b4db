"""Write WARC archives, index them for random access, and read them in parallel.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
`normalise_archives` decompresses it once, rewrites each record as a separate gzip member, and stores the member
offsets in a sidecar index. Records can then be fetched individually, and many tasks can read the same archive.

Tasks write directly to shared storage, using a unique file name per attempt. A file is part of the output only if
it is listed in the manifest returned by its job, so failed or retried tasks are safe.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.json
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm import warc_format
from starmart.llm.arrays import slice_by_size, rebatch_by_bytes
from starmart.llm.runtime import (
    Batches,
    create_file,
    join_summary,
    map_batches,
    repartition_per_file,
    open_file,
    materialize_to_storage,
)
from starmart.llm.warc_format import GZIP_WBITS, RECORD_END, WarcError
from starmart.operators.sizing import get_shuffle_partitions
from starmart.sources.files import Folder

MANIFEST_SCHEMA = pa.schema(
    dict.fromkeys(["source", "archive", "sidecar"], pa.string())
    | {"n_records": pa.int64()}
)
# One line of a sidecar index: the gzip member's byte range, uncompressed size and record identifiers.
INDEX_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(["offset", "length", "inflated_length"], pa.int64())
    | dict.fromkeys(["record_type", "record_id", "url"], pa.string())
)
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        ["record_type", "record_id", "url", "date", "refers_to", "payload_digest"],
        pa.string(),
    )
    | {"payload": pa.binary()}
)

_BATCH_BYTES = 4 * 2**20
_SPLIT_BYTES = 2**20
_URL_SAFE_CHARS = punctuation.translate(dict.fromkeys(map(ord, '<>"')))


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write (page_id, url, html) as one single-stream gzip archive per partition and return the `archive` URIs.

    Pages are deduplicated by html: the lowest id is written as a response and the others as revisits of it. Only
    digests are aggregated to find that id. Null html becomes an empty payload, a null url becomes "about:blank",
    null ids sort last, and duplicate rows produce duplicate records. Empty input produces no archive.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    content_hash = F.unhex(F.sha2(html, 256))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        html.alias("text"),
        content_hash,
    )
    pages = pages.toDF("page_id", "url", "text", "content")
    content_groups = pages.groupBy("content").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    pages_with_original = join_summary(
        pages, content_groups.filter("copies > 1").drop("copies"), "content", "left"
    )
    pages_with_original = pages_with_original.select(
        "page_id", "url", "original", "text"
    )
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    output_uri = Folder(pages.sparkSession, output_dir).uri

    def write_partition(batches: Batches) -> Batches:
        archive = f"{output_uri}/{uuid4().hex}.warc.gz"
        compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
        file = None
        with ExitStack() as stack:
            for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
                file = file or stack.enter_context(create_file(archive))
                columns = [*batch.columns[:3], batch["text"].cast(pa.large_binary())]
                rows = zip(*(column.to_pylist() for column in columns))
                file.write(
                    compressor.compress(
                        b"".join(_page_record(*row, warc_date) for row in rows)
                    )
                )
            if file is None:
                return
            file.write(compressor.flush())
        yield pa.record_batch({"archive": [archive]})

    return materialize_to_storage(
        map_batches(pages_with_original, write_partition, "archive string"),
        f"{output_dir}/manifest",
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_pages`."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def normalise_archives(
    archives: DataFrame, output_dir: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each gzip `archive` into `output_dir` with one member per record and a JSON Lines sidecar index.

    Returns (source, archive, sidecar, n_records), also stored under `output_dir`/manifest. Headers and blocks are
    streamed byte for byte, so memory use does not depend on their size. The input may have any number of members
    with arbitrary boundaries. Null and duplicate URIs are ignored. A corrupt archive fails the job with an error
    that names the file.
    """
    output_uri = Folder(archives.sparkSession, output_dir).uri

    def rewrite_partition(batches: Batches) -> Batches:
        for source in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            archive = f"{output_uri}/{uuid4().hex}.warc.gz"
            sidecar = f"{archive}.index.jsonl"
            with open_file(source) as source_file, create_file(
                archive
            ) as archive_file, create_file(sidecar) as index_file:
                reader = io.BufferedReader(gzip.GzipFile(fileobj=source_file), 2**20)
                try:
                    record_count = _copy_as_members(
                        reader, archive_file, index_file, compression_level
                    )
                except (WarcError, gzip.BadGzipFile, EOFError, zlib.error) as error:
                    raise WarcError(f"{source}: {error}") from error
            yield pa.record_batch(
                [[source], [archive], [sidecar], [record_count]], schema=MANIFEST_SCHEMA
            )

    sources = repartition_per_file(
        materialize_to_storage(archives.select("archive").dropna().distinct())
    )
    manifest = map_batches(
        sources, rewrite_partition, from_arrow_schema(MANIFEST_SCHEMA)
    )
    return materialize_to_storage(manifest, f"{output_dir}/manifest")


def read_index(manifest: DataFrame) -> DataFrame:
    """Read the sidecar indexes listed in a `normalise_archives` manifest.

    Returns one row per record, with its `archive` and the fields of `INDEX_ENTRY_SCHEMA`.
    """

    def read_partition(batches: Batches) -> Batches:
        options = pyarrow.json.ReadOptions(
            False, _BATCH_BYTES
        ), pyarrow.json.ParseOptions(INDEX_ENTRY_SCHEMA)
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(manifest_row["sidecar"]) as file:
                for entries in pyarrow.json.open_json(file, *options):
                    yield entries.append_column(
                        "archive", pa.repeat(manifest_row["archive"], entries.num_rows)
                    )

    schema = from_arrow_schema(INDEX_ENTRY_SCHEMA).add("archive", "string")
    return map_batches(
        repartition_per_file(manifest.filter("n_records > 0")), read_partition, schema
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch records by offset for any subset of `read_index` rows. The result follows `RECORD_SCHEMA`.

    `payload_digest` is computed from the bytes read. Revisit records have no payload and use their header's digest.
    """

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for batch_slice in slice_by_size(
                batch["inflated_length"].to_numpy(), _BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_fetch_records(batch[batch_slice].to_pylist())), RECORD_SCHEMA
                )

    locations = index.select("archive", "offset", "length", "inflated_length")
    splits = locations.repartition(
        get_shuffle_partitions(index), "archive", F.expr(f"offset DIV {_SPLIT_BYTES}")
    )
    return map_batches(
        splits.sortWithinPartitions("archive", "offset"),
        read_partition,
        from_arrow_schema(RECORD_SCHEMA),
    )


def _page_record(
    page_id: int | None,
    url: str | None,
    original_id: int | None,
    payload: bytes,
    warc_date: str,
) -> bytes:
    digest = warc_format.payload_digest(payload)
    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{digest}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = warc_format.IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = f"<urn:page:{original_id}:{digest}>"
    http_header = warc_format.html_response_header(len(payload))
    return warc_format.format_record(
        fields, http_header if is_revisit else http_header + payload
    )


def _copy_as_members(
    reader: io.BufferedReader,
    archive_file: pa.NativeFile,
    index_file: pa.NativeFile,
    compression_level: int,
) -> int:
    record_count = 0
    while parsed_header := warc_format.read_header(reader):
        raw_header, fields = parsed_header
        offset = archive_file.tell()
        inflated_length = 0
        compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
        for chunk in chain(
            [raw_header], warc_format.read_block(reader, fields), [RECORD_END]
        ):
            archive_file.write(compressor.compress(chunk))
            inflated_length += len(chunk)
        archive_file.write(compressor.flush())
        entry = {
            "offset": offset,
            "length": archive_file.tell() - offset,
            "inflated_length": inflated_length,
            **_extract_identifiers(fields),
        }
        index_file.write(f"{json.dumps(entry)}\n".encode())
        record_count += 1
    return record_count


def _fetch_records(locations: list[dict]) -> Iterator[dict]:
    for archive, archive_locations in groupby(locations, itemgetter("archive")):
        with open_file(archive) as file:
            for location in archive_locations:
                record = io.BytesIO(
                    zlib.decompress(
                        file.read_at(location["length"], location["offset"]), GZIP_WBITS
                    )
                )
                _, fields = warc_format.read_header(record)
                payload, digest = None, fields.get("warc-payload-digest")
                if fields.get("warc-type") != "revisit":
                    payload = warc_format.extract_payload(
                        fields, b"".join(warc_format.read_block(record, fields))
                    )
                    digest = warc_format.payload_digest(payload)
                provenance = {
                    "date": fields.get("warc-date"),
                    "refers_to": fields.get("warc-refers-to"),
                }
                yield {
                    **_extract_identifiers(fields),
                    **provenance,
                    "payload_digest": digest,
                    "payload": payload,
                }


def _extract_identifiers(fields: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }

"""WARC: write web pages as sharded, compressed archives, and read archives back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

MANIFEST = "file string, records long, bytes long"
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, payload binary"
)
_RECORD_ID = "<urn:page:{}>"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with its headers. A revisit holds only the HTTP headers of the page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_RECORD_ID.format('' if page_id is None else page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        headers.append(f"WARC-Refers-To: {_RECORD_ID.format(refers_to)}")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compressed(data: bytes) -> bytes:
    """A gzip member of its own, so readers can start at any record; it carries no time stamp."""
    member = zlib.compressobj(wbits=31)
    return member.compress(data) + member.flush()


class ArchiveFile:
    """One archive: written under a temporary name and renamed when it is whole."""

    def __init__(self, folder: str, name: str):
        self._fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        self.name, self.records, self.bytes = name, 0, 0
        self._path, self._temporary = f"{root}/{name}", f"{root}/.{name}.{uuid.uuid4().hex}"
        self._out = self._fs.open_output_stream(self._temporary, compression=None)

    def add(self, data: bytes) -> None:
        self._out.write(data)
        self.records += 1
        self.bytes += len(data)

    def close(self) -> tuple[str, int, int]:
        self._out.close()
        self._fs.move(self._temporary, self._path)
        return self.name, self.records, self.bytes


def archive_uri(spark: SparkSession, folder: str) -> str:
    """The address under which tasks reach ``folder``, which Spark itself resolves.

    A folder without a scheme is on the cluster's default file system. Hadoop's
    schemes for S3 all stand for ``s3``.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not re.match(r"s3[an]?:", folder):
        path = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    uri = re.sub(r"\As3[an]:", "s3:", path.toString())
    return re.sub(r"\Afile:/+", "file:///", uri)


def write_archives(
    pages: DataFrame, folder: str, roll_bytes: int = 256 << 20, min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a record in archives under ``folder``.

    Records are sorted by page_id over all archives. A task starts the next
    archive when the current one reaches ``roll_bytes`` after compression.
    Names, headers and digests follow from the rows alone, so a repeated task
    writes the same bytes. Archives get their names when whole, and readers
    trust only those that ``manifest`` lists; Spark commits it last.

    Of the pages with one payload of at least ``min_revisit_bytes``, the one
    with the largest page_id is stored whole and the others refer to it. Only
    payloads that occur twice are joined back to the pages.

    A NULL html is an empty payload. A NULL url leaves out the address; line
    ends in one are percent-encoded. Rows that share a page_id become a record
    each; if their payload is the stored one, each is stored. No rows give an
    empty manifest. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("key", F.sha1("payload"))
    repeated = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1 AND stored_id IS NOT NULL")
        .drop("n")
    )
    repeated = stored(repeated, "repeated-payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id"))
    records = pages.join(repeated, "key", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
    root = archive_uri(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, done, archive = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for page_id, url, payload, refers in zip(*[column for column in batch.columns]):
                if archive is None:
                    archive = ArchiveFile(root, f"pages-{shard:06d}-{len(done):05d}.warc.gz")
                archive.add(compressed(record(page_id.as_py(), url.as_py(), payload.as_py(), refers.as_py(), date)))
                if archive.bytes >= roll_bytes:
                    done.append(archive.close())
                    archive = None
        if archive is not None:
            done.append(archive.close())
        names, counts, sizes = zip(*done) if done else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())],
            names=["file", "records", "bytes"],
        )

    filesystem, path = pyarrow.fs.FileSystem.from_uri(root)
    filesystem.create_dir(path, recursive=True)
    ordered = records.repartitionByRange("page_id").sortWithinPartitions("page_id", "url")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def records_of(stream) -> Iterator[tuple]:
    """Read the records of one archive in turn; a payload that differs from its headers is an error."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name.lower()] = value
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
        checksum = headers["warc-payload-digest"].removeprefix("sha1:")
        if headers["warc-type"] == "response" and (length, checksum) != (len(payload), digest(payload)):
            raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
        page, refers = (re.search(r"page:(-?\d+)", headers.get(h, "")) for h in ("warc-record-id", "warc-refers-to"))
        yield (
            int(page[1]) if page else None,
            headers.get("warc-target-uri"),
            length,
            checksum,
            headers["warc-type"],
            int(refers[1]) if refers else None,
            None if refers else payload,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives that the manifest under ``folder`` lists; revisits have no payload.

    Each archive is a task of its own. The length and digest of a response are
    checked against its payload; those of a revisit are what its headers say.
    """
    root = archive_uri(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = [f.split()[0] for f in RECORDS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        filesystem, path = pyarrow.fs.FileSystem.from_uri(root)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with gzip.GzipFile(fileobj=filesystem.open_input_stream(f"{path}/{name}", compression=None)) as stream:
                    for row in records_of(stream):
                        rows.append(row)
                        size += len(row[-1] or b"")
                        if size > 4 << 20 or len(rows) == 5000:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(files.count(), 1)).mapInArrow(read, RECORDS)

"""Web archives: deterministic sharded WARC files of web pages, and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm.ordering import with_places
from cinelens.llm.text import small_batches
from cinelens.session import materialize, work_path

#: A file is closed once it holds so many compressed bytes.
FILE_BYTES = 256 << 20
#: Payload bytes that one task writes on average.
TASK_BYTES = 256 << 20
#: Payloads of so many bytes at least are stored once; later copies refer to them.
REVISIT_BYTES = 0
#: Date of every record, so that the same pages give the same bytes.
DATE = "2020-01-01T00:00:00Z"
BATCH_RECORDS = 1000
#: Sorts pages without an id before all others.
NO_ID = -(1 << 63)

MANIFEST = "file string, records long, bytes long"
RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_copy: bool) -> bytes:
    """One compressed WARC record.  A copy keeps only the head of its response, which still
    tells the payload's length."""
    digest = _digest(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if not is_copy:
        block += payload
    fields = {
        "WARC-Type": "revisit" if is_copy else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if is_copy else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_copy else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "X-Page-Id": page_id,
        "X-Refers-To-Page-Id": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", mtime=0)


class _RollingFiles:
    """Files of one task.  Each is written under a name of this attempt, then renamed; what an
    earlier attempt has renamed is the same, byte for byte."""

    def __init__(self, folder: str) -> None:
        self._store, self._folder = FileSystem.from_uri(folder)
        self._task, self._attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        self._count, self._out = 0, None

    def write(self, data: bytes) -> Iterator[tuple[str, int, int]]:
        if self._out is None:
            self._name = f"part-{self._task:05d}-{self._count:05d}.warc.gz"
            self._open = f"{self._folder}/.{self._name}.{self._attempt}"
            self._out, self._records, self._bytes = self._store.open_output_stream(self._open, compression=None), 0, 0
        self._out.write(data)
        self._records += 1
        self._bytes += len(data)
        if self._bytes >= FILE_BYTES:
            yield from self.close()

    def close(self) -> Iterator[tuple[str, int, int]]:
        if self._out is not None:
            self._out.close()
            path = f"{self._folder}/{self._name}"
            if self._store.get_file_info(path).type == FileType.NotFound:
                self._store.move(self._open, path)
            else:
                self._store.delete_file(self._open)
            self._out, self._count = None, self._count + 1
            yield self._name, self._records, self._bytes


def _id_ranges(keys: DataFrame) -> np.ndarray:
    """The ids at which a new task begins.  They follow from the exact order of the pages
    ``(page_id, size)``, so the same pages make the same files in every run."""
    n, size = keys.agg(F.count("*"), F.sum("size")).first()
    step = max(1, n * TASK_BYTES // max(1, size or 0))
    if step >= n:
        return np.zeros(0, np.int64)
    placed = with_places(keys.select("page_id"), "place", F.asc("page_id"))
    starts = placed.where((F.col("place") % step == 0) & F.col("page_id").isNotNull()).select("page_id").distinct()
    return np.sort(np.array([row.page_id for row in starts.collect()], np.int64))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages ``(page_id, url, html)`` as WARC files sorted by ``page_id`` and return the
    manifest ``(file, records, bytes)``; only files that it lists belong to the archive.

    Of pages with equal payloads the one with the largest id is a response; those
    with smaller ids, or none, are revisits of it; if none of them has an id, all are
    responses.  The same pages give the same files, byte for byte.  Null payloads count as empty.
    Rows that repeat id and payload are all written, as responses if their id is the
    largest.  An empty table gives an empty manifest.  Other columns are not read.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keys = materialize(pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size")), "page_digests")
    groups = keys.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    groups = materialize(groups.where("n > 1 and refers_to is not null").select("digest", "refers_to"), "payload_groups")
    copies = keys.join(groups, "digest").where("page_id is null or page_id < refers_to").distinct()
    nothing = F.lit(None)
    # A copy's mark sorts right before its page and so reaches the same task.
    rows = pages.select("page_id", "url", payload.alias("payload"), nothing.cast("string").alias("digest"), nothing.cast("long").alias("refers_to")) \
        .union(copies.select("page_id", nothing, nothing, "digest", "refers_to"))
    ranges = _id_ranges(keys)
    task = F.arrow_udf(lambda ids: pa.array(np.searchsorted(ranges, ids.fill_null(NO_ID).to_numpy(), side="right").astype(np.int32)), "int")
    rows = rows.repartitionById(len(ranges) + 1, task("page_id")).sortWithinPartitions("page_id", F.col("digest").isNull(), "url", "payload")
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, marked, marks = _RollingFiles(folder), None, {}
        done = []
        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if page_id != marked:
                    marked, marks = page_id, {}
                if digest is not None:
                    marks[digest] = refers_to
                    continue
                sha = hashlib.sha1(payload).hexdigest()
                done += files.write(record(page_id, url, payload, marks.get(sha), sha in marks))
        done += files.close()
        if done:
            yield pa.record_batch(list(map(pa.array, zip(*done))), ["file", "records", "bytes"])

    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _fields(file: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), RECORD)], schema=RECORD)


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the files in a manifest: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``refers_to`` and, for responses,
    ``payload`` (null without ``payloads``).  A damaged record ends the job."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    rows = []
                    while file.readline():
                        head = _fields(file)
                        block = file.read(int(head["Content-Length"]))
                        file.read(4)
                        if head["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
                            raise ValueError(f"{name}: damaged record {head['WARC-Record-ID']}")
                        start = block.index(b"\r\n\r\n") + 4
                        size = int(re.search(rb"Content-Length: (\d+)", block[:start])[1])
                        whole = head["WARC-Type"] == "response"
                        number = lambda key: int(head[key]) if key in head else None
                        rows.append((number("X-Page-Id"), head.get("WARC-Target-URI"), head["WARC-Type"], size,
                                     head["WARC-Payload-Digest"].removeprefix("sha1:"), number("X-Refers-To-Page-Id"),
                                     block[start:] if whole and payloads else None))
                        if len(rows) == BATCH_RECORDS:
                            yield _batch(rows)
                            rows = []
                    if rows:
                        yield _batch(rows)

    ddl = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, ddl)


def _with_scheme(spark: SparkSession, folder: str) -> str:
    """A path as Spark understands it, with the scheme of the store that it is in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", store.makeQualified(path).toString())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC files in the shared work folder and read the records back."""
    small_batches(spark)
    folder = _with_scheme(spark, work_path(spark, "archives", unique=True))
    manifest = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(manifest, folder, payloads=False).drop("payload", "url")

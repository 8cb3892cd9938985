"""Web archives in WARC 1.1 with Zstandard records and a shared dictionary.

Each file starts with a skippable frame that holds a dictionary built from
records of that file; every record is then a frame of its own, so that one
record can be read alone.  Pages whose payload is archived already become
``revisit`` records that refer to the archived response.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.rows import save, slices
from zonalytics.llm.shared_files import new_file, open_file

#: Marks the frame that holds a file's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
RECORD = "urn:page:{}"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    target = " ".join((url or "about:blank").split())
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD.format('none' if page is None else page)}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <{RECORD.format(refers_to)}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""

    def headers(text: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


class ArchiveWriter:
    """Writes records to one file once enough of them are there for a dictionary."""

    def __init__(self, out, dictionary_bytes: int, sample_bytes: int):
        self.out, self.dictionary_bytes, self.sample_bytes = out, dictionary_bytes, sample_bytes
        self.waiting: list[bytes] = []
        self.size = 0
        self.compressor: zstandard.ZstdCompressor | None = None

    def add(self, record: bytes) -> None:
        if self.compressor:
            self.out.write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= self.sample_bytes:
            self._start()

    def _start(self) -> None:
        try:
            trained = zstandard.train_dictionary(self.dictionary_bytes, self.waiting)
        except zstandard.ZstdError:  # too few or too equal records for a trained one
            trained = zstandard.ZstdCompressionDict(
                b"".join(self.waiting)[-self.dictionary_bytes :], dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
        content = trained.as_bytes()
        self.out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_content_size=True)
        for record in self.waiting:
            self.out.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.out.close()


def read_archive(stream) -> Iterator[bytes]:
    """Records of one file, in order."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the file doesn't start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(stream.read(size))
    data = b""
    while True:
        unit = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        record, started = io.BytesIO(), False
        while not unit.eof:
            data = data or stream.read(1 << 20)
            if not data and started:
                raise ValueError("the file ends inside a record")
            if not data:
                return
            started = True
            record.write(unit.decompress(data))
            data = unit.unused_data if unit.eof else b""
        yield record.getvalue()


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    dictionary_bytes: int = 1 << 16,
    sample_bytes: int = 4 << 20,
) -> DataFrame:
    """Archive every row of ``pages`` in ``folder``; return (file, records).

    Of rows with equal payloads of ``least_bytes`` or more, the one of the
    largest id is the response and the others revisit it; rows that share
    that id are responses too, and so are all if none has an id.  A null
    payload is empty.  Each file's dictionary is built from its first
    ``sample_bytes`` of records, which bounds a task's memory.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("page"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    copied = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page").alias("newest"), F.count(F.lit(1)).alias("n")
    )
    # a table of its own lets Spark split the join where many pages have the same payload
    newest = save(copied.where("n > 1").select("digest", "newest"), "copied-payloads")
    refers = F.when(~F.col("page").eqNullSafe(F.col("newest")), F.col("newest"))
    planned = rows.join(newest, "digest", "left").select("page", "url", "payload", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, name, n = None, "", 0
        for batch in slices(batches):
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    name, out = new_file(folder, ".warc.zst")
                    writer = ArchiveWriter(out, dictionary_bytes, sample_bytes)
                writer.add(make_record(page, url, payload, payload_digest(payload), refers_to, date))
                n += 1
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([n], pa.int64())})

    return save(planned.mapInArrow(run, "file string, records bigint"), "archive-files")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives that ``files`` lists.

    Columns: page_id, url, payload_bytes, payload_digest, record_type,
    refers_to and payload, which is null for revisits; their size and
    digest are those of the full payload.
    """

    def page(uri: str | None) -> int | None:
        tail = uri.strip("<>").rpartition(":")[2] if uri else "none"
        return None if tail == "none" else int(tail)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, records in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size, n = [], 0, 0
                with open_file(folder, name) as stream:
                    for record in read_archive(stream):
                        warc, http, payload = parse_record(record)
                        full = warc["WARC-Type"] == "response"
                        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                        if full and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: a payload of {warc['WARC-Record-ID']} doesn't match its digest")
                        rows.append((
                            page(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], int(http["Content-Length"]), digest,
                            warc["WARC-Type"], page(warc.get("WARC-Refers-To")), payload if full else None,
                        ))
                        size += len(payload)
                        n += 1
                        if size > 8 << 20 or len(rows) >= 10_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                if n != records:
                    raise ValueError(f"{name} has {n} records, not {records}")
                if rows:
                    yield batch_of(rows)

    schema = (
        "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint, payload binary"
    )
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file", "records").repartition(tasks).mapInArrow(run, schema)


"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of consecutive documents as blocks of 512.  A block
stores its smallest id, and each id's distance to it in as many bits as nine
in ten need; the others are exceptions, listed with place and distance.

Layout, all numbers little-endian::

    "PFORTOK1"
    blocks, ordered by width within groups of blocks:
        minima u32, counts of exceptions u16, packed distances,
        exception places u16, exception distances u32
    index: group starts u64, documents' keys i64 and lengths u64
    trailer: number of ids u64, groups u32, documents u64, index start u64
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.bpe import encoder
from zonalytics.llm.rows import free_name, save, slices, with_row_key
from zonalytics.llm.shared_files import new_file, open_file

MAGIC = b"PFORTOK1"
TRAILER = "<QIQQ"
BLOCK = 512
#: Blocks that are packed together; a file is written and read in such groups.
GROUP = 2048
#: Share of a block's ids that must fit its width.
FITTING = 0.9
#: Even widths let four numbers fill whole bytes of a 64-bit word.
WIDTHS = np.array([0, 2, 4, 6, 8, 10, 12, 14, 16, 32], np.uint8)


def pack(values: np.ndarray, width: int) -> bytes:
    """Numbers below ``2 ** width``, a multiple of four of them, without spare bits."""
    if width == 32:
        return values.astype("<u4").tobytes()
    four = values.reshape(-1, 4).astype("<u8")
    words = four[:, 0] | four[:, 1] << width | four[:, 2] << 2 * width | four[:, 3] << 3 * width
    return words.view(np.uint8).reshape(-1, 8)[:, : width // 2].tobytes()


def unpack(data: bytes, width: int, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` wrote."""
    if width == 32:
        return np.frombuffer(data, "<u4", n)
    words = np.zeros((n // 4, 8), np.uint8)
    words[:, : width // 2] = np.frombuffer(data, np.uint8).reshape(-1, width // 2) if width else 0
    words = words.view("<u8")
    shifts = np.arange(0, 4 * width, width, dtype=np.uint64) if width else np.zeros(4, np.uint64)
    return (words >> shifts & np.uint64((1 << width) - 1)).astype("<u4").reshape(-1)


def encode_group(ids: np.ndarray) -> bytes:
    """Blocks of up to ``GROUP * BLOCK`` ids; the last block is filled up with its last id."""
    n = -(-len(ids) // BLOCK)
    blocks = np.pad(ids.astype(np.uint32), (0, n * BLOCK - len(ids)), "edge").reshape(n, BLOCK)
    low = blocks.min(axis=1)
    far = blocks - low[:, None]
    fitting = np.partition(far, int(BLOCK * FITTING) - 1, axis=1)[:, int(BLOCK * FITTING) - 1]
    need = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    widths = WIDTHS[np.searchsorted(WIDTHS, need)]
    parts = [struct.pack("<II", len(ids), n), widths.tobytes(), low.astype("<u4").tobytes()]
    for width in np.unique(widths).tolist():
        own = far[widths == width]
        over = own >> np.uint32(width) > 0 if width < 32 else np.zeros(own.shape, bool)
        parts += [
            over.sum(axis=1).astype("<u2").tobytes(),
            pack(np.where(over, 0, own), width),
            np.nonzero(over)[1].astype("<u2").tobytes(),
            own[over].astype("<u4").tobytes(),
        ]
    return b"".join(parts)


def decode_group(data: bytes) -> np.ndarray:
    """The ids that ``encode_group`` wrote."""
    size, n = struct.unpack_from("<II", data)
    widths = np.frombuffer(data, np.uint8, n, 8)
    low = np.frombuffer(data, "<u4", n, 8 + n)
    at, out = 8 + 5 * n, np.empty((n, BLOCK), np.uint32)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        counts = np.frombuffer(data, "<u2", len(rows), at)
        at += 2 * len(rows)
        length = len(rows) * BLOCK * width // 8
        far = unpack(data[at : at + length], width, len(rows) * BLOCK).reshape(-1, BLOCK).copy()
        at += length
        total = int(counts.sum())
        places = np.frombuffer(data, "<u2", total, at)
        far[np.repeat(np.arange(len(rows)), counts), places] = np.frombuffer(data, "<u4", total, at + 2 * total)
        at += 6 * total
        out[rows] = far + low[rows][:, None]
    return out.reshape(-1)[:size]


class TokenFileWriter:
    """Appends documents to one file; holds one group of blocks in memory."""

    def __init__(self, out):
        self.out, self.at = out, 0
        self.buffer, self.buffered, self.total = [], 0, 0
        self.starts: list[int] = []
        self.keys: list[int] = []
        self.lengths: list[int] = []
        self._write(MAGIC)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def _flush(self, all_of_it: bool = False) -> None:
        ids = np.frombuffer(b"".join(self.buffer), "<u4")
        whole = len(ids) if all_of_it else len(ids) // (GROUP * BLOCK) * GROUP * BLOCK
        for i in range(0, whole, GROUP * BLOCK):
            self.starts.append(self.at)
            self._write(encode_group(ids[i : min(whole, i + GROUP * BLOCK)]))
        self.buffer, self.buffered = [ids[whole:].tobytes()], len(ids) - whole

    def add(self, key: int, ids: bytes) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids) // 4)
        self.buffer.append(ids)
        self.buffered += len(ids) // 4
        self.total += len(ids) // 4
        if self.buffered >= GROUP * BLOCK:
            self._flush()

    def close(self) -> None:
        self._flush(all_of_it=True)
        index = self.at
        for values, kind in ((self.starts, "<u8"), (self.keys, "<i8"), (self.lengths, "<u8")):
            self._write(np.array(values, kind).tobytes())
        self._write(struct.pack(TRAILER, self.total, len(self.starts), len(self.keys), index))
        self.out.close()


def read_token_file(stream) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """(key, ids in pieces) of each document of one file; take a document's pieces before the next one."""
    length = struct.calcsize(TRAILER)
    stream.seek(stream.size() - length)
    total, groups, docs, index = struct.unpack(TRAILER, stream.read(length))
    stream.seek(index)
    starts = [*np.frombuffer(stream.read(8 * groups), "<u8").tolist(), index]
    keys = np.frombuffer(stream.read(8 * docs), "<i8").tolist()
    lengths = np.frombuffer(stream.read(8 * docs), "<u8").tolist()
    stream.seek(0)
    if stream.read(len(MAGIC)) != MAGIC or sum(lengths) != total:
        raise ValueError("not a complete token file")
    group, ids, at = 0, np.empty(0, np.uint32), 0

    def pieces(length: int) -> Iterator[np.ndarray]:
        nonlocal group, ids, at
        while length:
            if at == len(ids):
                stream.seek(starts[group])
                ids, at, group = decode_group(stream.read(starts[group + 1] - starts[group])), 0, group + 1
            piece = ids[at : at + length]
            at += len(piece)
            length -= len(piece)
            yield piece

    for key, length in zip(keys, lengths):
        yield key, pieces(length)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text into files of ``folder`` in ascending order of ``id_col``.

    Returns one row per file: file, first_key, n_tokens and ``start``, the
    number of ids in the files before it.  ``end_id`` closes each document;
    a null text has no other id.  Keys are the ids, or row numbers in their
    order where ids are null or repeated.
    """
    key = free_name(docs, "row_key")
    rows = with_row_key(docs, id_col, text_col, key).select(F.col(key).alias("key"), F.col(text_col).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, name = None, ""
        for batch in slices(batches):
            if writer is None:
                name, out = new_file(folder, ".tok")
                writer = TokenFileWriter(out)
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for k, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(texts)):
                writer.add(k, ids + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "first_key": pa.array(writer.keys[:1], pa.int64()), "n_tokens": pa.array([writer.total], pa.int64())}
            )

    written = save(
        rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
            run, "file string, first_key bigint, n_tokens bigint"
        ),
        "token-files",
    )
    start, table = 0, []
    for r in sorted(written.collect(), key=lambda r: r["first_key"]):  # one row per file
        table.append((r["file"], r["first_key"], r["n_tokens"], start))
        start += r["n_tokens"]
    return docs.sparkSession.createDataFrame(table, "file string, first_key bigint, n_tokens bigint, start bigint")


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` counts the ids of all documents before it; the checksum covers
    its ids as little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                with open_file(folder, name) as stream:
                    for key, pieces in read_token_file(stream):
                        crc = n = 0
                        for piece in pieces:
                            crc = zlib.crc32(np.ascontiguousarray(piece, "<u4"), crc)
                            n += len(piece)
                        rows.append((key, start, n, crc))
                        start += n
                names = ["key", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = files.select("file", "start").repartition(tasks)
    return listed.mapInArrow(run, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")

"""Search of benchmark texts in a training corpus by a positional inverted index.

The index is split by documents into shards of some hundred thousand words.
Each holds the list of its terms and, for each term, the ascending positions
where it stands.  So a frequent word never gathers in one place, and adding
documents only adds shards.  Shards take megabytes each and lie in files,
from which a worker reads one at a time; the index table tells where.

Test windows are written in bounded blocks, and every shard answers one block
after another, all its windows together.  For each window it starts
from the positions of the term that is rarest there, shifts them by the
term's offset, and intersects them with the shifted lists of the next rarest
terms until one is empty or all agree: those are exact phrases.  Windows
whose terms all stand within a few words of the rarest one are proximity
matches.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.rows import free_name, save, slices, utf8, with_row_key
from zonalytics.llm.shared_files import new_file, open_file
from zonalytics.session import fresh_path

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
FOLD = bytes((i + 32 if 65 <= i <= 90 else i) if i >= 128 or chr(i).isalnum() else 32 for i in range(256))
#: Words in a shard; documents are never split.
SHARD_WORDS = 500_000
#: Positions left empty after each document, so that no match reaches into the next one.
GAP = 64
#: Test windows in a block; a worker holds one block, some ten MB, at a time.
BLOCK_WINDOWS = 200_000
#: Bytes of test texts that one task cuts into windows.
TASK_BYTES = 8_000_000
#: Positions that are intersected at once.
STEP = 2_000_000

#: Columns of a shard: documents' keys and starts, terms, the end of each term's positions, and the positions.
SHARD = pa.schema(
    {
        "keys": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int32()),
        "terms": pa.list_(pa.binary()),
        "ends": pa.list_(pa.int32()),
        "positions": pa.list_(pa.int32()),
    }
)


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(FOLD).split()


@dataclass
class Windows:
    """A block of test windows: item of each, its terms by number and their count."""

    terms: pa.Array
    items: np.ndarray
    names: list[str]
    grid: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, names: list[str], texts: list[list[bytes]], size: int) -> Windows:
        numbers: dict[bytes, int] = {}
        rows, items = {}, []
        for item, text in enumerate(texts):
            words = [numbers.setdefault(w, len(numbers)) for w in text]
            for at in range(max(1, len(words) - size + 1) if words else 0):
                rows.setdefault((item, *words[at : at + size]))
        grid = np.full((len(rows), size), -1, np.int64)
        for i, (item, *window) in enumerate(rows):
            grid[i, : len(window)] = window
            items.append(item)
        return cls(pa.array(list(numbers), pa.binary()), np.array(items, np.int64), names, grid, (grid >= 0).sum(axis=1))


class Shard:
    """One shard of the index, ready for search."""

    def __init__(self, keys, starts, terms, ends, positions):
        self.keys, self.starts, self.terms = keys, starts, terms
        counts = np.diff(ends, prepend=0)
        self.counts = counts
        self.ends = ends
        self.positions = positions
        self.span = int(starts[-1]) + 1
        #: Term number and position in one ascending number: membership in any list is one search.
        numbers = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
        self.postings = np.append(numbers * self.span + positions, np.iinfo(np.int64).max)

    def holds(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term stands at a position from ``low`` to ``high``."""
        low, high = np.maximum(low, 0), np.minimum(high, self.span - 1)
        at = np.searchsorted(self.postings, terms * self.span + low)
        return (self.postings[at] <= terms * self.span + high) & (low <= high)

    def search(self, windows: Windows, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(window, start) of exact phrases; (window, position of the rarest term) of proximity matches."""
        local = pc.fill_null(pc.index_in(windows.terms, value_set=self.terms), -1).to_numpy(zero_copy_only=False)
        used = windows.grid >= 0
        grid = np.where(used, local.astype(np.int64)[windows.grid], -1)
        alive = np.flatnonzero(((grid >= 0) == used).all(axis=1))  # all terms occur here
        grid, used = grid[alive], used[alive]
        counts = np.where(used, self.counts[grid], np.iinfo(np.int64).max)
        order = np.argsort(counts, axis=1, kind="stable")
        n = counts[np.arange(len(alive)), order[:, 0]] if len(alive) else np.empty(0, np.int64)
        found: list[list[np.ndarray]] = [[], [], [], []]
        blocks = np.flatnonzero(np.diff(np.cumsum(n) // STEP, prepend=-1)) if len(n) else []
        for a, b in zip(blocks, [*blocks[1:], len(n)]):
            own = np.repeat(np.arange(a, b), n[a:b])
            rank = np.arange(len(own)) - np.repeat(np.cumsum(n[a:b]) - n[a:b], n[a:b])
            rarest = grid[own, order[own, 0]]
            at = self.positions[self.ends[rarest] - self.counts[rarest] + rank].astype(np.int64)
            exact, begins, near, centre = own, at - order[own, 0], own, at
            for k in range(1, grid.shape[1]):
                for phrase in (True, False):
                    w, p = (exact, begins) if phrase else (near, centre)
                    offset = order[w, k]
                    term = grid[w, offset]
                    low, high = (p + offset, p + offset) if phrase else (p - reach, p + reach)
                    ok = ~used[w, offset] | self.holds(term, low, high)
                    if phrase:
                        exact, begins = w[ok], p[ok]
                    else:
                        near, centre = w[ok], p[ok]
            for out, part in zip(found, (alive[exact], begins, alive[near], centre)):
                out.append(part)
        return tuple(np.concatenate([np.empty(0, np.int64), *f]) for f in found)


def build_index(docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Write the index of all words of ``docs``; ``key_col`` holds unique whole numbers.

    Returns the folder, file and number within the file of every shard.
    """
    folder = fresh_path(docs.sparkSession, "word-index-shards")

    def shard(keys: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes + GAP)])
        numbers: dict[bytes, int] = {}
        codes = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int32, sizes.sum())
        positions = np.arange(len(codes)) + np.repeat(np.arange(len(texts)) * GAP, sizes)
        order = np.argsort(codes, kind="stable")
        ends = np.cumsum(np.bincount(codes, minlength=len(numbers)))
        columns = [keys, starts, list(numbers), ends, positions[order]]
        lists = [pa.ListArray.from_arrays([0, len(c)], pa.array(c, k.value_type)) for c, k in zip(columns, SHARD.types)]
        return pa.RecordBatch.from_arrays(lists, schema=SHARD)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, n = [], [], 0
        for batch in slices(batches):
            for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                keys.append(key)
                texts.append(words_of(text))
                n += len(texts[-1])
                if n >= SHARD_WORDS:
                    yield shard(keys, texts)
                    keys, texts, n = [], [], 0
        if keys:
            yield shard(keys, texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out = new_file(folder, ".shards")
        n = 0
        with out, pa.ipc.new_file(out, SHARD, options=pa.ipc.IpcWriteOptions(compression="lz4")) as file:
            for n, one in enumerate(shards(batches), 1):
                file.write_batch(one)
        places = [pa.array([folder] * n, pa.string()), pa.array([name] * n, pa.string()), pa.array(range(n), pa.int32())]
        yield pa.RecordBatch.from_arrays(places, ["folder", "file", "shard"])

    return save(docs.select(key_col, text_col).mapInArrow(run, "folder string, file string, shard int"), "word-index")


def read_shard(folder: str, name: str, number: int) -> Shard:
    """A shard that ``build_index`` wrote to a file."""
    with open_file(folder, name) as stream:
        row = [column[0].values for column in pa.ipc.open_file(stream).get_batch(number)]
        return Shard(*(c if k == 2 else c.to_numpy(zero_copy_only=False) for k, c in enumerate(row)))


def write_windows(texts: DataFrame, folder: str, size: int) -> list[str]:
    """Write the windows of ``texts`` (item, text) to files of ``folder``, one for each block."""
    most = BLOCK_WINDOWS

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Windows]:
        names, parts, room = [], [], most
        for batch in slices(batches):
            for name, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = words_of(text)
                at, end = 0, max(1, len(words) - size + 1) if words else 0
                while at < end:
                    n = min(room, end - at)
                    names.append(name)
                    parts.append(words[at : at + n + size - 1])
                    at, room = at + n, room - n
                    if not room:
                        yield Windows.of(names, parts, size)
                        names, parts, room = [], [], most
        if names:
            yield Windows.of(names, parts, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            name, out = new_file(folder, ".windows")
            with out:
                out.write(pickle.dumps(vars(block)))
            yield pa.RecordBatch.from_pydict({"file": [name]})

    tasks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES
    return [r["file"] for r in save(texts.repartition(tasks).mapInArrow(run, "file string"), "test-windows").collect()]


def read_windows(folder: str, name: str) -> Windows:
    """The block that ``write_windows`` wrote to a file."""
    with open_file(folder, name) as stream:
        return Windows(**pickle.loads(stream.read()))


def search_index(
    index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", size: int = 10, reach: int = 20
) -> DataFrame:
    """Matches of test texts: one row for each document of ``index``.

    A window is ``size`` consecutive words of an item, or the whole item if it
    is shorter.  Columns: key, n_words, n_hit (words inside exact
    occurrences), items and near_items (ids, sorted as strings, of items with
    an exact or a proximity match).  ``reach`` is the greatest distance of a
    window's words from its rarest one in a proximity match.  Repeated ids of
    items count as one item, null ids as the string ``null``.
    """
    if not 0 < size <= GAP or not 0 <= reach <= GAP:
        raise ValueError(f"size and reach must be at most {GAP}")
    texts = items.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    folder = fresh_path(items.sparkSession, "test-windows")
    files = write_windows(texts, folder, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = lru_cache(maxsize=1)(lambda name: read_windows(folder, name))  # a single block is read once
        for batch in batches:
            for place in zip(*(c.to_pylist() for c in batch.columns)):
                shard = read_shard(*place)
                starts = shard.starts
                hit = np.zeros(shard.span + 1, np.int64)
                names: list[list[set[str]]] = [[set() for _ in shard.keys] for _ in range(2)]
                for file in files:
                    windows = block(file)
                    exact, begins, near, centre = shard.search(windows, reach)
                    np.add.at(hit, begins, 1)
                    np.add.at(hit, begins + windows.sizes[exact], -1)
                    for own, window, place in zip(names, (exact, near), (begins, centre)):
                        doc = np.searchsorted(starts, place, "right") - 1
                        for d, item in set(zip(doc.tolist(), windows.items[window].tolist())):
                            own[d].add(windows.names[item])
                covered = np.concatenate([[0], np.cumsum(np.cumsum(hit) > 0)])
                counts = [shard.keys, np.diff(starts) - GAP, covered[starts[1:]] - covered[starts[:-1]]]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(c, pa.int64()) for c in counts),
                        *(pa.array([sorted(o) for o in own], pa.list_(pa.string())) for own in names),
                    ],
                    ["key", "n_words", "n_hit", "items", "near_items"],
                )

    schema = "key bigint, n_words bigint, n_hit bigint, items array<string>, near_items array<string>"
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(tasks).mapInArrow(run, schema)


def match_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 10, reach: int = 20
) -> DataFrame:
    """(id, n_words, n_hit, n_items, items_sha256, contaminated, items, near_items) of every document.

    ``items_sha256`` is the digest of the sorted item ids, joined by commas;
    a document is contaminated if it holds a whole window of an item.
    Null texts have no words.  Rows with null or repeated ids are judged one
    by one.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, id_col, text_col, key)
    found = save(search_index(build_index(keyed, key, text_col), items, size=size, reach=reach), "index-matches")
    ids = keyed.select(F.col(key).alias("key"), F.col(id_col).alias("id"))
    return found.join(ids, "key").select(
        F.col("id").alias(id_col), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "items", "near_items",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 10
) -> DataFrame:
    """``docs`` without those that hold a window of ``size`` words of a test text."""
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, id_col, text_col, key)
    found = search_index(build_index(keyed, key, text_col), items, size=size)
    bad = save(found.where("n_hit > 0").select(F.col("key").alias(key)), "contaminated")
    return keyed.join(bad, key, "left_anti").select(*docs.columns)

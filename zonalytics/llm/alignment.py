"""Which tokens of two tokenizers stand for the same part of a text.

Both tokenizers cut a text into tokens; where a token of each ends at the
same byte, a group ends.  Tokens of one group are linked, and a link between two
ids counts for more, the more documents hold it.

A long text is cut into chunks, for each tokenizer at the next place where it
starts anew.  The chunk's tokens form a fragment: what stands before its first
common end is open to the left, then come closed groups, and the rest is
open to the right.  Joining two fragments closes groups across their seam.
The operation is associative, so fragments of a text are joined in a tree
over Spark tasks, in any grouping.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, fields
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonalytics.llm import bpe
from zonalytics.llm.rows import Known, kept_in_worker, save, slices, with_row_key

#: A text's words for the model: spaces and what follows up to the next ones; the last word keeps the spaces after it.
SPACED_WORD = re.compile(r" +[^ ]+(?: +\Z)?| +\Z")
SPACE_AFTER = re.compile("[^ ] ")
ID_BITS = 20
#: Links that are listed at once, before equal ones are counted.
LINKS_AT_ONCE = 1 << 21
#: Characters of the texts that share one list of their links.
PART_CHARS = 1 << 24
FAN_IN = 8
NO_IDS = np.empty(0, np.int64)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side stand up to every end that both have."""
    at = np.searchsorted(b_ends, a_ends)
    both = np.flatnonzero(np.append(b_ends, -1)[at] == a_ends)
    return both + 1, at[both] + 1


@dataclass
class Fragment:
    """Tokens of a part of a text, with the group ends that are certain.

    ``a_cuts`` and ``b_cuts`` count the tokens up to each group end.  Only tokens
    outside closed groups keep their byte ends: those up to the first group end
    (the head) and after the last one (the tail).  Without any group end all are head.
    """

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    a_head: np.ndarray
    b_head: np.ndarray
    a_tail: np.ndarray
    b_tail: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
        a_cuts, b_cuts = common_ends(a_ends, b_ends)
        if not len(a_cuts):
            return cls(a, b, a_cuts, b_cuts, a_ends, b_ends, a_ends[:0], b_ends[:0])
        return cls(
            a, b, a_cuts, b_cuts, a_ends[: a_cuts[0]], b_ends[: b_cuts[0]], a_ends[a_cuts[-1] :], b_ends[b_cuts[-1] :]
        )

    @classmethod
    def from_row(cls, row: pa.RecordBatch | pa.Table) -> Fragment:
        return cls(*(np.array(row[f.name][0].values) for f in fields(cls)))

    def to_row(self, keys: pa.RecordBatch, whole: bool) -> pa.RecordBatch:
        """A row with these keys; ``whole`` says whether the tokens make up the text."""
        lists = [pa.ListArray.from_arrays([0, len(v)], v.astype(np.int64)) for v in astuple(self)]
        names = [*keys.schema.names, "whole", *(f.name for f in fields(self))]
        return pa.RecordBatch.from_arrays([*keys.columns, pa.array([whole]), *lists], names)

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of both parts, ``other`` coming next."""
        none = self.a[:0]
        ours, theirs = len(self.a_cuts) > 0, len(other.a_cuts) > 0
        seam = Fragment.of(
            none, np.concatenate([self.a_tail if ours else self.a_head, other.a_head]),
            none, np.concatenate([self.b_tail if ours else self.b_head, other.b_head]),
        )
        closed = len(seam.a_cuts) > 0
        a_from, b_from = (self.a_cuts[-1], self.b_cuts[-1]) if ours else (0, 0)
        return Fragment(
            np.concatenate([self.a, other.a]),
            np.concatenate([self.b, other.b]),
            # the other's first group end closes the seam and is among the seam's own
            np.concatenate([self.a_cuts, seam.a_cuts + a_from, other.a_cuts[1:] + len(self.a)]),
            np.concatenate([self.b_cuts, seam.b_cuts + b_from, other.b_cuts[1:] + len(self.b)]),
            self.a_head if ours else seam.a_head,
            self.b_head if ours else seam.b_head,
            other.a_tail if theirs else seam.a_tail if closed or not ours else seam.a_head,
            other.b_tail if theirs else seam.b_tail if closed or not ours else seam.b_head,
        )


class PieceModel:
    """Ids and lengths under a SentencePiece model, with each distinct word encoded once.

    No token goes on from another character into a space, so a text is cut
    before spaces and its words are encoded alone.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.vocab_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        if any(" " in p.replace("▁", " ").lstrip(" ") for p in pieces):
            raise ValueError("the model has tokens that span words")
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)
        ]
        self.lengths = np.array(list(map(len, self.bytes)))
        self.known = Known()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that start with a space, as little-endian unsigned 32-bit numbers.

        The model puts a space before each text itself.  A word whose tokens
        have other bytes than itself gets none.
        """
        words = [SPACED_WORD.findall(t) for t in texts]
        new = self.known.missing(words)
        for word, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1)):
            ids = ids if len(word) > 1 else [self.model.piece_to_id("▁")]
            same = b"".join(map(self.bytes.__getitem__, ids)) == word.encode()
            self.known.values[word] = np.array(ids if same else [], "<u4").tobytes()
        return [b"".join(map(self.known.values.__getitem__, w)) for w in words]


class Aligner:
    """Aligns texts under a byte-level BPE tokenizer (a) and a SentencePiece model (b)."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = bpe.PieceEncoder(a_path, special=False), PieceModel(b_path)
        if max(len(self.a.lengths), len(self.b.lengths)) > 1 << ID_BITS:
            raise ValueError(f"vocabularies of more than {1 << ID_BITS} tokens can't be aligned")
        #: Every id as text, followed by a comma (first half) or by the sign that ends its side of a group.
        self.texts = tuple(
            np.array([b"%d%s" % (i, end) for end in (b",", last) for i in range(len(side.lengths))], object)
            for side, last in ((self.a, b"|"), (self.b, b";"))
        )

    def tokens(self, side, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of each text under one tokenizer, and whether their bytes make up the text."""
        ids = [np.frombuffer(t, "<u4").astype(np.int64) for t in side.encode(texts)]
        return ids, [int(side.lengths[i].sum()) == len(t.encode()) for i, t in zip(ids, texts)]

    def align(self, texts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows of the texts that have tokens, tokens of each, and all ids and group ends one after the other."""
        (a, a_whole), (b, b_whole) = self.tokens(self.a, texts), self.tokens(self.b, texts)
        rows = [i for i, text in enumerate(texts) if len(text) > 1 and a_whole[i] and b_whole[i]]
        n_a, n_b = (np.array([len(side[i]) for i in rows], np.int64) for side in (a, b))
        a, b = (np.concatenate([NO_IDS, *(side[i] for i in rows)]) for side in (a, b))
        # each text's tokens have its length on both sides, so ends can be counted on from text to text
        a_cuts, b_cuts = common_ends(np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b]))
        return rows, n_a, n_b, a, b, a_cuts, b_cuts


def counted_links(n_a, n_b, a, b, a_cuts, b_cuts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct links of every text as (text, a, b) in one number each, in order, and how often each occurs."""
    a_size, b_size = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    partners = np.repeat(b_size, a_size)
    first = np.repeat(b_cuts - b_size, a_size)
    left = (np.repeat(np.arange(len(n_a)), n_a) << ID_BITS | a) << ID_BITS
    ends = np.cumsum(partners)
    starts = np.flatnonzero(np.diff(ends // LINKS_AT_ONCE, prepend=-1))
    codes, times = [NO_IDS], [NO_IDS]
    for i, j in zip(starts, [*starts[1:], len(a)]):
        n = partners[i:j]
        rank = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found, count = np.unique(np.repeat(left[i:j], n) | b[np.repeat(first[i:j], n) + rank], return_counts=True)
        codes.append(found)
        times.append(count)
    if len(codes) < 3:
        return codes[-1], times[-1]
    merged, at = np.unique(np.concatenate(codes), return_inverse=True)
    return merged, np.bincount(at, np.concatenate(times)).astype(np.int64)


def group_digests(texts: tuple[np.ndarray, np.ndarray], n_a, n_b, a, b, a_cuts, b_cuts) -> list[str]:
    """SHA-256 of every text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    a_size, b_size = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    written = np.empty(len(a) + len(b), object)
    a_ids, b_ids = a.copy(), b.copy()
    a_ids[a_cuts - 1] += len(texts[0]) // 2
    b_ids[b_cuts - 1] += len(texts[1]) // 2
    written[np.arange(len(a)) + np.repeat(b_cuts - b_size, a_size)] = texts[0][a_ids]
    written[np.arange(len(b)) + np.repeat(a_cuts, b_size)] = texts[1][b_ids]
    ends = np.cumsum(n_a + n_b).tolist()
    return [hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() for i, j in zip([0, *ends], ends)]


class Part:
    """Collects texts that share one list of their distinct links."""

    def __init__(self, aligner: Aligner):
        self.texts = aligner.texts
        self.rows: list[pa.RecordBatch] = []
        self.links: list[np.ndarray] = []
        self.n_links: list[np.ndarray] = []

    def add(self, ids: pa.Array, rows: list[int], n_a, n_b, a, b, a_cuts, b_cuts) -> None:
        """Add texts with these ids; ``rows`` says which of them have tokens."""
        aligned = n_a, n_b, a, b, a_cuts, b_cuts
        codes, times = counted_links(*aligned)
        text = codes >> 2 * ID_BITS
        last = np.searchsorted(a_cuts, np.cumsum(n_a), "right")
        figures = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(last, prepend=0),
            "n_links": np.bincount(text, times, len(rows)).astype(np.int64),
            "kinds": np.bincount(text, minlength=len(rows)),
        }
        spread = np.zeros((len(figures), len(ids)), np.int64)
        spread[:, rows] = list(figures.values())
        digests = np.full(len(ids), "", object)
        digests[rows] = group_digests(self.texts, *aligned)
        columns = [ids, *map(pa.array, spread), pa.array(digests, pa.string())]
        self.rows.append(pa.RecordBatch.from_arrays(columns, ["id", *figures, "groups_sha256"]))
        self.links.append(codes & (1 << 2 * ID_BITS) - 1)
        self.n_links.append(times)

    def batches(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one more with the distinct links and how many texts hold each."""
        part = uuid.uuid4().int >> 65
        links, at = np.unique(np.concatenate([NO_IDS, *self.links]), return_inverse=True)
        start = 0
        for rows, times in zip(self.rows, self.n_links):
            ends = np.cumsum([0, *rows["kinds"].to_numpy()], dtype=np.int32)
            own = at[start : start + len(times)]
            start += len(times)
            columns = {name: rows[name] for name in rows.schema.names} | {
                "part": pa.array([part] * len(rows)),
                "links": pa.ListArray.from_arrays(ends, own.astype(np.int32)),
                "times": pa.ListArray.from_arrays(ends, times),
            }
            yield pa.RecordBatch.from_arrays(
                [columns.get(f.name, pa.nulls(len(rows), f.type)) for f in schema], schema=schema
            )
        shared = {"part": part, "all_links": links, "holders": np.bincount(at, minlength=len(links))}
        yield pa.RecordBatch.from_pylist([shared], schema)


def chunks_of(text: str, size: int) -> Iterator[tuple[str, int, str, int]]:
    """A text in chunks of about ``size`` characters: those of each tokenizer with their first byte.

    A chunk starts where its tokenizer starts anew: at white space after another
    character for the first, at a space after another character for the second.
    """
    before = [0, 0]  # where each tokenizer's last chunk ended, in characters
    first = [0, 0]  # and in bytes
    for at in range(size, len(text) + size, size):
        chunk = []
        for side, start in enumerate((bpe.WHITE_AFTER, SPACE_AFTER)):
            found = start.search(text, max(at - 1, before[side]))
            end = found.start() + 1 if found else len(text)
            own = text[before[side] : end]
            chunk += [own, first[side]]
            before[side] = end
            first[side] += len(own.encode())
        if chunk[0] or chunk[2]:
            yield tuple(chunk)


def joined_fragments(texts: DataFrame, aligner: Callable[[], Aligner], chunk_chars: int) -> DataFrame:
    """One fragment for each (id, text), made in chunks and joined in a tree."""
    kind = texts.schema["id"].dataType.simpleString()
    keyed = with_row_key(texts, "id", "text", "key").select("key", "id", "text")
    key = f"key bigint, id {kind}, chunk bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            text = " " + batch["text"][0].as_py()
            for i, chunk in enumerate(chunks_of(text, chunk_chars)):
                values = [[v] for v in (i, *chunk)]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"], batch["id"], *map(pa.array, values)], ["key", "id", "chunk", "a", "a_at", "b", "b_at"]
                )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sides = [aligner().tokens(side, batch[name].to_pylist()) for name, side in (("a", aligner().a), ("b", aligner().b))]
            (((a,), (a_whole,)), ((b,), (b_whole,))) = sides
            ends = (
                batch[name][0].as_py() + np.cumsum(side.lengths[ids])
                for name, side, ids in (("a_at", aligner().a, a), ("b_at", aligner().b, b))
            )
            one = Fragment.of(a, next(ends), b, next(ends))
            yield one.to_row(batch.select(["key", "id", "chunk"]), a_whole and b_whole)

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")
        parts = [Fragment.from_row(rows.slice(i, 1)) for i in range(len(rows))]
        head = rows.slice(0, 1).select(["key", "id", "chunk"])
        head = head.set_column(2, "chunk", pc.divide(head["chunk"], FAN_IN)).to_batches()[0]
        return pa.Table.from_batches([reduce(Fragment.__add__, parts).to_row(head, all(rows["whole"].to_pylist()))])

    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = keyed.mapInArrow(cut, f"{key}, a string, a_at bigint, b string, b_at bigint").repartition(tasks, "key", "chunk")
    schema = f"{key}, whole boolean, " + ", ".join(f"{f.name} array<bigint>" for f in fields(Fragment))
    parts = save(chunks.mapInArrow(align, schema), "text-fragments")
    last = parts.agg(F.max("chunk")).first()[0] or 0
    while last:
        parts = save(parts.groupBy("key", F.expr(f"chunk div {FAN_IN}")).applyInArrow(join, schema), "text-fragments")
        last //= FAN_IN
    return parts


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 1 << 16,
) -> DataFrame:
    """How the tokens of every row's text under two tokenizers belong together.

    ``a_path`` names a byte-level BPE tokenizer, which gets the text with a
    space before it, and ``b_path`` a SentencePiece model, which adds that space.
    A link is a pair of an a- and a b-token in one group; the count of a pair
    of ids is the number of rows that hold such a link.  Columns: id, n_a,
    n_b, n_groups, n_links, n_best (links whose count no other link of their
    a-id exceeds), count_sum (over links), groups_sha256 (of the groups, written
    as ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts have no tokens, and neither has a text that a
    tokenizer changes, such as one with ``▁``: their figures are 0 and the digest
    is empty.  Every row counts as a text of its own, repeated ones too.
    Texts of more than ``chunk_chars`` characters are dealt out in chunks.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    is_long = F.char_length("text") > chunk_chars
    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    schema = (
        f"part bigint, id {kind}, {counts}, groups_sha256 string, links array<int>, times array<bigint>, "
        "all_links array<bigint>, holders array<bigint>"
    )

    def aligner() -> Aligner:
        return kept_in_worker(f"aligner {a_path} {b_path}", lambda: Aligner(a_path, b_path))

    def align_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = Part(aligner()), 0
        for batch in slices(batches, 64):
            texts = [" " + t for t in batch.column(1).to_pylist()]
            part.add(batch.column(0), *aligner().align(texts))
            size += sum(map(len, texts))
            if size > PART_CHARS:
                yield from part.batches(arrow_schema)
                part, size = Part(aligner()), 0
        yield from part.batches(arrow_schema)

    def align_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            part, one = Part(aligner()), Fragment.from_row(batch)
            rows = [0] if batch["whole"][0].as_py() else []
            n_a, n_b = (np.array([len(side)] * len(rows), np.int64) for side in (one.a, one.b))
            values = (one.a, one.b, one.a_cuts, one.b_cuts) if rows else (NO_IDS,) * 4
            part.add(batch["id"], rows, n_a, n_b, *values)
            yield from part.batches(arrow_schema)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    short = rows.where(~is_long).mapInArrow(align_short, schema)
    joined = joined_fragments(rows.where(is_long), aligner, chunk_chars)
    texts = save(short.unionByName(joined.mapInArrow(align_joined, schema)), "aligned-texts")

    listed = F.explode(F.arrays_zip("all_links", "holders")).alias("x")
    held = texts.where("all_links is not null").select("part", listed).select("part", F.col("x.all_links").alias("link"), "x.holders")
    totals = held.groupBy("link").agg(F.sum("holders").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("link", ID_BITS)))
    totals = save(totals.withColumn("best", F.col("count") == highest), "token-links")
    known = held.join(totals, "link").select(F.col("part").alias("of_part"), "link", "count", "best")

    def score(texts: pa.Table, links: pa.Table) -> pa.Table:
        """Figures of the texts of one part from the counts of its links."""
        links = links.sort_by("link")
        own = texts["links"].combine_chunks()
        at = own.flatten().to_numpy()
        ends = np.cumsum([0, *pc.list_value_length(own).to_pylist()])
        times = texts["times"].combine_chunks().flatten().to_numpy()
        for name, values in (("n_best", "best"), ("count_sum", "count")):
            each = links[values].cast(pa.int64()).to_numpy()[at] * times
            texts = texts.append_column(name, pa.array(np.diff(np.append(0, np.cumsum(each))[ends])))
        return texts.select(["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    scored = (
        texts.where("all_links is null").drop("all_links", "holders").groupBy("part").cogroup(known.groupBy("of_part"))
        .applyInArrow(score, f"id {kind}, {counts}, n_best bigint, count_sum bigint, groups_sha256 string")
    )
    return scored.withColumnRenamed("id", id_col)

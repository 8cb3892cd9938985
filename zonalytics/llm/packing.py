"""Training batches of similar lengths with the least padding.

Sequences are padded to the upper length of their bucket.  Dynamic
programming over the histogram of all lengths finds the bucket bounds that
need the fewest padding tokens in total.  Inside each bucket, batches take as
many sequences as fit a budget of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.llm.ranks import rank_encoding
from zonalytics.llm.rows import free_name, save, slices, with_row_key

#: Sequences that one task numbers in a row.
CHUNK_ROWS = 200_000


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding.

    ``lengths`` ascend.  cost[j] is the padded size of all sequences up to
    length j; another bucket ends at j and starts after the best earlier end.
    """
    total = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    n = len(lengths)
    cost = np.concatenate([[0.0], lengths * total[1:]])
    origin = []
    for _ in range(min(buckets, n) - 1):
        new, back = np.zeros(n + 1), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            options = cost[:j] + lengths[j - 1] * (total[j] - total[:j])
            back[j] = np.argmin(options)
            new[j] = options[back[j]]
        cost = new
        origin.append(back)
    bounds, j = [], n
    for back in reversed(origin):
        bounds.append(j)
        j = back[j]
    bounds.append(j)
    return sorted({int(lengths[b - 1]) for b in bounds if b})


def count_tokens(docs: DataFrame, id_col: str, text_col: str, ranks_path: str) -> DataFrame:
    """(id, n_tokens) by byte-level BPE, with one token more that ends the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = rank_encoding(ranks_path).encode_ordinary
        for batch in slices(batches):
            counts = [len(encode(t or "")) + 1 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint")


def pack(
    lengths: DataFrame,
    id_col: str,
    length_col: str,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 1 << 17,
) -> DataFrame:
    """Assign every sequence of ``lengths`` to a batch.

    Documents longer than ``max_length`` are cut into pieces of that length
    and a rest.  Returns one row per piece: id, piece, first_token, n_tokens,
    bucket (the length it is padded to), batch and place in it.  A batch of a
    bucket holds ``batch_tokens // bucket`` sequences, the last one of each
    bucket fewer.  Lengths below 1 or null count as 1.
    """
    if max_length > batch_tokens:
        raise ValueError("a batch must have room for the longest sequence")
    size = F.greatest(F.coalesce(F.col(length_col), F.lit(1)), F.lit(1)).cast("bigint")
    pieces = lengths.select(F.col(id_col).alias("id"), size.alias("size")).select(
        "id", "size", F.explode(F.sequence(F.lit(0), F.expr(f"int((size - 1) div {max_length})"))).alias("piece")
    )
    first = F.col("piece").cast("bigint") * max_length
    pieces = pieces.select("id", "piece", first.alias("first_token"), F.least(F.lit(max_length), F.col("size") - first).alias("n_tokens"))

    histogram = sorted(pieces.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n")).collect())  # max_length rows at most
    if not histogram:
        return pieces.selectExpr("id", "piece", "first_token", "n_tokens", "n_tokens bucket", "0L batch", "0L place").withColumnRenamed("id", id_col)
    found = np.array(histogram, np.int64)
    bounds = best_bounds(found[:, 0], found[:, 1], buckets)
    chunks = max(1, int(found[:, 1].sum()) // CHUNK_ROWS)

    bucket = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("n_tokens")), 1)
    chunk = F.pmod(F.xxhash64("id", "piece"), F.lit(chunks))
    dealt = pieces.withColumn("bucket", bucket.cast("bigint")).withColumn("chunk", chunk)
    # places run on from chunk to chunk of a bucket, so no task has to number a whole bucket
    before = Window.partitionBy("bucket").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("bucket", "chunk").agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    order = Window.partitionBy("bucket", "chunk").orderBy("id", "piece", "n_tokens")
    index = F.col("offset") + F.row_number().over(order) - 1
    room = F.expr(f"{batch_tokens} div bucket")
    return (
        dealt.join(offsets, ["bucket", "chunk"])
        .withColumn("index", index)
        .withColumn("room", room)
        .select(F.col("id").alias(id_col), "piece", "first_token", "n_tokens", "bucket", F.expr("index div room").alias("batch"), F.expr("index % room").alias("place"))
    )


def pack_documents(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """``pack`` for texts; ``ranks_path`` names the tokenizer's ranks.

    Null texts are empty and take one token, the end of the document.
    Rows with null or repeated ids are packed as they are, each with its id.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, id_col, text_col, key)
    counted = save(count_tokens(keyed, key, text_col, ranks_path), "token-counts")
    packed = pack(counted, "id", "n_tokens", **options)
    ids = keyed.select(F.col(key).alias("id"), F.col(id_col).alias("own"))
    return packed.join(ids, "id").select(F.col("own").alias(id_col), *packed.columns[1:])

"""Global and local Moran statistics with permutation tests.

Several variables are tested together: values are ``(zone_id, y)`` with
``y`` an ``array<double>`` holding one value per variable, so every join
and aggregate runs once for all of them.  Each permutation shuffles the
whole value vector, which keeps each variable's test exact.

Random choices depend only on the seed and a key, never on partitioning.

Cost: the global test multiplies ``permutations x edges`` numbers inside
tasks, which hold the values of two bounded blocks.  The local test compares
every zone with the same random draws, which tasks hold in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.operators.components import dense_index
from zonalytics.session import write_table

TIE_EPS = 1e-12
#: Places of a random order in a block.
BLOCK_PLACES = 65_536
#: Zones needed for each permutation that shares an order of the values; with fewer they would resemble each other.
PLACES_PER_SHIFT = 120
#: Products of an edge's ends that are worked on at once.
CELLS = 1 << 15
QUADRANTS = ("High-High", "Low-High", "Low-Low", "High-Low")
NOT_SIGNIFICANT = "Not significant"


def _vec_sum(col_fn, v: int, alias: str):
    return F.array(*[F.sum(col_fn(i)) for i in range(v)]).alias(alias)


def centre(values: DataFrame, v: int) -> tuple[DataFrame, list[float | None], list[float]]:
    """z = y - mean(y) per variable; returns (zone_id, z), means, sum of z^2."""
    means_row = values.agg(*[F.avg(F.col("y")[i]).alias(f"m{i}") for i in range(v)]).collect()[0]
    means = [means_row[f"m{i}"] for i in range(v)]
    z = values.select(
        "zone_id",
        F.array(*[(F.col("y")[i] - F.lit(means[i])).alias(f"z{i}") for i in range(v)]).alias("z"),
    )
    m2_row = z.agg(*[F.sum(F.col("z")[i] * F.col("z")[i]).alias(f"s{i}") for i in range(v)]).collect()[0]
    m2 = [m2_row[f"s{i}"] or 0.0 for i in range(v)]
    return z, means, m2


def lag_vectors(z: DataFrame, edges: DataFrame, v: int) -> DataFrame:
    """(zone_id, lag) with lag[i] = sum_j w_ij z_j[i]."""
    zz = z.select(F.col("zone_id").alias("dst"), F.col("z").alias("zd"))
    return (
        edges.join(zz, "dst")
        .groupBy("src")
        .agg(_vec_sum(lambda i: F.col("weight") * F.col("zd")[i], v, "lag"))
        .withColumnRenamed("src", "zone_id")
    )


def _is_constant(m2: float) -> bool:
    return m2 is None or m2 <= 0.0


def moran_global(values: DataFrame, edges: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per variable: n, s0, moran_i, expected_i (moran_i null when constant)."""
    spark = values.sparkSession
    v = len(names)
    n = values.count()
    s0 = edges.agg(F.sum("weight").alias("s0")).collect()[0]["s0"] or 0.0
    z, _, m2 = centre(values, v)
    cross_row = (
        lag_vectors(z, edges, v)
        .join(z, "zone_id")
        .agg(*[F.sum(F.col("z")[i] * F.col("lag")[i]).alias(f"c{i}") for i in range(v)])
        .collect()[0]
    )
    rows = []
    for i, name in enumerate(names):
        c = cross_row[f"c{i}"]
        moran = None if _is_constant(m2[i]) or s0 == 0 or c is None else (n / s0) * c / m2[i]
        rows.append((name, n, float(s0), moran, -1.0 / (n - 1) if n > 1 else None))
    return spark.createDataFrame(rows, "variable string, n bigint, s0 double, moran_i double, expected_i double")


def _permuted_products(
    z: DataFrame, edges: DataFrame, v: int, n: int, permutations: int, seed: int, block: int = BLOCK_PLACES
) -> DataFrame:
    """(perm, c) with c[i] = sum over edges of w_ij z_i z_j for every random permutation of the values.

    Zones stand in one random order and values in another.  A zone takes the
    value at its own place, in the next permutation the one a place further,
    and so on: each is a random permutation, and few of a large number of
    pairs come together twice.  After a share of the places, the values get a new order.
    So an edge reads a run of values at either end, and blocks of the orders
    meet with the edges between them; no permutation travels as rows.
    """
    shifts = max(1, min(permutations, n // PLACES_PER_SHIFT, block))
    orders, blocks = -(-permutations // shifts), max(1, -(-n // block))
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    order = F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("order")

    zones = z.select("zone_id", F.xxhash64(F.lit(seed), F.lit("zones"), "zone_id").alias("hash"))
    zones = dense_index(zones, ["hash", "zone_id"], "place")
    links = edges.select("src", "dst", "weight")
    for zone, place in (("src", "a"), ("dst", "b")):
        links = links.join(zones.select(F.col("zone_id").alias(zone), F.col("place").alias(place)), zone)
    links = links.select(
        order, F.floor(F.col("a") / block).alias("first"), F.floor(F.col("b") / block).alias("second"), "a", "b", "weight"
    )

    values = z.select("zone_id", "z", order).withColumn("hash", F.xxhash64(F.lit(seed), "order", "zone_id"))
    values = dense_index(values, ["order", "hash", "zone_id"], "place").withColumn("place", F.col("place") - F.col("order") * F.lit(n))
    # The first values follow the last ones, and a block goes on for the runs that begin at its end.
    again = F.filter(F.array(F.col("place"), F.col("place") + n), lambda p: p < n + shifts - 1)
    values = values.select("order", "z", F.explode(again).alias("place"))
    lowest = F.greatest(F.lit(0), F.floor((F.col("place") - (shifts - 1)) / block))
    highest = F.least(F.lit(blocks - 1), F.floor(F.col("place") / block))
    values = values.select("order", "z", "place", F.explode(F.sequence(lowest, highest)).alias("own")).select("*", F.explode(every).alias("other"))
    sides = [
        values.select("order", F.col(a).cast("bigint").alias("first"), F.col(b).cast("bigint").alias("second"), F.lit(side).alias("side"), "place", "z")
        for side, (a, b) in enumerate((("own", "other"), ("other", "own")))
    ]

    def run(key: tuple[pa.Scalar, ...], links: pa.Table, values: pa.Table) -> pa.Table:
        number, *own = (k.as_py() for k in key)
        count = min(shifts, permutations - number * shifts)
        sums, weight = np.zeros((count, v)), links["weight"].to_numpy()
        if len(weight):
            begins = [links[c].to_numpy() - b * block for c, b in zip("ab", own)]
            runs = []
            for side in range(2):
                z = values.filter(pc.equal(values["side"], side)).sort_by("place")["z"].combine_chunks().flatten()
                z = np.ascontiguousarray(pc.fill_null(z, 0.0).to_numpy(zero_copy_only=False).reshape(-1, v).T)
                runs.append(np.lib.stride_tricks.sliding_window_view(z, count, axis=1))
            step = max(1, CELLS // count)
            for at in range(0, len(weight), step):
                a, b = (c[at : at + step] for c in begins)
                for i in range(v):
                    sums[:, i] += weight[at : at + step] @ (runs[0][i][a] * runs[1][i][b])
        perms = pa.array(np.arange(count) + number * shifts, pa.int32())
        return pa.table({"perm": perms, "c": pa.array(sums.tolist(), pa.list_(pa.float64()))})

    keys = ["order", "first", "second"]
    met = links.groupBy(*keys).cogroup(sides[0].unionByName(sides[1]).groupBy(*keys))
    return met.applyInArrow(run, "perm int, c array<double>").groupBy("perm").agg(_vec_sum(lambda i: F.col("c")[i], v, "c"))


def moran_permutation_test(
    values: DataFrame,
    edges: DataFrame,
    names: Sequence[str],
    permutations: int = 999,
    alpha: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Folded pseudo p-value, simulated z-score, significance and sign per variable."""
    spark = values.sparkSession
    v = len(names)
    observed = {r["variable"]: r for r in moran_global(values, edges, names).collect()}
    n = values.count()
    s0 = edges.agg(F.sum("weight").alias("s0")).collect()[0]["s0"] or 0.0
    z, _, m2 = centre(values, v)
    sims = _permuted_products(z, edges, v, n, permutations, seed)
    scale = (n / s0) if s0 else 0.0
    aggs = []
    for i, name in enumerate(names):
        obs = observed[name]["moran_i"]
        sim = F.col("c")[i] * F.lit(scale) / F.lit(m2[i] if m2[i] else 1.0)
        aggs += [
            F.count_if(sim >= F.lit(obs if obs is not None else 0.0) - F.lit(TIE_EPS)).alias(f"l{i}"),
            F.avg(sim).alias(f"mean{i}"),
            F.stddev_pop(sim).alias(f"sd{i}"),
        ]
    stats = sims.agg(*aggs).collect()[0]
    rows = []
    for i, name in enumerate(names):
        obs = observed[name]["moran_i"]
        expected = observed[name]["expected_i"]
        if obs is None:
            rows.append((name, None, expected, None, None, False, None))
            continue
        larger = stats[f"l{i}"]
        folded = min(larger, permutations - larger)
        p = (folded + 1.0) / (permutations + 1.0)
        sd = stats[f"sd{i}"]
        zscore = (obs - stats[f"mean{i}"]) / sd if sd else None
        sign = "positive" if obs > expected else "negative"
        rows.append((name, obs, expected, p, zscore, p < alpha, sign))
    return spark.createDataFrame(
        rows,
        "variable string, moran_i double, expected_i double, p double, z double, significant boolean, sign string",
    )


def moran_scatter(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Standardised value, its spatial lag and the least-squares line, per zone."""
    stats = values.agg(F.avg(F.col("y")[0]).alias("m"), F.stddev_pop(F.col("y")[0]).alias("sd")).collect()[0]
    mean, sd = stats["m"], stats["sd"]
    const = not sd
    std = values.select(
        "zone_id",
        (F.lit(None).cast("double") if const else (F.col("y")[0] - F.lit(mean)) / F.lit(sd)).alias("std_value"),
    )
    lag = (
        edges.join(std.select(F.col("zone_id").alias("dst"), F.col("std_value").alias("sd_dst")), "dst")
        .groupBy("src")
        .agg(F.sum(F.col("weight") * F.col("sd_dst")).alias("lag_std"))
        .withColumnRenamed("src", "zone_id")
    )
    joined = std.join(lag, "zone_id", "left")
    if const:
        return joined.select("zone_id", "std_value", F.lit(None).cast("double").alias("lag_std"), F.lit(None).cast("double").alias("fitted"))
    line = joined.agg(F.regr_slope("lag_std", "std_value").alias("b"), F.regr_intercept("lag_std", "std_value").alias("a")).collect()[0]
    return joined.select(
        "zone_id", "std_value", "lag_std", (F.lit(line["b"]) * F.col("std_value") + F.lit(line["a"])).alias("fitted")
    )


def lisa(values: DataFrame, edges: DataFrame, names: Sequence[str]) -> DataFrame:
    """Local Moran statistic and quadrant per zone and variable."""
    v = len(names)
    n = values.count()
    z, _, m2 = centre(values, v)
    lag = lag_vectors(z, edges, v)
    joined = z.join(lag, "zone_id", "left")
    cells = []
    for i, name in enumerate(names):
        zi = F.col("z")[i]
        li = F.coalesce(F.col("lag")[i], F.lit(0.0))
        const = _is_constant(m2[i])
        stat = F.lit(None).cast("double") if const else F.lit(float(n - 1)) * zi * li / F.lit(m2[i])
        quad = (
            F.lit(None).cast("string")
            if const
            else F.when((zi > 0) & (li > 0), QUADRANTS[0])
            .when((zi <= 0) & (li > 0), QUADRANTS[1])
            .when((zi <= 0) & (li <= 0), QUADRANTS[2])
            .otherwise(QUADRANTS[3])
        )
        cells.append(F.struct(F.lit(name).alias("variable"), stat.alias("lisa_i"), quad.alias("quadrant")))
    return joined.select("zone_id", F.inline(F.array(*cells)))


def _drawn_values(
    z: DataFrame, v: int, size: int, draws: int, seed: int, most_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Random draws of ``size`` distinct zones each, in blocks of at most ``most_bytes``.

    A block is the ids of the zones, (size, draws), and their values,
    (v, size, draws).  A draw is never split.
    """
    places = dense_index(z, "zone_id", "pos")
    n = places.count()
    rng = np.random.default_rng(seed)
    block = max(1, most_bytes // (8 * size * (v + 1)))
    for done in range(0, draws, block):
        picks = np.array([rng.choice(n, size, replace=False) for _ in range(min(block, draws - done))])
        wanted, at = np.unique(picks.T, return_inverse=True)
        wanted = F.broadcast(z.sparkSession.createDataFrame(pa.table({"pos": wanted})))
        found = places.join(wanted, "pos").select("pos", "zone_id", *[F.col("z")[i].alias(f"z{i}") for i in range(v)])
        table = found.toArrow().sort_by("pos")
        at = at.reshape(picks.T.shape)
        values = np.empty((v, *at.shape))
        for i in range(v):
            values[i] = table[f"z{i}"].to_numpy()[at]
        yield table["zone_id"].to_numpy()[at], values


def lisa_permutation_test(
    values: DataFrame,
    edges: DataFrame,
    names: Sequence[str],
    permutations: int = 999,
    seed: int = 42,
    draws: int = 20_000,
    most_bytes: int = 64 << 20,
) -> DataFrame:
    """Conditional permutation p-value of each zone's local statistic.

    Zone i keeps its own value; its k_i edges read the values of k_i distinct
    random zones among the other n - 1.  The share of draws that reach the
    observed statistic is estimated from ``draws`` of them, which makes its
    error small, and reported as the p-value of a test with ``permutations``.

    All zones share the draws, each of one zone more than any has edges: zone
    i reads the first k_i, and the next one in place of itself.  So a task
    needs the drawn values only, however many zones there are.  They come in
    blocks of at most ``most_bytes``, which don't change the result.
    """
    v, n = len(names), values.count()
    z, _, m2 = centre(values, v)
    observed = lisa(values, edges, names)
    ends = edges.join(z.select(F.col("zone_id").alias("dst"), F.col("z").alias("zd")), "dst")
    links = ends.groupBy(F.col("src").alias("zone_id")).agg(F.sort_array(F.collect_list(F.struct("dst", "weight", "zd"))).alias("w"))
    linked = links.join(z, "zone_id").select("zone_id", "z", F.col("w.weight").alias("weight"), F.col("w.zd").alias("zd"))
    linked = write_table(linked, "local-moran-links")
    most = linked.agg(F.max(F.size("weight")).alias("m")).collect()[0]["m"]
    if most is None:
        return observed.select("zone_id", "variable", F.lit(None).cast("double").alias("lisa_p"))
    scale = np.array([0.0 if _is_constant(m) else (n - 1) / m for m in m2])

    def count_in(zones: np.ndarray, drawn: np.ndarray):
        def run(batches):
            for batch in batches:
                out = []
                for zone, own, weight, near in zip(*(c.to_pylist() for c in batch.columns)):
                    k, weight = len(weight), np.array(weight)
                    stat = scale * np.array(own, float) * (weight @ np.array(near, float))
                    slot, draw = np.nonzero(zones[:k] == zone)
                    reached = []
                    for i in range(v):
                        lag = weight @ drawn[i, :k]
                        instead = drawn[i][:k, draw]
                        instead[slot, np.arange(len(draw))] = drawn[i][k, draw]
                        lag[draw] = weight @ instead
                        simulated = scale[i] * (np.nan if own[i] is None else own[i]) * lag
                        reached.append(int(np.count_nonzero(simulated >= stat[i] - TIE_EPS)))
                    out.append(reached)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.int64()))], ["zone_id", "reached"])

        return run

    # Each block's counts are written before the next block is drawn, so one block is held at a time.
    counts = [
        write_table(linked.mapInArrow(count_in(*block), "zone_id bigint, reached array<bigint>"), "local-moran-counts")
        for block in _drawn_values(z, v, most + 1, draws, seed, most_bytes)
    ]
    total = reduce(DataFrame.union, counts).groupBy("zone_id").agg(_vec_sum(lambda i: F.col("reached")[i], v, "reached"))
    cells = []
    for i, name in enumerate(names):
        share = F.least(F.col("reached")[i], F.lit(draws) - F.col("reached")[i]) / F.lit(draws)
        p = (F.floor(F.lit(permutations) * share) + 1) / F.lit(float(permutations + 1))
        p = F.lit(None).cast("double") if _is_constant(m2[i]) else p
        cells.append(F.struct(F.lit(name).alias("variable"), p.alias("lisa_p")))
    result = total.select("zone_id", F.inline(F.array(*cells)))
    # Zones without edges never draw; their statistic is 0 and p stays null.
    return observed.select("zone_id", "variable").join(result, ["zone_id", "variable"], "left")


def hotspot_label(quadrant, p, alpha: float = 0.05):
    """Quadrant when significant, else 'Not significant'."""
    return F.when(quadrant.isNotNull() & p.isNotNull() & (p < F.lit(alpha)), quadrant).otherwise(F.lit(NOT_SIGNIFICANT))


def with_streaks(history: DataFrame) -> DataFrame:
    """Add ``streak``: years in a row, up to this one, in which the zone had this hotspot class.

    ``history`` has one row per zone_id and year; a missing year ends a streak.
    """
    same = Window.partitionBy("zone_id", "hotspot")
    begun = history.withColumn("_run", F.col("year") - F.row_number().over(same.orderBy("year")))
    run = Window.partitionBy("zone_id", "hotspot", "_run").orderBy("year")
    return begun.withColumn("streak", F.row_number().over(run).cast("int")).drop("_run")

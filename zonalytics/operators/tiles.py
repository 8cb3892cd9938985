"""Work on all pairs of points, one pair of bounded blocks at a time.

Exact Ward trees and silhouettes compare every point with every other.  ``over_tiles`` deals both sides into blocks of about ``rows``
points and hands each pair of blocks to a NumPy function, which returns a
few values a point (a nearest neighbour, sums, a count), never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 2048


def over_tiles(
    left: DataFrame,
    right: DataFrame,
    id_column: str,
    n: int,
    function: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    rows: int = TILE_ROWS,
) -> DataFrame:
    """Rows of ``function(left block, right block)`` for every pair of blocks.

    ``n`` is the row count of the larger side; it sets the number of blocks.
    """
    blocks = max(1, -(-n // rows))
    own = F.pmod(F.xxhash64(id_column), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    a = left.select("*", own.alias("_a"), every.alias("_b")).groupBy("_a", "_b")
    # New column identities keep the sides apart where both come from one table.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    b = right.select("*", own.alias("_b"), every.alias("_a")).groupBy("_a", "_b")
    return a.cogroup(b).applyInPandas(function, schema)


def squared_distances(p: pd.Series, q: pd.Series) -> np.ndarray:
    """Matrix of squared distances; the same bits whichever side comes first."""
    if p.empty or q.empty:
        return np.zeros((len(p), len(q)))
    a, b = np.stack(p.to_numpy()), np.stack(q.to_numpy())
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += (a[:, i, None] - b[None, :, i]) ** 2
    return total

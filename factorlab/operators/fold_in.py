"""Factor vectors for users that a model lacks, from their ratings alone.

With the item vectors held fixed, a user's best vector solves a small system of
linear equations. Its coefficients are sums over the user's ratings, so they are
aggregated like any other sums, combined before the shuffle. Only the solving of
one system per user runs in Python, many at a time.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_in(ratings: DataFrame, items: DataFrame, reg: float, user: str = "user_id", item: str = "item_id",
            rating: str = "rating") -> DataFrame:
    """Per user with a rated item in ``items`` (id, features): id, n_used and features.

    The vector x minimizes the sum of (rating - x.y)^2 over the user's n rated
    items y, plus ``reg`` * n * |x|^2, the objective of the models here. ``reg``
    must be positive, which makes x unique. Ratings of other items don't count.
    """
    rank = items.agg(F.max(F.size("features"))).first()[0] or 0
    if reg <= 0:
        raise ValueError("reg must be positive")
    y = [F.get("features", i) for i in range(rank)]
    products = [a * b for a, b in combinations_with_replacement(y, 2)] + [F.col(rating).cast("double") * a for a in y]
    sums = ratings.select(user, F.col(item).alias("id"), rating).join(items.select("id", "features"), "id").groupBy(user).agg(
        F.count("*").alias("n_used"), F.array(*[F.sum(p) for p in products]).alias("sums"))

    @F.pandas_udf("array<double>")
    def solved(sums: pd.Series, n: pd.Series) -> pd.Series:
        known = np.array(sums.tolist()).reshape(len(sums), -1)
        row, col = np.triu_indices(rank)
        left = np.zeros((len(sums), rank, rank))
        left[:, row, col] = left[:, col, row] = known[:, :len(row)]
        left += reg * n.to_numpy()[:, None, None] * np.eye(rank)
        return pd.Series(list(np.linalg.solve(left, known[:, len(row):, None])[..., 0]))

    return sums.select(F.col(user).alias("id"), "n_used", solved("sums", "n_used").alias("features"))

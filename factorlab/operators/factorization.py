"""Latent-factor models of sparse pair data, fitted with Spark ML's ALS.

Every fit is explicit-feedback ALS with the weighted-lambda objective

    sum over observed (u, i) of (r_ui - x_u . y_i)^2
      + lambda * (sum_u n_u |x_u|^2 + sum_i n_i |y_i|^2)

with no bias terms and no centering. ALS shards users and items into blocks
and exchanges factor blocks each half-iteration. Every few iterations it
checkpoints the item factors to the session's checkpoint folder and drops the
shuffle files of the iterations before, so long runs neither overflow the stack
nor fill the disks, and survive a lost executor.

Each iteration sends a user's factors to every item block in which the user has
ratings, and items' factors likewise, so blocks are as few as memory allows.

Predictions here are dot products of the stored factors in double
precision, computed by two equi-joins against the factor tables. The item
factors go to every executor while they are small enough, so that no pair is
shuffled together with its user's factors.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions.vectors import dot, squared_norm
from factorlab.sinks.tables import write_result

DEFAULT_SEED = 1234


ROWS_PER_BLOCK = 20_000_000
LEAST_BLOCKS = 4
CHECKPOINT_INTERVAL = 3
BROADCAST_BYTES = 256 << 20  # item factors sent to every executor for scoring


def auto_blocks(n_rows: int | None = None) -> int:
    """Block count when none is given: about 20 million rows per block, at least 4.

    It depends on the rows alone, so the same data and seed give the same
    factors on any cluster, and no block grows with the data.
    """
    return max(LEAST_BLOCKS, -(-(n_rows or 0) // ROWS_PER_BLOCK))


def make_als(spark: SparkSession, rank: int, max_iter: int = 15, reg: float = 0.05, nonnegative: bool = False,
             user: str = "user_id", item: str = "item_id", rating: str = "rating",
             seed: int = DEFAULT_SEED, blocks: int | None = None, n_rows: int | None = None) -> ALS:
    """An ALS estimator with explicit feedback and a fixed seed.

    The seed is always passed, since the estimator's default depends on the
    Python process; the block count also changes results, so it is fixed
    too (from the number of rows, when not given).
    """
    n_blocks = blocks if blocks and blocks > 0 else auto_blocks(n_rows)
    return ALS(
        rank=rank, maxIter=max_iter, regParam=reg, nonnegative=nonnegative, implicitPrefs=False,
        userCol=user, itemCol=item, ratingCol=rating, seed=seed,
        numUserBlocks=n_blocks, numItemBlocks=n_blocks, coldStartStrategy="nan",
        checkpointInterval=CHECKPOINT_INTERVAL,
    )


def fit(train: DataFrame, rank: int, max_iter: int = 15, reg: float = 0.05, nonnegative: bool = False,
        user: str = "user_id", item: str = "item_id", rating: str = "rating",
        seed: int = DEFAULT_SEED, blocks: int | None = None, materialize: bool = True) -> ALSModel:
    """Fit ALS on rows with int ids and a numeric rating.

    ALS reads its input several times while building blocks, so the input is
    first stored in the shared folder (lineage cut) unless the caller says it
    already is (``materialize=False``).
    """
    spark = train.sparkSession
    data = train.select(F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item),
                        F.col(rating).cast("float").alias(rating))
    if materialize:
        data = write_result(spark, data, "training_rows")
    # Counting the stored rows is cheap next to the fit's iterations.
    n_rows = None if blocks else data.count()
    return make_als(spark, rank, max_iter, reg, nonnegative, user, item, rating, seed, blocks, n_rows).fit(data)


def factor_table(model: ALSModel, side: str) -> DataFrame:
    """(id int, features array<double>) for side 'user' or 'item'."""
    f = model.userFactors if side == "user" else model.itemFactors
    return f.select(F.col("id").cast("int").alias("id"), F.col("features").cast("array<double>").alias("features"))


def factor_tables(model: ALSModel) -> DataFrame:
    """Both sides as one table: side ('user' or 'item'), id, features."""
    return factor_table(model, "user").select(F.lit("user").alias("side"), "id", "features").unionByName(
        factor_table(model, "item").select(F.lit("item").alias("side"), "id", "features"))


def score_with_factors(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                       user: str = "user_id", item: str = "item_id", rank: int | None = None,
                       out: str = "prediction") -> DataFrame:
    """Append ``out`` = x_u . y_i in double; NaN when either vector is missing. Keeps every row."""
    uf = user_factors.select(F.col("id").alias(user), F.col("features").alias("_xu"))
    itf = item_factors.select(F.col("id").alias(item), F.col("features").alias("_yi"))
    return (
        pairs.join(uf, user, "left").join(itf, item, "left")
        .withColumn(out, dot(F.col("_xu").cast("array<double>"), F.col("_yi").cast("array<double>"), rank))
        .drop("_xu", "_yi")
        .select(*pairs.columns, out)
    )


def factors_to_join(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """User and item factors (id, features) as fitted; the item factors go to every executor if they fit there."""
    items = model.itemFactors
    # A row of a broadcast table takes about 64 bytes besides its factors.
    fits = items.count() * (64 + 4 * model.rank) <= BROADCAST_BYTES
    return model.userFactors, F.broadcast(items) if fits else items


def score(model: ALSModel, pairs: DataFrame, user: str = "user_id", item: str = "item_id",
          out: str = "prediction") -> DataFrame:
    """Score pairs with a fitted model: cold-start rows get NaN, every row is kept."""
    return score_with_factors(pairs, *factors_to_join(model), user, item, model.rank, out)


def objective(train: DataFrame, model: ALSModel, reg: float, user: str = "user_id", item: str = "item_id",
              rating: str = "rating") -> DataFrame:
    """One row: the weighted-lambda objective at the model's factors, and training RMSE.

    Since n_u counts a user's rows, lambda * sum_u n_u |x_u|^2 equals lambda
    times the sum over rows of |x_u|^2, so a single pass over the scored
    training rows gives the whole objective.
    """
    k = model.rank
    users, items = factors_to_join(model)
    uf = users.select(F.col("id").alias(user), F.col("features").alias("_xu"))
    itf = items.select(F.col("id").alias(item), F.col("features").alias("_yi"))
    rows = train.select(user, item, F.col(rating).cast("double").alias("_r")).join(uf, user).join(itf, item)
    x, y = F.col("_xu").cast("array<double>"), F.col("_yi").cast("array<double>")
    err = F.pow(F.col("_r") - dot(x, y, k), 2)
    penalty = squared_norm(x, k) + squared_norm(y, k)
    return rows.agg(
        (F.sum(err) + F.lit(reg) * F.sum(penalty)).alias("objective"),
        F.sqrt(F.avg(err)).alias("train_rmse"),
    )


def save_model(model: ALSModel, path: str) -> None:
    """Save a model; fails when the path exists."""
    model.save(path)


def load_model(path: str) -> ALSModel:
    """Load a saved model."""
    return ALSModel.load(path)

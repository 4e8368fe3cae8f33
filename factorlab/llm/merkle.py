"""A Merkle tree over the rows of a table, with a witness for each row.

A row's leaf is a hash of its columns. Leaves are ordered within groups; every two
neighbours become the hash of both, level by level, and the last node of an odd
level is hashed alone. The groups' roots form a tree of their own in the same way.

Trees grow by appending. A block takes up to 4,096 nodes in order. Each starts as
an open subtree of its own; when a subtree gets its sibling, both are closed into
their parent and the witnesses of their rows gain the sibling's hash. Blocks start
at multiples of their size, so they close on their own, in parallel, and their
roots are appended to the next tree in the same way until one root is left.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlab.llm.rows import as_records, field
from factorlab.sinks.tables import write_result

HEIGHT = 12  # levels that a block closes
WITNESS = pa.list_(pa.struct([("left", pa.bool_()), ("hash", pa.string())]))


def leaf(*values: Column | str) -> Column:
    """The hash of a row's values: each as its length in bytes, a colon and its text, or ``-`` for null."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(start: Column, witness: Column) -> Column:
    """The root that a leaf and its witness give. It differs from the tree's root if the row was altered."""
    def step(below: Column, sibling: Column) -> Column:
        beside = F.coalesce(sibling["hash"], F.lit(""))
        return F.sha2(F.when(sibling["left"], F.concat(beside, below)).otherwise(F.concat(below, beside)).cast("binary"), 256)

    return F.aggregate(witness, start, step)


def close(hashes: list[str], alone: bool, height: int) -> tuple[str, list[list[dict]]]:
    """Append nodes in order; return the root of their subtree and each node's witness.

    A subtree that is ``alone`` in its tree ends at one node. Others rise to the
    full height, since more subtrees follow on their level or went before.
    """
    witnesses: list[list[dict]] = [[] for _ in hashes]
    open_: list[tuple[int, str, int]] = []  # level, hash and first node of each open subtree

    def join(first: int, level: int, left: str, right: str | None, middle: int, end: int) -> None:
        for i in range(first, middle):
            witnesses[i].append({"left": False, "hash": right})
        for i in range(middle, end):
            witnesses[i].append({"left": True, "hash": left})
        open_.append((level + 1, sha256((left + (right or "")).encode()).hexdigest(), first))

    for n, digest in enumerate(hashes):
        open_.append((0, digest, n))
        while len(open_) > 1 and open_[-1][0] == open_[-2][0]:
            level, right, middle = open_.pop()
            _, left, first = open_.pop()
            join(first, level, left, right, middle, n + 1)
    # What is left open has no sibling yet: the last node of each level rises alone.
    while len(open_) > 1 or (not alone and open_[0][0] < height):
        level, last, first = open_.pop()
        if open_ and open_[-1][0] == level:
            _, left, start = open_.pop()
            join(start, level, left, last, first, len(hashes))
        else:
            join(first, level, last, None, len(hashes), len(hashes))
    return open_[0][1], witnesses


def placed(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``place``, each node's place in its group ``grp`` from 0 on, and ``size``, the group's.

    Nodes are sorted over all tasks by ranges, so a large group is spread over many.
    Only the counts of each range are added up.
    """
    ranged = nodes.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    # In each partition these numbers are consecutive; their upper bits are the partition's.
    stored = write_result(nodes.sparkSession, ranged.withColumn("number", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("number", 33).alias("part")
    counts = stored.groupBy("grp", part).agg(F.count("*").alias("n"), F.min("number").alias("least"))
    group = Window.partitionBy("grp")
    running = F.sum("n").over(group.orderBy("part")) - F.col("n")
    starts = counts.select("grp", "part", (running - F.col("least")).alias("shift"), F.sum("n").over(group).alias("size"))
    return stored.withColumn("part", part).join(starts, ["grp", "part"]).withColumn(
        "place", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def grow(nodes: DataFrame, height: int) -> DataFrame:
    """Close the trees of all groups over nodes with grp, place, size and hash; adds ``root`` and ``witness``.

    Each round closes blocks of 2 ** height nodes. Their roots are the next round's nodes.
    """
    width = 1 << height

    def close_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        top, witness = close(rows["hash"].to_pylist(), rows["size"][0].as_py() <= width, height)
        return rows.append_column("top", pa.array([top] * len(rows))).append_column("witness", pa.array(witness, WITNESS))

    blocks = nodes.withColumn("block", F.expr(f"place div {width}"))
    schema = StructType(blocks.schema.fields + StructType.fromDDL("top string, witness array<struct<left:boolean,hash:string>>").fields)
    closed = write_result(nodes.sparkSession, blocks.groupBy("grp", "block").applyInArrow(close_block, schema), "merkle-blocks")
    if (closed.agg(F.max("size")).first()[0] or 0) <= width:
        return closed.withColumnRenamed("top", "root").drop("block")
    tops = closed.where(F.col("place") == F.col("block") * width).select(
        "grp", F.col("block").alias("place"), F.expr(f"(size + {width - 1}) div {width}").alias("size"), F.col("top").alias("hash"))
    above = grow(tops, height).select("grp", F.col("place").alias("block"), "root", F.col("witness").alias("more"))
    return closed.join(above, ["grp", "block"]).withColumn("witness", F.concat("witness", "more")).drop("block", "top", "more")


def build(rows: DataFrame, leaf_col: str, group_col: str, order_col: str, height: int = HEIGHT) -> DataFrame:
    """The tree over all rows, whose leaves stand in ``leaf_col``; returns record, subroot, root and witness.

    Rows are ordered by ``order_col`` within ``group_col``, and groups by name,
    with null first in both; rows that tie are ordered by leaf. The witness holds
    each level's sibling from the leaf up, null where a node rose alone. A group
    of one row has that row's leaf as its subroot, and a single group's subroot is
    the root. An empty table gives no rows.
    """
    group = field(group_col).cast("string")
    # Names get a mark, so that null is a name too, and the first one.
    nodes = as_records(rows).select("record", F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("grp"), field(leaf_col).alias("hash"))
    trees = grow(placed(nodes, [field(order_col), F.col("hash")]), height)
    groups = trees.where("place = 0").select(F.lit("").alias("grp"), F.col("grp").alias("name"), F.col("root").alias("hash"))
    above = grow(placed(groups, [F.col("name")]), height).select(
        F.col("name").alias("grp"), F.col("root").alias("whole"), F.col("witness").alias("more"))
    return trees.join(above, "grp").select(
        "record", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("witness", "more").alias("witness"))

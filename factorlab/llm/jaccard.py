"""Exact similarity join of texts by the Jaccard similarity of their shingle sets.

Jaccard distance is a metric, so a set of texts can be split around pivot texts:
each text belongs to the region of its nearest pivot, and by the triangle
inequality only texts whose two distances differ by at most twice the search
radius can link across two regions. Regions that are still too large are split
again. Each region is then joined exactly. Texts that pivots can't tell apart are put
together by their rarest shingles instead, of which linked sets share at least one.

Unrelated texts are all about equally far from any pivot, which leaves such
windows no power over a whole corpus. So a first step puts texts together that
can link at all. Linked sets differ in few shingles. If the space of shingles is
cut into more parts than that, at least one part holds the same shingles in both
sets. Texts that agree on such a part are joined into families, and pivots split
only the families that are too large for one task. Shingles that many texts share
are left out of the parts, or common passages would tie unrelated texts together.
Leaving the same shingles out of two sets never makes them differ in more.

Texts with equal sets count as one node, so copies are never paired up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm import words as W
from factorlab.llm.components import components
from factorlab.llm.rows import as_records, field, text_of
from factorlab.plans.common import write_result

SHINGLE_BITS = 48
FAMILY_BYTES = 32 << 20  # text of one task; larger families are split around pivots
PIVOTS = 12
LEVEL_GROWTH = 1.4
COUNTED, COMMON_TEXTS = 6_000, 4  # shingles in 4 of 6,000 different texts are common
MOST_COMMON = 100_000  # bounds what each task holds; further ones stay in the parts


def shingle_sets(raw: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of each text, sorted, as text number and 48-bit hash in one integer.

    A text of fewer words than ``size`` has its whole word sequence as the one
    shingle; one without words has none.
    """
    hashes, text_at = W.words_of(raw, at)
    owner, count = W.owners(text_at), np.diff(text_at)
    found = [W.grams(hashes, owner, size)]
    for n in range(1, size):
        short = count[owner] == n
        found.append(W.grams(hashes[short], owner[short], n))
    keys = [(o.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (g >> np.uint64(64 - SHINGLE_BITS)) for g, o in found]
    return np.unique(np.concatenate(keys))


def most_differences(union: int, percent: int) -> int:
    """How many shingles two linked sets of ``union`` summed size can differ in."""
    return union * (100 - percent) // (100 + percent)


def levels(largest: int, percent: int) -> np.ndarray:
    """Upper set sizes of the size levels; sets of the first level link with equal ones only."""
    ends = [1]
    while most_differences(2 * ends[0] + 1, percent) == 0 and ends[0] < largest:
        ends[0] += 1
    while ends[-1] < largest * 100 / percent:
        ends.append(max(ends[-1] + 1, int(ends[-1] * LEVEL_GROWTH)))
    return np.array(ends + [int(ends[-1] * LEVEL_GROWTH) + 1])


def spare_parts(differences: int) -> int:
    """Parts made beyond the differences, so that few sets have as many empty ones."""
    return int(np.ceil(0.08 * differences + 1.3 * differences ** 0.5)) + 2


def set_hashes(keys: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and hash of each text's set."""
    one = np.uint64(1 << SHINGLE_BITS)
    cuts = np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) * one)
    size = np.diff(cuts)
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(keys & (one - np.uint64(1))), dtype=np.uint64)])
    return size, W.mix(totals[cuts[1:]] - totals[cuts[:-1]] + size.astype(np.uint64))


def part_keys(keys: np.ndarray, texts: int, percent: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Set sizes, set hashes, and the keys of the parts of each set with their texts.

    A set takes part in the level of its size, and in the next one if a larger
    partner can lie there. Linked sets agree on at least the spare parts, so only
    sets with as many empty parts emit those. ``common`` has sorted shingles to
    leave out of the parts.
    """
    one = np.uint64(1 << SHINGLE_BITS)
    size, whole = set_hashes(keys, texts)
    if common is not None and len(common):
        low = keys & (one - np.uint64(1))
        keys = keys[common[np.minimum(np.searchsorted(common, low), len(common) - 1)] != low]
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(keys & (one - np.uint64(1))), dtype=np.uint64)])
    ends = levels(int(size.max(initial=1)), percent)
    own = np.searchsorted(ends, size)
    crossing = np.flatnonzero((size > 0) & (size * 100 // percent > ends[own]))
    text = np.concatenate([np.flatnonzero(size), crossing])
    level = np.concatenate([own[size > 0], own[crossing] + 1])
    text, level = text[level > 0], level[level > 0]
    differences = [most_differences(2 * int(e), percent) for e in ends]
    spare = np.array([spare_parts(d) for d in differences])[level]
    parts = np.array(differences)[level] + spare
    entry = np.repeat(np.arange(len(text)), parts)
    part = (np.arange(len(entry)) - np.repeat(np.cumsum(parts) - parts, parts)).astype(np.uint64)
    width = one // parts.astype(np.uint64)[entry] + np.uint64(1)
    base = text.astype(np.uint64)[entry] * one
    low = np.searchsorted(keys, base + part * width)
    high = np.searchsorted(keys, base + np.minimum((part + np.uint64(1)) * width, one))
    blank = low == high
    used = ~blank | (np.bincount(entry, blank, len(text)) >= spare)[entry]
    salt = level.astype(np.uint64)[entry] * np.uint64(0x9E3779B97F4A7C15) + part
    return size, whole, W.mix((totals[high] - totals[low]) ^ W.mix(salt))[used], text[entry][used]


def local_stars(part: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row for each part, with its smallest node, and one that ties each further node to that one.

    The latter have a key of their own, so a part that very many sets share sends
    one row from each batch to the task that gathers it.
    """
    order = np.lexsort((node, part))
    part, node = part[order], node[order]
    fresh = np.append(True, (part[1:] != part[:-1]) | (node[1:] != node[:-1]))[:len(part)]
    part, node = part[fresh], node[fresh]
    head = np.append(True, part[1:] != part[:-1])[:len(part)]
    first = node[head][np.cumsum(head) - 1]
    tie = W.mix(node.view(np.uint64) ^ W.mix(first.view(np.uint64)))
    part = np.where(head, part, tie)
    # Nodes tied by many parts need one tie only.
    once = np.unique(part[~head], return_index=True)[1]
    kept = np.concatenate([np.flatnonzero(head), np.flatnonzero(~head)[once]])
    return part[kept].view(np.int64), first[kept], node[kept]


def common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Sorted shingles that many texts share; they only steer how texts are grouped.

    Each task counts the shingles of its own texts, in runs of at least ``COUNTED``. A shingle
    that is common among all texts is so in at least one run, so none is missed.
    """

    def frequent(sets: list[np.ndarray], n: int) -> pa.RecordBatch:
        shingle, times = np.unique(np.concatenate(sets), return_counts=True)
        often = times >= max(COMMON_TEXTS, COMMON_TEXTS * n / COUNTED)
        return pa.RecordBatch.from_arrays([pa.array(shingle[often].astype(np.int64)), pa.array(times[often])], ["shingle", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A full run waits for the next one, so that a short rest is counted with it.
        full, n_full, sets, n, seen = [], 0, [], 0, np.zeros(0, np.uint64)
        for texts_, keys in (s for batch in batches for s in _sets_of(batch.column(0), size)):
            # Copies of one text are no sign of a common passage.
            whole = set_hashes(keys, texts_)[1]
            fresh = np.zeros(texts_, bool)
            fresh[np.unique(whole, return_index=True)[1]] = True
            fresh &= ~np.isin(whole, seen)
            seen = np.append(seen, whole[fresh])
            own = keys[fresh[(keys >> np.uint64(SHINGLE_BITS)).astype(np.int64)]]
            sets.append(own & np.uint64((1 << SHINGLE_BITS) - 1))
            n += int(fresh.sum())
            if n >= COUNTED:
                if full:
                    yield frequent(full, n_full)
                full, n_full, sets, n, seen = sets, n, [], 0, seen[-n:]
        if full or sets:
            yield frequent(full + sets, n_full + n)

    # Tasks with few texts would take chance repeats for common passages.
    runs = texts.select("text").coalesce(max(1, texts.count() // COUNTED))
    counts = runs.mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    found = counts.orderBy(F.desc("times"), "shingle").limit(MOST_COMMON).toArrow()
    return np.sort(found["shingle"].to_numpy()).astype(np.uint64)


def _sets_of(texts: pa.Array, size: int):
    for first, end, raw, at in W.slices(texts):
        yield end - first, shingle_sets(raw, at, size)


def link_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its connected group; exact.

    Sets are compared with all others in turn, until those left over lie in the
    one largest group: any link between groups has an end outside that group.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")
    _, place, shared = np.unique(flat[order], return_index=True, return_counts=True)
    rank = np.empty(len(flat), np.int64)
    rank[order] = np.repeat(np.arange(len(place)), shared)
    listed, begins = owner[order], np.cumsum(sizes) - sizes
    root, done = np.arange(n), np.zeros(n, bool)
    while True:
        largest = np.bincount(root, minlength=n).argmax()
        left = np.flatnonzero(~done & (root != largest))
        if not len(left):
            return root
        x = left[0]
        done[x] = True
        own = rank[begins[x]:begins[x] + sizes[x]]
        own = own[shared[own] > 1]
        if not len(own):
            continue
        common = np.bincount(np.concatenate([listed[place[i]:place[i] + shared[i]] for i in own]), minlength=n)
        linked = np.unique(root[100 * common >= percent * (sizes + sizes[x] - common)])
        linked = np.union1d(linked, root[x:x + 1])
        root[np.isin(root, linked)] = linked[0]


def weight(most_bytes: int) -> Column:
    """Bytes of a text, at least so many that a family of ``most_bytes`` has no more than 10,000 texts."""
    return F.greatest(F.octet_length("text"), F.lit(most_bytes // 10_000))


def family_sets(members: DataFrame, size: int, most_bytes: int) -> DataFrame:
    """Store the shingle set of each text beside its family: family, node, own (weight), n and set."""

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.astype(np.int64) for _, s in _sets_of_each(texts, size)], pa.list_(pa.int64()))

    sets = members.select("family", "node", weight(most_bytes).alias("own"), shingles("text").alias("set"))
    return write_result(members.sparkSession, sets, "family-shingles").withColumn("n", F.size("set"))


def regions_of(sets: DataFrame, large: DataFrame, radius: float) -> DataFrame:
    """The pairs of pivot regions that each text belongs to: family, node, own, region.

    Pivots are texts picked by a hash. Shared shingles with them are counted by a join on the
    shingle, so no row carries a pivot's text. ``large`` has each family's number of texts, n.
    """
    # The hash picks about four times the pivots needed, whatever the size of the family.
    draw = F.pmod(F.xxhash64("node", "family"), F.lit(1 << 30)) / (1 << 30)
    drawn = sets.join(large.select("family", F.col("n").alias("texts")), "family").where(draw * F.col("texts") < 4 * PIVOTS)
    pivots = write_result(sets.sparkSession, drawn.withColumn("pivot", F.row_number().over(Window.partitionBy("family").orderBy("node")) - 1)
                          .where(F.col("pivot") < PIVOTS).select("family", "pivot", "n", "set"), "pivots")
    common = (
        sets.select("family", "node", F.explode("set").alias("shingle"))
        .join(pivots.select("family", "pivot", F.explode("set").alias("shingle")), ["family", "shingle"])
        .groupBy("family", "node", "pivot").agg(F.count("*").alias("times"))
        .groupBy("family", "node").agg(F.map_from_entries(F.collect_list(F.struct("pivot", "times"))).alias("common"))
    )
    sizes = pivots.groupBy("family").agg(F.array_sort(F.collect_list(F.struct("pivot", "n"))).alias("pivots"))

    def distance(pivot: Column) -> Column:
        times = F.coalesce(F.try_element_at("common", pivot["pivot"]), F.lit(0))
        return 1 - times / (F.col("n") + pivot["n"] - times)

    far = sets.select("family", "node", "own", "n").join(common, ["family", "node"], "left").join(sizes, "family").select(
        "family", "node", "own", F.transform("pivots", distance).alias("far"))
    near = far.withColumn("near", (F.array_position("far", F.array_min("far")) - 1).cast("int"))
    return near.select("family", "node", "own", "near", F.array_min("far").alias("least"), F.posexplode("far").alias("other", "distance")) \
        .where(F.col("distance") - F.col("least") <= 2 * radius + 1e-9) \
        .select("family", "node", "own", F.concat_ws("-", F.least("near", "other"), F.greatest("near", "other")).alias("region"))


def split_by_rare_shingles(members: DataFrame, size: int, percent: int, most_bytes: int) -> DataFrame:
    """Split each family into the texts that share one of their rarest shingles.

    Two linked sets share a shingle among the first few of each, by any one order
    of all shingles. Here the rarest of the family come first, so unrelated texts
    seldom meet. Texts that share one but are too large for a task are cut into
    blocks, and each two blocks become a family. Every link lies inside some family.
    """

    sets = family_sets(members, size, most_bytes)
    rows = sets.select("family", "node", "own", "n", F.explode("set").alias("shingle"))
    shared = rows.groupBy("family", "shingle").agg(F.count("*").alias("times")).where("times > 1")
    # Shingles of one text only come first in the order and link nothing.
    first = F.expr(f"n - (n * {percent} + 99) div 100 + 1 - (n - size(shared))").cast("int")
    rare = (
        rows.join(shared, ["family", "shingle"]).groupBy("family", "node", "own", "n")
        .agg(F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("shared"))
        .select("family", "node", "own", F.explode(F.slice("shared", F.lit(1), F.greatest(first, F.lit(0)))).alias("s"))
        .select("family", "node", "own", "s.shingle")
    )
    rare = write_result(members.sparkSession, rare, "rare-shingles")
    groups = rare.groupBy("family", "shingle").agg(
        F.count("*").alias("n"), F.sum("own").alias("bytes"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("texts"))
    # Shingles with the same texts need one family only.
    groups = groups.where("n > 1").groupBy("family", "n", "bytes", "texts").agg(F.min("shingle").alias("shingle"))
    blocks = F.when(F.col("bytes") > most_bytes, F.least("n", F.ceil(2 * F.col("bytes") / most_bytes))).otherwise(1)
    placed = (
        rare.join(groups.select("family", "shingle", blocks.alias("blocks")), ["family", "shingle"])
        .withColumn("block", F.pmod(F.xxhash64("node", "shingle"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("family", "node", F.concat_ws("-", "shingle", F.least("block", "other"), F.greatest("block", "other")).alias("part"))
    )
    return members.join(placed, ["family", "node"]).select(F.concat_ws("/", "family", "part").alias("family"), "node", "text")


def split_families(members: DataFrame, size: int, percent: int, most_bytes: int) -> DataFrame:
    """Split families with more than ``most_bytes`` of text until none is left.

    Each pair of regions around pivots becomes a family of its own that holds the
    texts within the window between their pivots, so every link lies inside some
    family. A family is split so only if that at least halves it without making
    many copies of its texts; else it is split by rare shingles.
    """
    radius = 1 - percent / 100
    spark = members.sparkSession

    ready: list[DataFrame] = []
    while True:
        sizes = members.groupBy("family").agg(F.count("*").alias("n"), F.sum(weight(most_bytes)).alias("bytes"))
        large = write_result(spark, sizes.where((F.col("bytes") > most_bytes) & (F.col("n") > PIVOTS)), "large-families")
        if large.isEmpty():
            return reduce(DataFrame.union, ready, members)
        ready.append(members.join(large, "family", "left_anti"))
        sets = family_sets(members.join(large, "family", "left_semi"), size, most_bytes)
        regions = write_result(spark, regions_of(sets, large, radius), "regions")
        parts = regions.groupBy("family", "region").agg(F.sum("own").alias("part"))
        parts = parts.groupBy("family").agg(F.max("part").alias("most"), F.sum("part").alias("all")).join(large, "family")
        halved = write_result(spark, parts.where("2 * most <= bytes and all <= 2 * bytes").select("family"), "halved-families")
        stuck = members.join(large.join(halved, "family", "left_anti").select("family"), "family", "left_semi")
        ready.append(split_by_rare_shingles(stuck, size, percent, most_bytes))
        members = write_result(
            spark, members.join(regions.join(halved, "family", "left_semi").drop("own"), ["family", "node"])
            .select(F.concat_ws("/", "family", "region").alias("family"), "node", "text"), "families")


def _sets_of_each(texts: pa.Array, size: int):
    """Each text with its own sorted shingle hashes."""
    one = np.uint64(1 << SHINGLE_BITS)
    row = 0
    for n, keys in _sets_of(texts, size):
        cuts = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) * one)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield row, keys[a:b] & (one - np.uint64(1))
            row += 1


def link_groups(docs: DataFrame, size: int, percent: int, id_col: str = "doc_id", text_col: str = "text",
                most_bytes: int = FAMILY_BYTES) -> DataFrame:
    """Group texts by links: record, n_shingles, component_id, stands.

    Two texts link when their sets of word shingles have a Jaccard similarity of
    at least ``percent`` / 100. The component is named by the smallest identifier
    reachable over links; a null identifier is never the smallest if there is
    another. ``stands`` marks the row with that identifier, so keeping such rows
    keeps one text of each component (rows repeated whole are marked alike). Words are lower-cased (A-Z). Null texts and texts without words have
    no shingle, link with nothing and are their own component.
    """
    spark = docs.sparkSession

    @F.arrow_udf("struct<n:long,node:long>")
    def describe(texts: pa.Array) -> pa.Array:
        found = [set_hashes(keys, n) for n, keys in _sets_of(texts, size)]
        sizes, nodes = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        return pa.StructArray.from_arrays([pa.array(sizes.astype(np.int64)), pa.array(nodes.view(np.int64))], ["n", "node"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.xxhash64("text"))
    common = common_shingles(texts, size)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part_keys(keys, n, percent, common) for n, keys in _sets_of(batch.column(0), size)]
            if found:
                part = np.concatenate([f[2] for f in found])
                node = np.concatenate([f[1][f[3]] for f in found]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in local_stars(part, node)], ["part", "first", "node"])

    sets = write_result(spark, texts.withColumn("set", describe("text")).select("id", "content", "set.*"), "shingle-sets")
    shared = texts.select("text").mapInArrow(parts, "part long, first long, node long").select(
        F.min("first").over(Window.partitionBy("part")).alias("first"), "node")
    families = write_result(spark, components(shared), "families")

    # One row stands for all texts of a node.
    stands = sets.join(families, "node").groupBy("node", "component").agg(F.min(F.struct("id", "content")).alias("row"))
    stands = stands.select("node", F.col("component").cast("string").alias("family"), F.col("row.id").alias("row_id"),
                           F.col("row.content").alias("row_content"))
    members = write_result(
        spark, texts.join(stands, (texts["content"] == stands["row_content"]) & texts["id"].eqNullSafe(stands["row_id"]))
        .select("family", "node", "text"), "families")

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        sets_ = [s for _, s in _sets_of_each(pa.array(rows["text"], pa.string()), size)]
        node = rows["node"].to_numpy()
        return pd.DataFrame({"node": node, "other": node[link_roots(sets_, percent)]})

    linked = split_families(members, size, percent, most_bytes).groupBy("family").applyInPandas(links, "node long, other long")
    groups = components(linked)
    rank = F.struct(F.col("id").isNull(), "id", "content")
    own = sets.where("n > 0").groupBy("node").agg(F.min(rank).alias("own"))
    ranked = own.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = ranked.groupBy("component").agg(F.min("own").alias("least"))
    names = write_result(spark, ranked.join(least, "component").select("node", "least.id", "least.content"), "components")
    by_row = (
        sets.distinct().join(names.toDF("node", "first_id", "first_content"), "node", "left")
        .withColumnsRenamed({"id": "row_id", "content": "row_content"}).drop("node")
    )
    keyed = as_records(docs).withColumn("id", field(id_col)).withColumn("content", F.xxhash64(text_of(text_col)))
    same_row = (keyed["content"] == by_row["row_content"]) & keyed["id"].eqNullSafe(by_row["row_id"])
    stands = F.col("first_content").eqNullSafe(F.col("content")) & F.col("first_id").eqNullSafe(F.col("id"))
    return keyed.join(by_row, same_row).select(
        "record", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first_id")).otherwise(F.col("id")).alias("component_id"),
        (stands | (F.col("n") == 0)).alias("stands"))

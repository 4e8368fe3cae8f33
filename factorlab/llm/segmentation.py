"""Sampled subword segmentations of texts over a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice. Each piece weighs
``1 / (rank + SHIFT)`` by its rank in the vocabulary, which gives every
segmentation a probability. A top-down search with Gumbel noise (A* sampling)
draws ``k`` distinct segmentations without replacement: each region of the
lattice has the perturbed value of its best segmentation as its bound, the best
region is opened, and what remains of it is split by the first cut that differs.

All noise comes from a hash of the row's key and the place in the text, so a row
gets the same samples in any batch and on any executor.

Pieces never span the start of a run of spaces, so the lattice is solved once for
each distinct word of many texts. Bytes without a piece use the byte pieces, and
decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlab.llm import words as W
from factorlab.llm.rows import as_records, field, text_of

SHIFT = 2.7
SAMPLES = 2
TEXTS = 1 << 20  # bytes of text whose segmentations a worker holds at a time
DECODED = 1 << 18  # pieces decoded at a time, which bounds memory
FAINT = 40.0  # log weight below which regions are left closed
BYTE_WEIGHT = -14.0  # log weight of one byte without a piece
SEGMENTATIONS = "array<struct<pieces:array<int>,log_prob:double,value:double,inclusion:double,restored:boolean>>"


def noise(key: np.ndarray, place: np.ndarray, draw: int) -> np.ndarray:
    """Uniform numbers in (0, 1) from row key, place and number of the draw."""
    bits = W.mix(W.mix(key + np.uint64(draw * 0x9E3779B97F4A7C15 % (1 << 64))) ^ (place.astype(np.uint64) + np.uint64(1)))
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as UTF-8 bytes (with spaces for the space mark), and a lookup by hash for each length."""

    pieces: dict[int, bytes]
    byte_ids: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    prefixes: np.ndarray  # marks the hashes of all beginnings of pieces

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read a .model file on the driver."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids = {}, np.zeros(256, np.int32)
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
        return Vocabulary.of(pieces, byte_ids)

    @staticmethod
    def of(pieces: dict[int, bytes], byte_ids: np.ndarray) -> Vocabulary:
        """Pieces with a space after another character are left out; the lattice has no place for them."""
        pieces = {i: p for i, p in pieces.items() if b" " not in p.lstrip(b" ")}
        grouped: dict[int, list] = {}
        for rank, (i, p) in enumerate(sorted(pieces.items())):
            grouped.setdefault(len(p), []).append((p, i, -np.log(rank + SHIFT)))
        by_length, prefixes = {}, np.zeros(1 << 20, bool)
        for n, rows in sorted(grouped.items()):
            raw = np.frombuffer(b"".join(r[0] for r in rows), np.uint8).reshape(-1, n)
            begun = W.mix(np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * W.powers(n), 1, dtype=np.uint64))
            prefixes[begun >> np.uint64(44)] = True
            keys = begun[:, -1]
            order = np.argsort(keys)
            by_length[n] = keys[order], np.array([r[1] for r in rows])[order], np.array([r[2] for r in rows])[order]
        return Vocabulary({**pieces, **{int(b): bytes([v]) for v, b in enumerate(byte_ids)}}, byte_ids, by_length, prefixes)

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The texts of lists of piece ids; the space put before every text is taken off."""
        length = np.zeros(max(self.pieces) + 1, np.int64)
        for i, p in self.pieces.items():
            length[i] = len(p)
        start = np.cumsum(length) - length
        raw = np.frombuffer(b"".join(self.pieces[i] for i in sorted(self.pieces)), np.uint8)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        ids, row, out = rows.flatten().to_numpy(), 0, []
        while row < len(rows):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + DECODED, "right")) - 1)
            own, cuts = ids[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
            size, at = length[own], start[own]
            if not size.all():
                raise ValueError("a segmentation has ids that are no pieces")
            first = cuts[:-1][np.diff(cuts) > 0]
            size[first] -= 1
            at[first] += 1
            done = np.concatenate([[0], np.cumsum(size)])
            data = raw[np.arange(done[-1]) + np.repeat(at - done[:-1], size)]
            out.append(pa.StringArray.from_buffers(stop - row, pa.py_buffer(done[cuts].astype(np.int32)), pa.py_buffer(data)))
            out[-1].validate(full=True)
            row = stop
        return pa.concat_arrays(out) if out else pa.array([], pa.string())


def distinct_units(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the distinct units end to end, where each begins there, and the place there of each byte of ``raw``."""
    n, lengths = len(raw), np.diff(np.append(starts, len(raw)))
    if not n:
        return raw, starts, np.zeros(0, np.int64)
    inside = np.arange(n) - np.repeat(starts, lengths)
    values = (raw.astype(np.uint64) + np.uint64(1)) * W.powers(int(lengths.max()))[inside]
    _, first, own = np.unique(W.mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64)),
                              return_index=True, return_inverse=True)
    begins = np.cumsum(lengths[first]) - lengths[first]
    source = np.arange(int(lengths[first].sum())) + np.repeat(starts[first] - begins, lengths[first])
    spot = inside + np.repeat(begins[own], lengths)
    if not (np.array_equal(lengths, lengths[first][own]) and np.array_equal(raw[source][spot], raw)):
        return raw, starts, np.arange(n)  # two units share a hash
    return raw[source], begins, spot


class Lattice:
    """Chances of the next piece at each byte of some texts, each of which starts with a space.

    Each byte of a distinct unit has a row of edges, the pieces that begin there.
    Rows are numbered by the bytes left in their unit; ``spot`` has the row of
    each byte of the texts, and ``first`` where each row's edges begin.
    """

    def __init__(self, raw: np.ndarray, at: np.ndarray, vocabulary: Vocabulary):
        n = len(raw)
        space = raw == 32
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[at[:-1][at[:-1] < n]] = True
        starts = np.flatnonzero(cut)
        self.unit_end = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
        raw, starts, spot = distinct_units(raw, starts)
        n = len(raw)
        left = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n))) - np.arange(n)
        by_left = np.argsort(left, kind="stable")
        row_of = np.empty(n, np.int64)
        row_of[by_left] = np.arange(n)
        self.spot = row_of[spot]
        found = self._edges(raw, left, vocabulary)
        count = np.zeros(n, np.int64)
        for at_byte, *_ in found:
            count[row_of[at_byte]] += 1
        self.first = np.concatenate([np.zeros(1, np.int64), np.cumsum(count)])
        free, edges = self.first[:-1].copy(), int(self.first[-1])
        self.size, self.piece = np.zeros(edges, np.int64), np.zeros(edges, np.int32)
        log, after = np.zeros(edges), np.zeros(edges, np.int64)
        for at_byte, size, piece, weight in found:
            row = row_of[at_byte]
            edge = free[row]
            free[row] += 1
            self.size[edge], self.piece[edge], log[edge], after[edge] = size, piece, weight, at_byte + size
        # Summed weight of all ways from a byte to the end of its unit, from the ends backwards.
        onward = np.zeros(n + 1)
        steps = np.searchsorted(left[by_left], np.arange(1, int(left.max(initial=0)) + 2))
        for d, (a, b) in enumerate(zip(steps[:-1], steps[1:]), 1):
            if a < b:
                low, high = self.first[a], self.first[b]
                ways = log[low:high] + np.where(self.size[low:high] == d, 0, onward[after[low:high]])
                top = np.maximum.reduceat(ways, self.first[a:b] - low)
                ways -= np.repeat(top, count[a:b])
                summed = np.log(np.add.reduceat(np.exp(ways), self.first[a:b] - low))
                onward[by_left[a:b]] = top + summed
                log[low:high] = ways - np.repeat(summed, count[a:b])
        self.log_chance = log
        running = np.concatenate([np.zeros(1), np.cumsum(np.exp(log))])
        base = running[self.first]
        # Rises from r to r + 1 over the edges of row r.
        self.rising = np.repeat(np.arange(n), count) + (running[1:] - np.repeat(base[:-1], count)) / np.repeat(np.diff(base), count)

    @staticmethod
    def _edges(raw: np.ndarray, left: np.ndarray, vocabulary: Vocabulary) -> list[tuple]:
        """For each length, shortest first: bytes where such pieces begin, the length, piece ids and log weights."""
        length = 1 + (raw >= 192).astype(int) + (raw >= 224) + (raw >= 240)
        values, whole, found = raw.astype(np.uint64) + np.uint64(1), np.zeros(len(raw), bool), []
        live, rolling = np.arange(len(raw)), np.zeros(len(raw), np.uint64)
        for size in range(1, max(vocabulary.by_length, default=0) + 1):
            inside = left[live] >= size
            live = live[inside]
            rolling = rolling[inside] + values[live + size - 1] * W.powers(size)[-1]
            key = W.mix(rolling)
            begun = vocabulary.prefixes[key >> np.uint64(44)]
            live, rolling, key = live[begun], rolling[begun], key[begun]
            if size in vocabulary.by_length:
                keys, ids, logs = vocabulary.by_length[size]
                place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = np.flatnonzero(keys[place] == key)
                found.append((live[hit], size, ids[place[hit]], logs[place[hit]]))
                whole[live[hit][length[live[hit]] == size]] = True
        # Characters without a piece of their own fall back to bytes; inside a character only bytes are left.
        bare = np.flatnonzero(~whole)
        return [(bare, 1, vocabulary.byte_ids[raw[bare]], BYTE_WEIGHT), *found]

    def draw(self, at: np.ndarray | slice, u: np.ndarray) -> np.ndarray:
        """The edge taken at each byte for a uniform number."""
        row = self.spot[at]
        edge, goal = self.first[row], row + u
        late = np.flatnonzero(self.rising[edge] < goal)
        while len(late):
            edge[late] += 1
            late = late[self.rising[edge[late]] < goal[late]]
        return edge

    def sample(self, starts: np.ndarray, key: np.ndarray, place: np.ndarray, draw: int) -> np.ndarray:
        """One more than the edge taken at the bytes where sampled pieces begin, else 0; from each start to its unit's end."""
        taken, here = np.zeros(len(self.unit_end), np.int64), starts
        while len(here):
            edge = self.draw(here, noise(key[here], place[here], draw))
            taken[here] = edge + 1
            after = here + self.size[edge]
            here = after[after < self.unit_end[here]]
        return taken


def search(lattice: Lattice, low: int, high: int, free: list[np.ndarray], key: np.ndarray, place: np.ndarray,
           k: int) -> list[tuple[np.ndarray, float, float, float]]:
    """The ``k`` segmentations of one text with the greatest perturbed values: pieces, log chance, value, inclusion.

    A region holds the segmentations that share the path before byte ``at`` and
    take none of the edges in ``barred`` there. A path has the bytes where its
    pieces begin, and their edges.
    """
    number = lambda i, draw: float(noise(key[low:low + 1], np.array([i]), draw)[0])
    heap = [(np.log(-np.log(number(0, 1000))), 0, low, [], np.zeros((2, 0), np.int64))]
    out, made = [], 0
    while heap and len(out) < k:
        negative, _, at, barred, before = heapq.heappop(heap)
        value, draw, after, rest = -negative, len(out), low, []
        if barred:
            start, end = lattice.first[lattice.spot[at]:][:2]
            chance = np.exp(lattice.log_chance[start:end])
            chance[np.array(barred) - start] = 0
            running = np.cumsum(chance)
            edge = start + min(np.searchsorted(running, number(at - low, 2000 + draw) * running[-1]), np.flatnonzero(chance)[-1])
            rest, after = [(at, edge)], at + lattice.size[edge]
            while after < lattice.unit_end[at]:
                here = slice(after, after + 1)
                edge = lattice.draw(here, noise(key[here], place[here], 3000 + draw))[0]
                rest.append((after, edge))
                after += lattice.size[edge]
        tail = np.flatnonzero(free[draw][after:high]) + after
        path = np.concatenate([before, np.array(rest, np.int64).reshape(-1, 2).T, [tail, free[draw][tail] - 1]], 1)
        logs = lattice.log_chance[path[1]]
        total = np.concatenate([[0.0], np.cumsum(logs)])
        out.append((lattice.piece[path[1]], float(total[-1]), value))
        # What is left of the region, split by the first piece that differs from this segmentation.
        # Past FAINT, what is left weighs less than rounding does.
        first = before.shape[1]
        end = max(first + 1, int(np.searchsorted(-total, FAINT - total[first])))
        other = -np.expm1(np.minimum(logs[first:end], 0.0))
        rows = lattice.spot[path[0, first:end]]
        options = lattice.first[rows + 1] - lattice.first[rows] - 1
        if barred:
            other[0] -= np.exp(lattice.log_chance[barred]).sum()
            options[0] -= len(barred)
        open_ = np.flatnonzero((options > 0) & (other > 1e-7))
        if not len(open_):
            continue
        mass = total[first + open_] + np.log(other[open_])
        made += 1
        gumbel = mass - np.log(-np.log(noise(np.repeat(key[low], len(open_)), open_, 4000 + made)))
        bounded = -np.logaddexp(-value, -gumbel)
        best = np.argsort(-bounded)[:k + 1 - len(out)]  # no more can be opened
        for j in best:
            i = int(open_[j])
            at, edge = path[:, first + i].tolist()
            heapq.heappush(heap, (-float(bounded[j]), made * (k + 2) + i, at, [edge] + (barred if i == 0 else []),
                                  path[:, :first + i]))
    limit = -heap[0][0] if heap else -np.inf
    return [(p, lp, v, float(-np.expm1(-np.exp(min(lp - limit, 50.0))))) for p, lp, v in out]


def segment(texts: pa.Array, keys: pa.Array, vocabulary: Vocabulary, k: int) -> list[list[dict]]:
    """``k`` segmentations of each text (fewer if it has fewer)."""
    out: list[list[dict]] = []
    row_keys = keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    for first, end, raw, at in W.slices(texts):
        lattice = Lattice(raw, at, vocabulary)
        key, place = np.repeat(row_keys[first:end], np.diff(at)), np.arange(len(raw)) - np.repeat(at[:-1], np.diff(at))
        starts = np.flatnonzero(np.append(True, lattice.unit_end[1:] != lattice.unit_end[:-1])) if len(raw) else np.zeros(0, int)
        free = [lattice.sample(starts, key, place, s) for s in range(k)]
        for low, high in zip(at[:-1], at[1:]):
            found = search(lattice, int(low), int(high), free, key, place, k) if high > low else []
            out.append([{"pieces": p, "log_prob": lp, "value": v, "inclusion": q} for p, lp, v, q in found])
    return out


def encode(docs: DataFrame, vocabulary: Vocabulary, k: int = SAMPLES, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Each row with its sampled segmentations: record, segmentations.

    Each segmentation has its piece ids, log probability, perturbed value (they
    come in falling order), the chance of being among the ``k`` given the best
    value left out, by which estimates over the sample are weighted, and whether
    its pieces decode to the text. The identifier seeds the row; rows without one
    share a seed. Null and empty texts have no segmentation.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def sampled(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = segment(texts, keys, shared.value, k)
        flat = [s for r in rows for s in r]
        counts = np.array([len(r) for r in rows], np.int64)
        ends = np.cumsum([0] + [len(s["pieces"]) for s in flat]).astype(np.int32)
        pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([s["pieces"] for s in flat] or [np.zeros(0, np.int32)])))
        # The space put before each text is taken off again by decoding.
        whole = pc.utf8_slice_codeunits(texts, 1).take(pa.array(np.repeat(np.arange(len(rows)), counts)))
        names = ["log_prob", "value", "inclusion"]
        found = pa.StructArray.from_arrays(
            [pieces, *[pa.array([s[n] for s in flat], pa.float64()) for n in names], pc.equal(shared.value.decode(pieces), whole)],
            ["pieces", *names, "restored"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, counts.cumsum()).astype(np.int32)), found)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A batch goes out in slices of bounded size, so no worker holds all of its segmentations.
            for first, end, _, _ in W.slices(batch.column(1), TEXTS):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column(0), sampled(part.column(1), part.column(2))], ["record", "segmentations"])

    text = text_of(text_col)
    spaced = F.when(text == "", text).otherwise(F.concat(F.lit(" "), text))
    rows = as_records(docs).select("record", spaced.alias("text"), F.xxhash64(field(id_col)).alias("key"))
    segmentations = StructType.fromDDL(f"segmentations {SEGMENTATIONS}").fields
    return rows.mapInArrow(encoded, StructType([rows.schema["record"], *segmentations]))


def decode(segmentations: DataFrame, vocabulary: Vocabulary, pieces_col: str = "pieces") -> DataFrame:
    """Adds decoded, the text of each row's piece ids; null or no ids give an empty text."""
    shared = segmentations.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return shared.value.decode(ids)

    return segmentations.withColumn("decoded", texts(pieces_col))

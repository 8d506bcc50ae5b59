"""Hard negatives by exact integer scores, added up from tables of subset sums.

An anchor's components are taken in groups of eight. For each group a table
holds the sum of every subset of the eight, so a byte with one bit per
component looks up its share of an inner product at once. Candidates are
stored as bit planes in such bytes: the scores of a plane are summed over the
groups, and the planes are added from the highest bit to the lowest, doubling in
between. The result is the whole inner product, not an estimate.

Anchors and candidates are dealt into tiles that meet in pairs. A first run
scores rows of the anchors' own labels and finds the positives; a second one
scores all others and keeps those within reach of a positive.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.columns import integer_vectors, list_matrix
from pricetide.session import staged

# Candidates are cut into about so many tiles, of at least and at most so many rows.
TILES, LEAST_ROWS, MOST_ROWS = 48, 1024, 32_768
# Sums held in the tables of one tile's anchors, and scores held at once.
TABLE_SUMS, HELD = 1 << 22, 1 << 20


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """sums[g, s, a]: what the components of anchor a in group g add up to that the bits of byte s select."""
    count, width = anchors.shape
    components = np.zeros((-(-width // 8) * 8, count), dtype=np.int64)
    components[:width] = anchors.T
    sums = np.zeros((len(components) // 8, 256, count), dtype=np.int64)
    for bit in range(8):
        # The first component of a group stands in the highest bit.
        np.add(sums[:, :1 << bit], components[7 - bit::8][:, None], out=sums[:, 1 << bit:2 << bit])
    return sums


def bit_planes(x: np.ndarray, bits: int) -> np.ndarray:
    """planes[row, b, g]: bit b (the highest first) of the eight components of group g, for numbers from 0."""
    return np.stack([np.packbits((x >> b & 1).astype(np.uint8), axis=1) for b in reversed(range(bits))], axis=1)


def looked_up(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """scores[row, anchor]: inner products of `bit_planes` rows with the anchors of `subset_sums`."""
    total = np.zeros((len(planes), sums.shape[2]), dtype=sums.dtype)
    for plane in planes.transpose(1, 2, 0):
        total <<= 1
        for group, chosen in zip(sums, plane):
            total += group[chosen]
    return total


class _Tile:
    """The anchors and candidates of one tile, and their scores part by part."""

    def __init__(self, table: pa.Table, width: int, bits: int, lowest: int):
        asking = table["asking"].to_numpy()
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.anchors, self.rows = np.flatnonzero(asking), np.flatnonzero(~asking)
        x = list_matrix(table["x"].filter(table["asking"]), width) if len(self.anchors) else np.zeros((0, width), np.int64)
        packed = b"".join(table["planes"].filter(pc.invert(table["asking"])).to_pylist())
        self.planes = np.frombuffer(packed, np.uint8).reshape(len(self.rows), bits, -(-width // 8))
        # Candidates are stored from their lowest component up; this much is missing from each score.
        self.missing = lowest * x.sum(axis=1)
        narrow = np.abs(x).sum(axis=1).max(initial=0) << bits < 1 << 31
        self.sums = subset_sums(x).astype(np.int32 if narrow else np.int64)

    def scores(self, anchors: np.ndarray, rows: np.ndarray):
        """(rows, scores[anchor, row]) for parts of `rows`; both arguments are places among the tile's own."""
        sums = self.sums if len(anchors) == len(self.anchors) else self.sums[:, :, anchors]
        step = max(1, HELD // max(1, len(anchors)))
        for at in range(0, len(rows), step):
            part = rows[at:at + step]
            yield part, looked_up(sums, self.planes[part]).T + self.missing[anchors][:, None]


def _best(scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Places of the `keep` highest scores, ties by id."""
    if len(scores) > keep:
        least = np.partition(scores, -keep)[-keep]
        close = np.flatnonzero(scores >= least)
        return close[np.lexsort((ids[close], -scores[close]))[:keep]]
    return np.lexsort((ids, -scores))


def _positives(tile: _Tile, keep: int) -> list[tuple]:
    """(anchor, id, score): for each anchor, the best of every part among the rows of its label."""
    found = []
    labels = tile.labels[tile.rows]
    for label in np.unique(tile.labels[tile.anchors]):
        anchors = np.flatnonzero(tile.labels[tile.anchors] == label)
        for part, scores in tile.scores(anchors, np.flatnonzero(labels == label)):
            ids = tile.ids[tile.rows[part]]
            for anchor, row in zip(tile.ids[tile.anchors[anchors]], scores):
                other = np.flatnonzero(ids != anchor)
                best = other[_best(row[other], ids[other], keep)]
                found.append((np.full(len(best), anchor), ids[best], row[best]))
    return found


def _negatives(tile: _Tile, reach: list[list[int]], keep: int, least: int, most: int) -> list[tuple]:
    """(anchor, positive score, id, score): for each positive score, the best of every part within its reach."""
    found = []
    labels = tile.labels[tile.rows]
    for part, scores in tile.scores(np.arange(len(tile.anchors)), np.arange(len(tile.rows))):
        ids = tile.ids[tile.rows[part]]
        for at, row, positives in zip(tile.anchors, scores, reach):
            bounds = [(p, -(-least * p // 100), most * p // 100) for p in positives]
            inside = (row >= min(b[1] for b in bounds)) & (row <= max(b[2] for b in bounds))
            near = np.flatnonzero(inside & (labels[part] != tile.labels[at]))
            for positive, low, high in bounds:
                within = near[(row[near] >= low) & (row[near] <= high)]
                best = within[_best(row[within], ids[within], keep)]
                found.append((np.full(len(best), tile.ids[at]), np.full(len(best), positive), ids[best], row[best]))
    return found


def _tiled(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], find: Callable[[pa.Table], list[tuple]],
           names: list[str]) -> DataFrame:
    """What `find` returns for every pair of an anchor tile and a row tile, as long columns `names`."""
    down, across = sizes
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    columns = ["down", "across", "asking", "id", "label", "x", "planes", "reach"]
    met = (anchors.withColumns({"asking": F.lit(True), "planes": F.lit(None).cast("binary"), "down": own(down)})
           .withColumn("across", every(across)).select(*columns)
           .unionByName(rows.withColumns({"asking": F.lit(False), "x": F.lit(None).cast("array<long>"),
                                          "reach": F.lit(None).cast("array<long>"), "across": own(across)})
                        .withColumn("down", every(down)).select(*columns)))

    def compare(table: pa.Table) -> pa.Table:
        found = find(table) or [tuple(np.zeros(0, np.int64) for _ in names)]
        return pa.table({name: np.concatenate(c).astype(np.int64) for name, c in zip(names, zip(*found))})

    return met.groupBy("down", "across").applyInArrow(compare, ", ".join(f"{name} long" for name in names))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   most: int = 100, scale: float = 256, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """Rows of other labels that score almost as high for an anchor as its own positives do.

    A score is the inner product of two vectors whose components were
    multiplied by `scale` and rounded down. The positives of an anchor (a row
    that `anchors` selects) are the `positives` other rows of its label with
    the highest scores. For each of them come the `negatives` best rows of other
    labels whose score lies between `least` and `most` percent of the
    positive's. Ties go to the smaller id; fewer are returned where there are
    fewer. Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part, nor do vectors of another length than most. Of rows with the
    same id, the one with the smallest label and vector counts. Scores that may
    not fit 64 bits are refused.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows, width = integer_vectors(rows.where("id IS NOT NULL AND label IS NOT NULL"), "vector", scale)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "x", "asks")).alias("row")).select("id", "row.*")
    rows = staged(rows, "integer-vectors")
    n, asking, lowest, highest = rows.agg(F.count("*"), F.count_if("asks"), F.min(F.array_min("x")),
                                          F.max(F.array_max("x"))).first()
    lowest, highest = lowest or 0, highest or 0
    if width * max(-lowest, highest) ** 2 >= 1 << 63:
        raise ValueError("the scores may not fit 64 bits; use a smaller scale")
    bits = max(1, (highest - lowest).bit_length())
    groups = max(1, -(-width // 8))
    row_tile = min(MOST_ROWS, max(LEAST_ROWS, -(-n // TILES)))
    sizes = max(1, -(-asking // max(1, TABLE_SUMS // (256 * groups)))), max(1, -(-n // row_tile))

    def pack(batches):
        for batch in batches:
            planes = bit_planes(list_matrix(batch.column(2), width) - lowest, bits)
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "label": batch.column(1),
                                              "planes": [p.tobytes() for p in planes]})

    packed = staged(rows.select("id", "label", "x").mapInArrow(pack, "id long, label long, planes binary"), "bit-planes")
    asks = rows.where("asks").select("id", "label", "x")

    def find_positives(table: pa.Table) -> list[tuple]:
        return _positives(_Tile(table, width, bits, lowest), positives)

    def find_negatives(table: pa.Table) -> list[tuple]:
        reach = table["reach"].filter(table["asking"]).to_pylist()
        return _negatives(_Tile(table, width, bits, lowest), reach, negatives, least, most) if reach else []

    own = _tiled(asks.withColumn("reach", F.lit(None).cast("array<long>")), packed, sizes, find_positives,
                 ["anchor_id", "positive_id", "positive_score"])
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    own = staged(own.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")

    reach = own.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("reach"))
    others = _tiled(asks.join(reach, "id"), packed, sizes, find_negatives,
                    ["anchor_id", "positive_score", "negative_id", "negative_score"])
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score")
                               .orderBy(F.desc("negative_score"), "negative_id"))
    others = others.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return own.join(others, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Packing token pieces into sequences of a fixed length by linear grouping.

Pieces of equal length are interchangeable, so the plan is made from the number
of pieces of every length, which does not grow with the data. The large lengths
are cut into groups of equal cardinality and rounded up to their group's
longest; the few sizes left allow the best mix of sequence layouts to be found
by linear programming. Actual lengths then take the rounded places, the last one
of a sequence with the room that rounding left, and best fit puts the small
pieces, and those that whole layouts left over, into the space that remains. Spark numbers the pieces of each length and looks up their
places in the plan.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.columns import ranked, with_python_columns
from pricetide.llm.words import byte_level_encoder, tokenizer_path


def best_layouts(sizes: np.ndarray, wanted: np.ndarray, capacity: int, rounds: int = 600):
    """(layouts, how often to use each): the fewest sequences, in fractions, that hold `wanted` items of `sizes`.

    Column generation: a layout enters while its items' dual prices add up to
    more than the one sequence it costs.
    """
    n, depth = len(sizes), int(capacity // sizes.min())
    layouts = np.diag(capacity // sizes).astype(float)
    for _ in range(rounds):
        inverse = np.linalg.inv(layouts)
        prices = inverse.sum(axis=0)
        best, chosen = np.zeros(capacity + 1), []
        for _ in range(depth):  # the best value of at most so many items for every capacity
            value, choice = best.copy(), np.full(capacity + 1, -1)
            for i, size in enumerate(sizes):
                with_item = best[: capacity + 1 - size] + prices[i]
                better = with_item > value[size:] + 1e-12
                value[size:][better] = with_item[better]
                choice[size:][better] = i
            best = value
            chosen.append(choice)
        if best[-1] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        for choice in reversed(chosen):
            if choice[room] >= 0:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        uses, change = inverse @ wanted, inverse @ column
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        layouts[:, int(np.argmin(ratio))] = column
    return layouts.astype(int), np.linalg.solve(layouts, wanted)


class _Plan:
    """Sequences in classes of equal content: (how many, first number, space taken) with the runs put there."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left = counts.astype(np.int64).copy()
        self.next_rank = np.zeros(capacity + 1, dtype=np.int64)
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space -> (first sequence, how many)

    def put(self, length: int, each: int, first: int, many: int, place: int) -> None:
        low = int(self.next_rank[length])
        self.runs.append((length, low, low + each * many, first, each, place))
        self.next_rank[length] += each * many
        self.left[length] -= each * many

    def longest(self, limit: int, shortest: int, taken: dict[int, int]) -> int:
        """The longest length up to `limit` of which a piece is left besides those `taken`; 0 if there is none."""
        return next((n for n in range(limit, shortest - 1, -1) if self.left[n] > taken.get(n, 0)), 0)

    def layouts(self, layouts: list[list[int]], times: list[int], shortest: int) -> None:
        """Fill whole layouts with actual lengths of at least `shortest`.

        Every rounded size takes the longest piece that it has room for. The
        last one of a sequence may use all the room that rounding left before it.
        """
        for sizes, often in zip(layouts, times):
            while often > 0:
                taken, room = {}, self.capacity
                for i, size in enumerate(sizes):
                    length = self.longest(size if i < len(sizes) - 1 else min(room, self.capacity - 1), shortest, taken)
                    if not length:
                        break
                    taken[length] = taken.get(length, 0) + 1
                    room -= length
                if sum(taken.values()) < len(sizes):
                    break
                many = min([often, *(int(self.left[n]) // k for n, k in taken.items())])  # as many alike as there are pieces for
                place = 0
                for length, each in taken.items():
                    self.put(length, each, self.sequences, many, place)
                    place += length * each
                self.open[room].append((self.sequences, many))
                self.sequences += many
                often -= many

    def best_fit(self) -> None:
        """Put all pieces that are left, longest first, where the least space stays free."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                free = next((f for f in range(length, self.capacity) if self.open.get(f)), self.capacity)
                each, count = free // length, int(self.left[length])
                if free == self.capacity:
                    first, many = self.sequences, -(-count // each)
                    self.sequences += many
                else:
                    first, many = self.open[free].pop()
                full = min(many, count // each)
                if full:
                    self.put(length, each, first, full, self.capacity - free)
                    self.open[free - each * length].append((first, full))
                if full < many:
                    rest = min(each, int(self.left[length]))
                    if rest:
                        self.put(length, rest, first + full, 1, self.capacity - free)
                        self.open[free - rest * length].append((first + full, 1))
                    if (gone := full + bool(rest)) < many:
                        self.open[free].append((first + gone, many - gone))


def grouped_sizes(counts: np.ndarray, shortest: int, groups: int) -> dict[int, int]:
    """Pieces of every rounded size: lengths from `shortest` on, in groups of equal cardinality, count as their group's longest."""
    lengths = np.arange(len(counts) - 2, shortest - 1, -1)
    up_to = np.cumsum(counts[lengths])
    total = int(up_to[-1]) if len(lengths) else 0
    sizes: dict[int, int] = {}
    for first in range(0, total, max(1, -(-total // groups))):
        size = int(lengths[np.searchsorted(up_to, first, side="right")])
        sizes[size] = sizes.get(size, 0) + min(-(-total // groups), total - first)
    return sizes


def packing_plan(counts: np.ndarray, capacity: int, groupings=(12, 16, 24), small: int = 3, planned: float = 0.95):
    """(number of sequences, runs) for `counts[n]` pieces of every length n up to `capacity`.

    A run places pieces `low` to `high` of one length: `each` side by side from
    token `place`, in consecutive sequences. Lengths of at least
    capacity / `small` are grouped. The best layouts of the rounded sizes are
    used for the share `planned`; best fit puts the other pieces. Of the plans
    for several numbers of groups, the one with the fewest sequences is returned.
    """
    plans, shortest = [], max(1, capacity // small)
    for groups in groupings:
        plan, sizes = _Plan(counts, capacity), grouped_sizes(counts, shortest, groups)
        if sizes:
            layouts, times = best_layouts(np.array(list(sizes)), np.array(list(sizes.values()), dtype=float), capacity)
            plan.layouts([[n for n, k in zip(sizes, layout) for _ in range(k)] for layout in layouts.T],
                         [int(planned * t + 1e-6) for t in times], shortest)
        plan.best_fit()
        plans.append(plan)
    best = min(plans, key=lambda p: p.sequences)
    return best.sequences, best.runs


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: their places in sequences of at most `capacity` tokens.

    Every piece, repeated ones too, gets a place of its own; pieces must have
    from 1 to `capacity` tokens. An empty table stays empty. Other columns stay.
    """
    spark = pieces.sparkSession
    numbered, sums = ranked(pieces, length, capacity)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in sums.collect():  # a row per length at most
        counts[row.value] = row.n
    runs = packing_plan(counts, capacity)[1]
    columns = zip(*runs) if runs else [[]] * 6
    plan = spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(
        columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
        names=["run_length", "low", "high", "sequence", "each", "place"]))
    # The plan has a few thousand rows whatever the data size, so it goes to every task.
    p = numbered.join(F.broadcast(plan), (F.col(length) == F.col("run_length"))
               & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    within = F.col("rank") - F.col("low")
    return p.select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")],
                    (F.col("sequence") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
                    (F.col("place") + within % F.col("each") * F.col(length)).cast("long").alias("offset"))


def cut_documents(docs: DataFrame, path: str, capacity: int, end_id: int,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most `capacity` tokens: doc_id, piece, start, length and ids (unsigned 32-bit bytes).

    A document is its text's ids and `end_id`; a null text counts as empty.
    Only the first piece of a longer document may be shorter than `capacity`.
    """
    def start():
        encode, end = byte_level_encoder(path), np.uint32(end_id).tobytes()
        return lambda texts: [[encode(t or "") + end for t in texts]]

    tokens = with_python_columns(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text",
                                 "ids binary", start)
    n = (F.octet_length("ids") / 4).cast("int")
    pieces = tokens.select("doc_id", "ids", n.alias("n")).select(
        "*", F.explode(F.sequence(F.lit(0), ((F.col("n") - 1) / capacity).cast("int"))).alias("piece"))
    first = (F.col("n") - 1) % capacity + 1
    begin = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, first).otherwise(capacity)
    return pieces.select("doc_id", "piece", begin.cast("long").alias("start"), length.cast("int").alias("length"),
                         F.substring("ids", begin * 4 + 1, length * 4).alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None,
                     capacity: int = 2048) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens, with the ids' checksum."""
    return pack_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer, capacity)


def pack_texts(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of the documents' pieces."""
    pieces = cut_documents(docs, tokenizer or tokenizer_path("byte_bpe_50k.json"), capacity, end_id=0)
    placed = pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)
    return placed.withColumn("length", F.col("length").cast("long"))

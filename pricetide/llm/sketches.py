"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A sketch has a fixed number of bins. In each round every shingle is thrown into
one bin under a new hash, and a bin keeps the first round's smallest value that
reaches it. Large sets fill all bins within a few rounds; after as many rounds
as there are bins, each bin that is still empty takes the smallest value over
all shingles, so every bin fills. Two sets agree in a bin with a probability
equal to their similarity, as closely concentrated as with independent hashes.

Bands of bins make the candidates. Documents with equal shingle sets are
one node from the start. A node is first compared with one leader, the node it
shares most bands with, and what is linked grows into one component. Bands whose
nodes are then still in different components are compared in full, in blocks
that count all common shingles by one matrix product. No link can be missed
within a band, and large groups of copies never expand into rows of pairs.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.columns import with_python_columns
from pricetide.session import staged

ROWS, BANDS = 6, 40  # at a similarity of 0.8, five pairs in a million share no band
BINS = ROWS * BANDS

_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_SEEDS = _random.integers(1, 1 << 63, 2 * BINS, dtype=np.uint64)
_BAND = _random.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * _U(2) + _U(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of `x`."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@functools.lru_cache(maxsize=4)
def _places(size: int) -> np.ndarray:
    return mixed(np.arange(1, size + 1, dtype=np.uint64)) | _U(1)


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the text's words: runs without ASCII white space, A-Z in lower case."""
    data = np.frombuffer(text.encode().translate(_LOWER), dtype=np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    sizes = edges[1::2] - edges[::2]
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    table = _places(1 << int(sizes.max()).bit_length())
    return mixed(np.add.reduceat(_BYTE[data[inside]] * table[place], ends - sizes) + sizes.astype(np.uint64))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `words` words; of a shorter text, its whole sequence."""
    h = word_hashes(text)
    if not len(h):
        return h
    width = min(words, len(h))
    keys = _places(64)[:width] if width <= 64 else _places(1 << width.bit_length())[:width]
    total = np.zeros(len(h) - width + 1, dtype=np.uint64)
    for k in range(width):
        total += h[k:len(h) - width + 1 + k] * keys[k]
    return np.unique(mixed(total + _U(width)))


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The fast similarity sketch of a set that is not empty."""
    out = np.full(bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    done = 0
    while done < bins and out.max() == np.iinfo(np.uint64).max:
        rounds = min(bins - done, max(1, 2 * bins // len(shingles)))
        values = mixed(shingles[None, :] ^ _SEEDS[done:done + rounds, None])
        place = ((values >> _U(32)) * _U(bins)) >> _U(32)
        order = np.arange(done, done + rounds, dtype=np.uint64)[:, None] << _U(54)
        np.minimum.at(out, place.ravel().astype(np.int64), (order | (values * _SEEDS[0] >> _U(10))).ravel())
        done += rounds
    for j in np.flatnonzero(out == np.iinfo(np.uint64).max):
        out[j] = (_U(bins + j) << _U(54)) | (mixed(shingles ^ _SEEDS[bins + j]).min() >> _U(10))
    return out


def describe(docs: DataFrame, words: int) -> DataFrame:
    """doc_id with n_shingles, a 128-bit key of the shingle set (set_a, set_b) and the bands' keys."""
    def start():
        def of(text):
            s = shingle_set(text or "", words)
            if not len(s):
                return 0, None, None, None
            bands = mixed((sketch(s).reshape(BANDS, ROWS) * _BAND).sum(axis=1)).view(np.int64)
            a, b = s.sum(), mixed(s + _U(7)).sum()
            return len(s), int(a.view(np.int64)), int(b.view(np.int64)), bands
        return lambda texts: list(zip(*map(of, texts)))

    return with_python_columns(docs, "text", "n_shingles long, set_a long, set_b long, bands array<long>", start) \
        .select("doc_id", "n_shingles", "set_a", "set_b", "bands")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 * intersection >= percent * union."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a") \
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b") \
        .select("a", "b", F.struct("of_a", "of_b").alias("sets"))

    def start():
        def linked(pair):
            x, y = np.frombuffer(pair["of_a"], np.uint64), np.frombuffer(pair["of_b"], np.uint64)
            union = len(np.union1d(x, y))
            return 100 * (len(x) + len(y) - union) >= percent * union
        return lambda rows: [[linked(r) for r in rows]]

    return with_python_columns(both, "sets", "linked boolean", start).where("linked").select("a", "b")


def merged(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """`labels` (node, root) after joining the roots that `edges` (a, b) connect.

    In each turn every root moves to the neighbour that comes first in a random
    order, or stays; this removes a constant share of them, chains included.
    """
    turn = 0
    edges = staged(edges.where("a != b").distinct(), "edges")
    while not edges.isEmpty():
        turn += 1
        first = lambda c: F.xxhash64(F.col(c), F.lit(turn))
        ways = edges.union(edges.select("b", "a"))
        moves = ways.groupBy("a").agg(F.min_by("b", first("b")).alias("to")) \
            .select("a", F.when(first("to") < first("a"), F.col("to")).otherwise(F.col("a")).alias("to"))
        moves = staged(moves, "moves")
        labels = staged(labels.join(moves, labels.root == moves.a, "left")
                        .select("node", F.coalesce("to", "root").alias("root")), "labels")
        edges = staged(edges.join(moves, "a").select(F.col("to").alias("x"), "b")
                       .join(moves.withColumnRenamed("a", "b"), "b").select(F.col("x").alias("a"), F.col("to").alias("b"))
                       .where("a != b").distinct(), "edges")
    return labels


def unsettled(members: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """Members of bands that are not yet in one component.

    Adds root, a random leader of the band, its number of members, its largest
    component (`main`) and the number of members outside of that (`apart`).
    """
    rooted = members.join(labels, "node")
    order = F.xxhash64("node", F.lit(turn))
    parts = rooted.groupBy("band", "key", "root").agg(
        F.count("*").alias("n"), F.min(order).alias("place"), F.min_by("node", order).alias("node"))
    bands = parts.groupBy("band", "key").agg(
        F.count("*").alias("parts"), F.sum("n").alias("members"), F.max("n").alias("largest"),
        F.max_by("root", F.struct("n", "root")).alias("main"),
        F.min_by(F.struct("node", "root"), "place").alias("leader")).where("parts > 1")
    return rooted.join(bands.withColumn("apart", F.expr("members - largest")).drop("parts", "largest"), ["band", "key"])


def links_within(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of roots that exact links connect, between the sets that ask and the others; a spanning set of them."""
    roots = table["root"].to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # only these can lie in an intersection
    column = (np.cumsum(shared) - 1)[number]
    owner, column = owner[shared[number]], column[shared[number]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    names, inverse = np.unique(roots, return_inverse=True)
    asks = table["asks"].to_numpy()
    asking, asked = np.flatnonzero(asks), np.flatnonzero(~asks)
    common = np.zeros((len(asking), len(asked)), dtype=np.float32)
    for start in range(0, int(shared.sum()) if common.size else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        common += holds[asking] @ holds[asked].T
    linked = 100 * common >= percent * (sizes[asking, None] + sizes[None, asked] - common)
    component, edges = inverse.copy(), []
    for x, y in zip(*np.nonzero(linked & (inverse[asking, None] != inverse[None, asked]))):
        x, y = asking[x], asked[y]
        if component[x] != component[y]:
            edges.append((names[inverse[x]], names[inverse[y]]))
            component[component == component[y]] = component[x]
    return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()), "b": pa.array([e[1] for e in edges], pa.int64())})


def compared_in_blocks(split: DataFrame, sets: DataFrame, percent: int, block: int = 256) -> DataFrame:
    """Links (a, b) between roots from comparing the members of every band.

    Members of a band's largest component are linked already, so only the
    others ask, and they ask all members. Both are dealt into blocks of about
    `block` nodes, and a task gets one of each: no task holds a whole large
    band, no pair becomes a row, and the largest component is copied only as
    often as there are blocks of askers.
    """
    own = lambda count: F.pmod(F.xxhash64("node"), F.ceil(F.col(count) / block)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / block).cast("int") - 1))
    columns = "band", "key", "node", "root"
    asked = split.select(*columns, F.lit(False).alias("asks"), own("members").alias("j"), every("apart").alias("i"))
    askers = split.where("root != main").select(*columns, F.lit(True).alias("asks"), own("apart").alias("i"),
                                                every("members").alias("j"))
    dealt = asked.unionByName(askers).join(sets, "node")
    return dealt.groupBy("band", "key", "i", "j").applyInArrow(lambda t: links_within(t, percent), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the linked documents) and kept, per row of `docs`.

    Texts without words are linked with nothing, but share the result of equal
    ids. Rows that repeat a doc_id count as one document with several texts. A
    row without doc_id takes part; it is the component's representative only
    where no member has an id.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = staged(describe(docs, words), "sketches")
    classes = staged(described.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
        .where("node IS NOT NULL"), "classes")
    buckets = classes.select("node", "size", F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x != y")
    members = staged(buckets.join(shared.select("band", "key"), ["band", "key"]), "band-members")
    nodes = members.select("node").distinct()

    def start():
        return lambda texts: [[shingle_set(t or "", words).tobytes() for t in texts]]

    sets = with_python_columns(docs.join(nodes, docs.doc_id == nodes.node, "left_semi"), "text",
                               "shingles binary", start).select(F.col("doc_id").alias("node"), "shingles")
    sets = staged(sets, "shingle-sets")
    labels = staged(nodes.select("node", F.col("node").alias("root")), "labels")

    roots = lambda c: labels.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
    for turn in (0, 1):
        split = unsettled(members, labels, turn)
        pairs = split.where(F.col("root") != F.col("leader.root")).groupBy("node", F.col("leader.node").alias("b")) \
            .agg(F.count("*").alias("n")).groupBy("node").agg(F.max_by("b", "n").alias("b"))
        found = similar(staged(pairs.select(F.col("node").alias("a"), "b"), "pairs"), sets, percent)
        labels = merged(labels, found.join(roots("a"), "a").join(roots("b"), "b")
                        .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    labels = merged(labels, compared_in_blocks(unsettled(members, labels, turn + 1), sets, percent))
    smallest = labels.groupBy("root").agg(F.min("node").alias("component_id"))
    of_class = classes.select("set_a", "set_b", "node").join(labels.join(smallest, "root"), "node", "left") \
        .select("set_a", "set_b", F.coalesce("component_id", "node").alias("component_id"))
    return described.drop("bands").join(of_class, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), words=2, percent=80)

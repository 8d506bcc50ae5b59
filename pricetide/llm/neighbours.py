"""Exact nearest neighbours by comparing every query with the whole table.

Queries and rows are dealt into tiles, and every tile of queries meets every
tile of rows in a matrix product in single precision. What lies within its
rounding error of the best is ranked by the cosine in double precision, so no
true neighbour is lost, however large the table or however alike its vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.session import staged

# A table is cut into about so many tiles, of at least so many rows and at most so many vector components.
TILES, TILE_ROWS, TILE_COMPONENTS = 48, 1024, 1 << 22
# Numbers held at once while two tiles are compared.
HELD = 1 << 22


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def tiles(rows: int, width: int) -> int:
    """Number of tiles for so many vectors."""
    size = max(TILE_ROWS, min(-(-rows // TILES), TILE_COMPONENTS // max(1, width)))
    return max(1, -(-rows // size))


def _dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row products, summed in the order of the components: equal pairs have equal sums wherever they lie."""
    out = np.zeros(len(a))
    for x, y in zip(a.T, b.T):
        out += x * y
    return out


def _first(found: list[np.ndarray], keep: int) -> list[np.ndarray]:
    """The `keep` best of every query, ties by id; `found` has query, score, id and node."""
    order = np.lexsort((found[2], -found[1], found[0]))
    query, *rest = (column[order] for column in found)
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return [column[place < keep] for column in (query, *rest)]


def _compare(table: pa.Table, keep: int) -> pa.Table:
    """The `keep` nearest rows of every query within one pair of tiles."""
    asking = table["asking"].to_numpy()
    nodes, ids = table["node"].to_numpy(), table["id"].to_numpy()
    exact = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(nodes), -1)
    unit = exact / np.abs(exact).max(axis=1, keepdims=True)
    unit = (unit / np.linalg.norm(unit, axis=1, keepdims=True)).astype(np.float32)
    length = np.sqrt(_dots(exact, exact))
    queries, rows = np.flatnonzero(asking), np.flatnonzero(~asking)
    columns, error = np.ascontiguousarray(unit[rows].T), (exact.shape[1] + 4) * 2.0 ** -23
    done = [[np.zeros(0, dtype=t) for t in (np.int64, np.float64, np.int64, np.int64)]]
    step, pairs = max(1, HELD // max(1, len(rows))), max(1, HELD // max(1, exact.shape[1]))
    for at in range(0, len(queries) if len(rows) else 0, step):
        part = queries[at:at + step]
        scores = unit[part] @ columns
        least = np.partition(scores, -keep, axis=1)[:, -keep] if len(rows) > keep else np.full(len(part), -2.0)
        close = np.flatnonzero(scores >= (least - 2 * error).astype(np.float32)[:, None])
        best = done[0]
        for begin in range(0, len(close), pairs):
            q, r = np.divmod(close[begin:begin + pairs], len(rows))
            q, r = part[q], rows[r]
            score = _dots(exact[q], exact[r]) / length[q] / length[r]
            best = _first([np.concatenate(c) for c in zip(best, (nodes[q], score, ids[r], nodes[r]))], keep)
        done.append(best)
    return pa.table(dict(zip(("query", "score", "id", "node"), map(np.concatenate, zip(*done)))))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: the `k` nearest rows of every row that `queries` selects.

    Nearness is the cosine in double precision; ties go to the smaller vec_id,
    and a row never finds its own id. Vectors that are null, zero or not finite,
    those of another length than most, and rows without vec_id take no part.
    Equal vectors are searched for once, so a vector that many rows share costs
    no more than another; its smallest ids answer for it.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("asks")) \
        .where(F.col("id").isNotNull() & usable(F.col("vector")))
    most = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")) \
        .orderBy(F.desc("n"), "width").first()
    width, n, n_asking = most or (0, 0, 0)
    rows = rows.where(F.size("vector") == width).distinct()
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    least = rows.withColumn("n", first).where(F.col("n") <= k + 1)
    classes = least.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")) \
        .withColumn("node", F.xxhash64("vector", F.col("ids")[0]))
    asking = rows.where("asks").select(F.col("id").alias("query_id"), "vector")
    classes = staged(classes.join(asking.select("vector").distinct().withColumn("asks", F.lit(True)), "vector", "left")
                     .withColumn("asks", F.coalesce("asks", F.lit(False))), "vectors")

    across, down = tiles(n, width), tiles(n_asking, width)
    own = lambda count: F.pmod("node", F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    columns = "node", F.col("ids")[0].alias("id"), "vector"
    dealt = classes.select(own(across).alias("across"), every(down).alias("down"), F.lit(False).alias("asking"), *columns) \
        .union(classes.where("asks").select(every(across), own(down), F.lit(True), *columns))
    # One of the k + 1 nearest may be the query itself.
    pairs = dealt.groupBy("across", "down").applyInArrow(
        lambda table: _compare(table, k + 1), "query long, score double, id long, node long")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    pairs = pairs.withColumn("n", best).where(F.col("n") <= k + 1).select("query", "node", "score")

    pairs = pairs.join(classes.select("node", "ids"), "node").join(
        classes.where("asks").select(F.col("node").alias("query"), F.col("vector").alias("asked")), "query")
    found = asking.join(pairs, asking.vector == pairs.asked).select("query_id", "score", F.explode("ids").alias("vec_id")) \
        .where("vec_id != query_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding among all others."""
    return nearest(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)

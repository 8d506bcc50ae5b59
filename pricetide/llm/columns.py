"""Columns computed by Python functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pricetide.session import staged


def with_python_columns(df: DataFrame, source: str, added: str, start: Callable[[], Callable[[list], Sequence[list]]],
                        slice_size: int = 4_000_000) -> DataFrame:
    """`df` with the columns `added` (a schema text) computed from column `source`.

    `start` runs once per task and returns a function from a list of values to
    one list per added column. Values come in slices of about `slice_size`
    characters or bytes, which bounds the function's memory whatever the row
    sizes. Added columns replace columns of the same name.
    """
    new = T._parse_datatype_string(added)
    kept = [c for c in df.columns if c not in new.names]
    schema = T.StructType([df.schema[c] for c in kept] + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or start()
            values = batch.column(batch.schema.names.index(source))
            mean = max(1, values.nbytes // max(1, len(values)))
            step = max(1, slice_size // mean)
            for at in range(0, len(values), step):
                part = batch.slice(at, step)
                found = compute(values.slice(at, step).to_pylist())
                columns = [part.column(part.schema.names.index(c)) for c in kept]
                columns = [c.cast(f.type) if c.type != f.type else c for c, f in zip(columns, arrow)]
                columns += [pa.array(v, type=f.type) for v, f in zip(found, list(arrow)[len(kept):], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.select(*dict.fromkeys([*kept, source])).mapInArrow(run, schema)


def ranked(df: DataFrame, by: str, largest: int) -> tuple[DataFrame, DataFrame]:
    """(`df` with `rank`, counts): rows numbered from 0 among those of equal `by`, in the order they lie in.

    `by` holds whole numbers up to `largest`. No value's rows meet in one task:
    tasks number their own rows, and the counts of earlier tasks are added. The
    counts have a row per value: `value`, `n`.
    """
    def start():
        task, seen = TaskContext.get().partitionId(), [0] * (largest + 1)

        def number(values):
            out = []
            for v in values:
                out.append(seen[v])
                seen[v] += 1
            return [[task] * len(values), out]
        return number

    numbered = staged(with_python_columns(df, by, "task int, nth long", start), "numbered-rows")
    by_task = numbered.groupBy("task", F.col(by).alias("value")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("value").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(by_task.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))), "row-numbers")
    earlier = starts.select(F.col("task").alias("of_task"), "value", "earlier")
    out = numbered.join(earlier, (F.col("task") == F.col("of_task")) & (F.col(by) == F.col("value")))
    return (out.withColumn("rank", F.col("nth") + F.col("earlier")).select(*df.columns, "rank"),
            starts.groupBy("value").agg(F.sum("n").alias("n")))


def integer_vectors(df: DataFrame, vector: str, scale: float) -> tuple[DataFrame, int]:
    """(`df` with `x`, width): the components times `scale`, rounded down to whole numbers.

    Vectors that are null or hold a null or non-finite component are left out,
    and so are those of another length than most (of equally common lengths,
    the shorter counts).
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = df.where(F.coalesce(finite, F.lit(False)))
    width = F.size(vector)
    most = rows.groupBy(width.alias("width")).count().orderBy(F.desc("count"), "width").first()
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return rows.where(width == (most.width if most else 0)).withColumn("x", whole), most.width if most else 0


def list_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of lists of equal length as a matrix with a row per list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

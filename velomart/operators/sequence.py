"""Neighbours in a sorted sequence per key, without gathering a key into one task.

``Window.partitionBy(key)`` sends every row of a key to one task; a key that holds a
third of all rows then becomes one enormous task.  ``with_neighbors`` instead
range-partitions on (key, order) -- a large key is spread over many partitions --,
shifts values inside each sorted partition with pandas, and stitches the partition
edges with the first and last row of every partition (two rows per partition, collected
to the driver and shipped to the tasks).
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.session import enable_checkpoints


def with_neighbors(df: DataFrame, key, order, cols, num_partitions: int | None = None) -> DataFrame:
    """Add ``_prev_<c>``/``_next_<c>`` for each column c of the row before/after in (key, order).

    Also adds booleans ``_has_prev`` and ``_has_next`` (a neighbour with the same key
    exists).  ``order`` should make the order within a key total.
    """
    spark = df.sparkSession
    key = [key] if isinstance(key, str) else list(key)
    order = [order] if isinstance(order, str) else list(order)
    cols = list(cols)
    enable_checkpoints(spark)
    spec = [F.col(c).asc_nulls_first() for c in [*key, *order]]
    ranged = (df.repartitionByRange(num_partitions, *spec) if num_partitions
              else df.repartitionByRange(*spec)).sortWithinPartitions(*spec).checkpoint(eager=True)
    edge_cols = list(dict.fromkeys([*key, *cols]))
    numbered = ranged.withColumns({"_part": F.spark_partition_id(), "_i": F.monotonically_increasing_id()})
    edges = numbered.groupBy("_part").agg(
        F.min_by(F.struct(*edge_cols), "_i").alias("first"), F.max_by(F.struct(*edge_cols), "_i").alias("last"))
    bounds = {r["_part"]: (r["first"].asDict(), r["last"].asDict()) for r in edges.collect()}
    filled = sorted(bounds)
    prev_edge = {p: bounds[filled[i - 1]][1] for i, p in enumerate(filled) if i > 0}
    next_edge = {p: bounds[filled[i + 1]][0] for i, p in enumerate(filled) if i + 1 < len(filled)}

    extra = []
    for c in cols:
        t = df.schema[c].dataType
        extra += [T.StructField(f"_prev_{c}", t), T.StructField(f"_next_{c}", t)]
    extra += [T.StructField("_has_prev", T.BooleanType()), T.StructField("_has_next", T.BooleanType())]
    out_schema = T.StructType(list(df.schema.fields) + extra)

    null = "\x00null"   # stands for a NULL key value, so NULL keys compare equal to each other

    def key_frame(pdf):
        return pdf[key].astype(object).where(pdf[key].notna(), null)

    def row_of(pdf, i):
        return {c: (None if pd.isna(pdf[c].iloc[i]) else pdf[c].iloc[i]) for c in edge_cols}

    def finish(pdf, before, after):
        keys = key_frame(pdf)
        prev_keys, next_keys = keys.shift(1), keys.shift(-1)
        if before is not None:
            prev_keys.iloc[0] = [null if before[k] is None else before[k] for k in key]
        if after is not None:
            next_keys.iloc[-1] = [null if after[k] is None else after[k] for k in key]
        same_prev = (keys == prev_keys).all(axis=1)
        same_next = (keys == next_keys).all(axis=1)
        out = pdf.copy()
        for c in cols:
            p, n = pdf[c].astype(object).shift(1), pdf[c].astype(object).shift(-1)
            if before is not None:
                p.iloc[0] = before[c]
            if after is not None:
                n.iloc[-1] = after[c]
            out[f"_prev_{c}"] = p.where(same_prev, None)
            out[f"_next_{c}"] = n.where(same_next, None)
        out["_has_prev"] = same_prev.values
        out["_has_next"] = same_next.values
        return out

    def shift(batches):
        # Batches of one sorted partition arrive in order; each is finished once the first
        # row of the following batch (or the next partition's first row) is known.
        part = TaskContext.get().partitionId()
        before, pending = prev_edge.get(part), None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if pending is not None:
                yield finish(pending, before, row_of(pdf, 0))
                before = row_of(pending, len(pending) - 1)
            pending = pdf.reset_index(drop=True)
        if pending is not None:
            yield finish(pending, before, next_edge.get(part))

    return ranged.mapInPandas(shift, out_schema)

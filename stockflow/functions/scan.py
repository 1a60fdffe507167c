"""Running totals that stay parallel when one key holds much of the data.

A window ``partitionBy(key).orderBy(...)`` runs a whole key in one task. Here
each key is cut into ordered chunks: chunk totals are summed per chunk (a
normal aggregation), their running offsets are taken over the short list of
chunk totals, and the running sum inside each chunk is added to its offset.
Any column that never decreases along the order can serve as the chunk, such
as a due date or a bucket of a cumulative position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    chunks: Sequence[str],
    order: Sequence[Column | str],
    value: str | Sequence[str],
    out: str | Sequence[str],
) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``value`` per ``keys``.

    Rows are ordered by ``chunks`` and then ``order``; ``chunks`` must be a
    prefix of the full order. Several value columns may be summed at once.
    Sums are exact for decimal values.
    """
    keys, chunks = list(keys), list(chunks)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    part = keys + chunks
    totals = df.groupBy(*part).agg(*[F.sum(v).alias(f"_total_{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*keys).orderBy(*chunks).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, *[F.coalesce(F.sum(f"_total_{i}").over(before), F.lit(0)).alias(f"_offset_{i}") for i in range(len(values))]
    )
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    result = df.join(offsets, part)
    for i, (v, o) in enumerate(zip(values, outs)):
        result = result.withColumn(o, F.col(f"_offset_{i}") + F.sum(v).over(inside))
    return result.drop(*[f"_offset_{i}" for i in range(len(values))])

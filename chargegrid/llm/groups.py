"""Comparing all rows of a group with each other, for groups of any size.

A group is cut into blocks and each pair of blocks is a unit of work, so a
task holds two blocks at most. Units travel through Spark as sorted rows; the
Python side takes them as Arrow tables of whole units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.session import map_in_arrow

UNIT = ("_low", "_high")
#: A group's rows and its size meet in so many places, lest one task join all of a large group.
SALTS = 8
#: Rows handed to a function at once, if units are smaller.
CHUNK_ROWS = 20_000
#: Rows of a few numbers each that are broadcast at most (some 16 MB).
BROADCAST_ROWS = 500_000


def comparison_units(rows: DataFrame, group: str, member: str, weight: Column, limit: int) -> DataFrame:
    """Copies of ``rows`` such that any two rows of a ``group`` meet in a unit.

    A unit is a value of ``group``, ``_low`` and ``_high``, the numbers of its
    one or two blocks; blocks weigh about ``limit`` at most. Rows are dealt to
    their block, ``_own``, by a hash of ``member``. Groups of a single row are left out.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(member, F.lit(1)), F.lit(SALTS)).cast("int"))
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_weight"))
    sizes = sizes.where("_n > 1").select(
        "_group",
        F.ceil(F.col("_weight") / limit).alias("_blocks"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt_of"),
    )
    met = salted.join(sizes, (F.col(group) == F.col("_group")) & (F.col("_salt") == F.col("_salt_of")))
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    dealt = met.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.select(
        *rows.columns, "_own", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high")
    )


def over_units(rows: DataFrame, group: str, order: str, function: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to whole units, many at once.

    It gets a table sorted by unit and ``order``, and the first row of each
    unit with the number of rows at the end.
    """
    keys = [group, *UNIT]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches, keys):
            yield from function(table, _starts(table, keys)).to_batches()

    return map_in_arrow(rows.repartition(*keys).sortWithinPartitions(*keys, order), apply, schema)


def whole_units(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = CHUNK_ROWS) -> Iterator[pa.Table]:
    """Join and cut sorted batches so that rows of equal ``keys`` stay together."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            table = pa.Table.from_batches(held)
            last = int(_starts(table, keys)[-2])
            if last:
                yield table.slice(0, last).combine_chunks()
            held = table.slice(last).combine_chunks().to_batches()
            n = sum(part.num_rows for part in held)
    if n:
        yield pa.Table.from_batches(held).combine_chunks()


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        column = table[key].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def small_side(df: DataFrame) -> DataFrame:
    """``df``, a stored table of a few numbers a row, broadcast if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give rows ``a`` and ``b``, pair by pair, and all that share their labels, the smallest one."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        parents = np.arange(len(labels))
        np.minimum.at(parents, labels[a], low)
        np.minimum.at(parents, labels[b], low)
        while (further := parents[parents] < parents).any():
            parents[further] = parents[parents][further]
        labels = parents[labels]
        open_ = labels[a] != labels[b]
        a, b = a[open_], b[open_]
    return labels

"""Generic relational building blocks: latest-per-key, merges, unions, counts.

Each returns a lazy DataFrame. Top-1-per-group uses ``row_number`` filtered to
1, which Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so
only each partition's local winners cross the network.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Configuration tables are broadcast only below this many rows; above it the
# join falls back to whatever the planner and adaptive execution choose.
BROADCAST_ROW_LIMIT = 100_000

# Size checks already made, by DataFrame object: a job that joins the same
# configuration DataFrame several times counts it once. A new read (a new
# job) is checked afresh, so a table that grew is never broadcast on an old
# answer.
_SIZE_CHECKS: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a small configuration table for broadcast after checking its size.

    The count runs on the configuration table only, never on ledger data. A
    table over the limit is returned unmarked, so the planner keeps the
    shuffle join and the executors never receive an oversized hash table.
    """
    checks = _SIZE_CHECKS.setdefault(df, {})
    if max_rows not in checks:
        checks[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if checks[max_rows] else df


def named_by_source(table: DataFrame, column: str, names: dict[str, str]) -> DataFrame:
    """A configuration table whose ``column`` holds sources instead of the names that it knows them by.

    ``names`` maps source to name. Sources that share a name each get its rows.
    """
    if all(source == name for source, name in names.items()):
        return table
    pairs = table.sparkSession.createDataFrame([(n, s) for s, n in names.items()], f"`{column}` string, _source string")
    joined = table.join(pairs, column)
    return joined.withColumn(column, F.col("_source")).select(*table.columns)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "_rank",
) -> DataFrame:
    """One row per key: the first row in ``order`` (give a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def union_padded(*dfs: DataFrame) -> DataFrame:
    """Union by column name; columns missing on one side become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_strict(*dfs: DataFrame) -> DataFrame:
    """Union by column name; differing column sets are an error."""
    names = [sorted(d.columns) for d in dfs]
    if any(n != names[0] for n in names):
        raise ValueError(f"union of differing column sets: {names}")
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join_key(key: Column, spread: Sequence[str], prefix: str = "\u0000") -> Column:
    """Join key that sends rows without a key to many partitions, not one.

    A left join on a key that is often NULL hashes every NULL row to the same
    shuffle partition. Replacing NULL with a value that cannot match (it
    starts with a control character no id contains) and that varies with the
    row spreads those rows out while leaving the join result unchanged.
    """
    filler = F.concat(F.lit(prefix), F.xxhash64(*[F.col(c) for c in spread]).cast("string"))
    return F.coalesce(key, filler)

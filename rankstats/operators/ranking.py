"""Ranking: global top k, top k per group, row indexes and total orders.

Every ranking breaks ties on the key, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.sources.storage import materialize

#: Groups that keys are counted in before they are counted themselves.
GROUPS = 1 << 16


def by_count_then_key(measure: str = "count", key: str | Sequence[str] = "word") -> list[Column]:
    """Sort order: ``measure`` descending, then the key columns ascending, nulls first."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(measure).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``.

    ``orderBy`` directly followed by ``limit`` plans as ``TakeOrderedAndProject``: each task keeps
    its own best ``k`` and only those are merged, so no full sort or single-task shuffle happens.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return df.orderBy(*order).limit(k)


def top_k_by_count(df: DataFrame, k: int, key: str = "word", measure: str = "count") -> DataFrame:
    """The ``k`` rows with the highest ``measure``, ties by ``key`` ascending."""
    return top_k(df, k, by_count_then_key(measure, key))


def top_k_frequent(rows: DataFrame, k: int, key: str, work_path: str) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their ``count``, ties by ``key`` ascending.

    Where most keys are rare, counting each of them shuffles nearly all rows. So rows are first counted in groups of
    keys with the same hash, and then only the keys of the largest groups one by one: no key can have more rows than
    its group. If a smaller group could still hold one of the first ``k``, the keys of all such groups are counted.
    """
    grouped = rows.select(key, F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("_group"))
    sizes = materialize(grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("_size")), f"{work_path}/groups")

    def best_of_groups(least: int) -> DataFrame:
        # There are at most GROUPS rows to broadcast.
        large = F.broadcast(sizes.filter(F.col("_size") >= least))
        return top_k_by_count(grouped.join(large, "_group", "left_semi").groupBy(key).count(), k, key)

    least = top_k(sizes, 10 * k, [F.col("_size").desc()]).agg(F.min("_size")).first()[0] or 0
    found = materialize(best_of_groups(least), f"{work_path}/found")
    n, last = found.agg(F.count(F.lit(1)), F.min("count")).first()
    if n == k and last >= least:
        return top_k_by_count(found, k, key)
    return best_of_groups(last if n == k else 0)


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    k: int,
    order: Sequence[Column],
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 under ``rank``.

    A ``row_number`` filter is planned with a window group limit on both sides of the shuffle,
    so each task ships at most ``k`` rows per group and a huge group does not reach one reducer
    whole.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (
        df.withColumn(rank, F.row_number().over(w).cast("int"))
        .filter(F.col(rank) <= k)
    )


def index_small(df: DataFrame, order: Sequence[Column], name: str = "idx") -> DataFrame:
    """Number the rows of a bounded result 0, 1, 2, ... in ``order``.

    This moves all rows into one task, so it is for reports whose size is bounded by a limit or by
    the catalog; use ``dense_index`` for tables that grow with the data.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))


def ranged_positions(
    df: DataFrame, order: Sequence[Column | str], name: str, work_path: str
) -> tuple[DataFrame, int]:
    """Number all rows 0, 1, 2, ... in ``order`` without a single-task window; also count them.

    The rows are range-partitioned on the order (every range holds rows that sort before those
    of the next range, and equal keys share a range) and written once with their range number.
    The per-range row counts, one small row per range, give each range's offset; a row's index
    is its range's offset plus its position inside the range. Rows that tie on the whole order
    get consecutive indexes in an unspecified order. Returns the indexed rows and the row count.
    """
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    ranged = materialize(
        df.repartitionByRange(*cols).withColumn("_range", F.spark_partition_id()), work_path
    )
    sizes = sorted(
        (r["_range"], r["n"]) for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = [], 0
    for rng, n in sizes:
        offsets.append((rng, total))
        total += n
    # One row per range, so always small enough to broadcast.
    starts = df.sparkSession.createDataFrame(offsets, "_range int, _start long")
    inside = Window.partitionBy("_range").orderBy(*cols)
    indexed = (
        ranged.withColumn("_place", F.row_number().over(inside))
        .join(F.broadcast(starts), "_range")
        .withColumn(name, (F.col("_start") + F.col("_place") - 1).cast("long"))
        .drop("_range", "_place", "_start")
    )
    return indexed, total


def dense_index(
    df: DataFrame, order: Sequence[Column | str], name: str, work_path: str
) -> DataFrame:
    """Number all rows 0, 1, 2, ... in ``order``; see ``ranged_positions``."""
    return ranged_positions(df, order, name, work_path)[0]

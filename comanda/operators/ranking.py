"""Distributed ordinal positions and running maxima over a total order.

A window without ``PARTITION BY`` pulls every row into one task.  These
helpers give the same answers with the work spread over range partitions:

1. ``repartitionByRange`` splits the rows into ``n`` contiguous key ranges of
   similar size (sampled boundaries, so a hot value does not pile up).
2. Each task sorts its range; ``monotonically_increasing_id`` then encodes
   (range index, position inside the range).
3. One tiny aggregate per range (row count or maximum) is turned into a
   prefix over the ranges; that table has at most ``n`` rows, a proven size
   bound, so it is broadcast back.

The numbered rows are written once to the shared folder and read back, so
every consumer sees the same range indices whatever order the input rows
arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.snapshots import materialize

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, order: list[Column], parts: int | None) -> DataFrame:
    """The rows with their range index and position inside the range.

    The result is written once to the shared folder and read back: the
    range boundaries come from sampling, and an input that itself comes out
    of a shuffle need not arrive in the same order twice, so every consumer
    must read the same numbered copy.
    """
    ranged = df.repartitionByRange(_parts(df, parts), *order).sortWithinPartitions(*order)
    rid = F.monotonically_increasing_id()
    numbered = ranged.withColumn("_rid", rid).select(
        "*",
        F.shiftright(F.col("_rid"), _LOCAL_BITS).alias("_range"),
        (F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK))).alias("_local"),
    ).drop("_rid")
    return materialize(numbered, "comanda", "ranked")


def global_position(df: DataFrame, order: list[Column], name: str = "_pos", parts: int | None = None) -> DataFrame:
    """Add the 0-based position of every row in the total order ``order``
    (which must be unique for positions to be deterministic)."""
    ranged = _ranged(df, order, parts)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = ranged.join(F.broadcast(offsets), "_range")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint")).drop(
        "_range", "_local", "_off"
    )


def position_within(
    df: DataFrame, groups: list[str], order: list[str], name: str = "_pos", parts: int | None = None
) -> DataFrame:
    """0-based position of each row inside its group, by ``order``; a group
    holding a third of all rows is still ranked by many tasks."""
    counted = running_within(df, groups, order, {name: (F.lit(1), "sum")}, parts)
    return counted.withColumn(name, (F.col(name) - 1).cast("bigint"))


def running_max_before(
    df: DataFrame, value: str, order: list[Column], name: str, parts: int | None = None
) -> DataFrame:
    """Add the maximum of ``value`` over all rows strictly before each row in
    the total order ``order`` (NULL for the first row)."""
    ranged = _ranged(df, order, parts)
    inside = Window.partitionBy("_range").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_inside", F.max(value).over(inside))
    maxima = ranged.groupBy("_range").agg(F.max(value).alias("_m"))
    w = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select("_range", F.max("_m").over(w).alias("_prior"))
    out = local.join(F.broadcast(prior), "_range")
    best = F.greatest(F.col("_inside"), F.col("_prior"))
    return out.withColumn(name, best).drop("_range", "_local", "_inside", "_prior")


def next_within(
    df: DataFrame, groups: list[str], order: list[str], values: list[str], parts: int | None = None
) -> DataFrame:
    """Add ``_next_<v>`` for each column in ``values``: the value of the next
    row of the same group in ``order`` (NULL for a group's last row).

    Rows are range-partitioned by ``groups + order``, so a group holding a
    third of all rows spans many partitions.  Only the last row of a range can
    have its next row elsewhere, namely first in the following range, so one
    row per range is broadcast.
    """
    cols = [F.col(c).asc_nulls_first() for c in groups + order]
    ranked = _ranged(df, cols, parts)
    piece = Window.partitionBy("_range", *groups).orderBy("_local")
    local = ranked.select(
        "*",
        F.lead("_local").over(piece).isNotNull().alias("_has_next"),
        *[F.lead(v).over(piece).alias(f"_in_{v}") for v in values],
    )
    firsts = ranked.where("_local = 0").select(
        "_range", F.struct(*groups).alias("_group"), F.struct(*values).alias("_first")
    )
    ranges = Window.orderBy("_range")
    following = firsts.select(
        "_range", F.lead("_group").over(ranges).alias("_group"), F.lead("_first").over(ranges).alias("_first")
    )
    joined = local.join(F.broadcast(following), "_range", "left")
    goes_on = F.struct(*groups).eqNullSafe(F.col("_group"))
    nexts = [
        F.when(F.col("_has_next"), F.col(f"_in_{v}")).when(goes_on, F.col(f"_first.{v}")).alias(f"_next_{v}")
        for v in values
    ]
    return joined.select(*df.columns, *nexts)


def running_within(
    df: DataFrame,
    groups: list[str],
    order: list[str],
    aggs: dict[str, tuple[Column, str]],
    parts: int | None = None,
) -> DataFrame:
    """Add running aggregates within each group, in ``order``, up to and
    including each row: ``aggs`` maps an output name to ``(value, "sum")``
    or ``(value, "max")`` (a max over structs picks the greatest struct).

    As in ``next_within``, rows are range-partitioned so a huge group spans
    many tasks.  Only the last group of a range can go on in the next one, so
    what is carried over is one row per range, and is broadcast.
    """
    cols = [F.col(c).asc_nulls_first() for c in groups + order]
    staged = df.select("*", *[value.alias(f"_v_{name}") for name, (value, _) in aggs.items()])
    ranked = _ranged(staged, cols, parts)
    fn = {"sum": F.sum, "max": F.max}
    piece = Window.partitionBy("_range", *groups).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    local = ranked.select(
        "*", *[fn[kind](f"_v_{name}").over(piece).alias(f"_run_{name}") for name, (_, kind) in aggs.items()]
    )
    group = F.struct(*groups)
    ends = ranked.groupBy("_range").agg(F.max("_local").alias("_local"))
    last_groups = ranked.join(F.broadcast(ends), ["_range", "_local"]).select("_range", group.alias("_group"))
    totals = (
        ranked.join(F.broadcast(last_groups), "_range")
        .where(group.eqNullSafe(F.col("_group")))
        .groupBy("_range", "_group")
        .agg(*[fn[kind](f"_v_{name}").alias(f"_tot_{name}") for name, (_, kind) in aggs.items()])
    )
    so_far = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    carry = totals.select(
        F.lead("_range").over(Window.orderBy("_range")).alias("_range"),
        "_group",
        *[fn[kind](f"_tot_{name}").over(so_far).alias(f"_carry_{name}") for name, (_, kind) in aggs.items()],
    ).where("_range is not null")
    joined = local.join(F.broadcast(carry), "_range", "left")
    goes_on = group.eqNullSafe(F.col("_group"))
    outs = []
    for name, (_, kind) in aggs.items():
        run, prev = F.col(f"_run_{name}"), F.when(goes_on, F.col(f"_carry_{name}"))
        if kind == "sum":
            total = F.when(run.isNull() & prev.isNull(), F.lit(None)).otherwise(
                F.coalesce(run, F.lit(0)) + F.coalesce(prev, F.lit(0))
            )
        else:
            total = F.greatest(run, prev)
        outs.append(total.alias(name))
    return joined.select(*df.columns, *outs)

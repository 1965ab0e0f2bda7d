"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.sources.snapshots import materialize


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where(F.col("u") > F.col("v")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; component is the smallest id reachable.

    Each round first joins every node's larger neighbours to its smallest one,
    then its smaller neighbours, until only stars are left. A round costs a few
    shuffles of the links, which never grow in number, and is stored, so a lost
    executor repeats one round at most. Links with a null end are ignored.
    """
    a, b = F.col("a"), F.col("b")
    now = materialize(_distinct_links(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                                 .where(a.isNotNull() & b.isNotNull())), "links")
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = _distinct_links(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")))
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            low.select("u", F.col("low").alias("v")))
        now = materialize(_distinct_links(small), "links")
        last, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == last:
            break
    roots = now.select(F.col("v").alias("id")).distinct()
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches by the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = np.minimum(new, new[new])
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new

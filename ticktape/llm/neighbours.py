"""Places and next rows in a global order, without sorting everything in one task."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktape.llm.tables import stored

#: Keys drawn for each slab; more make slabs more even.
KEYS_PER_SLAB = 16


def slab_cuts(rows: DataFrame, key: str) -> list:
    """Existing keys that cut the order of ``key`` into even slabs, from a bounded sample."""
    slabs = 3 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(F.col(key).alias("k"))
    drawn = sorted(r.k for r in keys.orderBy(F.xxhash64("k")).limit(slabs * KEYS_PER_SLAB).collect())
    return sorted(set(drawn[KEYS_PER_SLAB::KEYS_PER_SLAB]))


def with_next(rows: DataFrame, key: str, carry: list[str], wrap: bool = False) -> DataFrame:
    """Add ``next``: a struct of the ``carry`` columns of the row that follows in order of ``key``.

    The order is cut into slabs at existing keys (a bounded sample, which only places the
    cuts). The row at each cut also visits the slab before it, so every row finds its
    successor within its slab. With ``wrap`` the last row is followed by the first;
    otherwise its ``next`` is NULL. Keys must not be NULL; rows with equal keys follow each
    other in order of the carried columns.
    """
    low = rows.agg(F.min(key).alias("k")).first().k
    cuts = [k for k in slab_cuts(rows, key) if k != low]
    visits = set(cuts)

    @F.pandas_udf("array<int>")
    def places(values: pd.Series) -> pd.Series:
        """The row's slab, then as -1 - slab those that it only visits."""
        out = []
        for v in values:
            slab = bisect_right(cuts, v)
            out.append([slab, *([-slab] if v in visits else []), *([-1 - len(cuts)] if wrap and v == low else [])])
        return pd.Series(out)

    placed = (rows.withColumn("_place", F.explode(places(key)))
              .withColumn("_guest", F.col("_place") < 0)
              .withColumn("_slab", F.when(F.col("_guest"), -1 - F.col("_place")).otherwise(F.col("_place"))))
    order = Window.partitionBy("_slab").orderBy("_guest", key, *carry)
    return (placed.withColumn("next", F.lead(F.struct(*carry)).over(order))
            .where(~F.col("_guest")).drop("_place", "_guest", "_slab"))


def with_places(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order`` within ``tree``) and ``n``, the rows of the tree.

    ``rows`` should be a stored table with a non-NULL ``tree``. A tree may reach over many sorted files; each is
    counted on its own.
    """
    ranked = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_at", F.monotonically_increasing_id()), "order")
    ranked = ranked.withColumn("_file", F.shiftright("_at", 33))
    files = ranked.groupBy("tree", "_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("tree", "_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(tree).alias("n"))
    return ranked.join(files, ["tree", "_file"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_file", "_shift")

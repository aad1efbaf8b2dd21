"""Trees stored as child-to-parent links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.session import work_root


def find_roots(items: DataFrame, item_id: Column, parent: Column) -> DataFrame:
    """``(id, root, depth)`` of every item: the item at the top of its chain of parents and the steps up to it.

    An item without a parent among the (unique) ids is a root. Each pass doubles the distance every
    item looks up, so a chain of a million replies takes twenty joins, not a million. Items whose
    parents lead round in a circle reach no root and are left out.
    """
    work_root(items.sparkSession)  # checkpoints go to the shared folder
    links = items.select(item_id.alias("id"), parent.alias("root"))
    known = links.select(F.col("id").alias("root"), F.lit(True).alias("_known"))
    top = F.col("_known").isNull()
    state = links.join(known, "root", "left").select(
        "id", F.when(top, F.col("id")).otherwise(F.col("root")).alias("root"),
        F.when(top, 0).otherwise(1).cast("bigint").alias("depth"), top.alias("done")).checkpoint()
    climbing, before = state.where("NOT done").count(), None
    while climbing and climbing != before:  # a pass that finishes no item leaves only circles
        above = state.select(F.col("id").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_more"),
                             F.col("done").alias("_done"))
        higher = state.where("NOT done").join(above, "root").select(
            "id", F.col("_root").alias("root"), (F.col("depth") + F.col("_more")).alias("depth"), F.col("_done").alias("done"))
        state = state.where("done").unionByName(higher).checkpoint()
        climbing, before = state.where("NOT done").count(), climbing
    return state.where("done").select("id", "root", "depth")

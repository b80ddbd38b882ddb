"""Connected components of keys linked through shared values, by label propagation.

The graph is bipartite: key -- value edges, one row per distinct pair, so a
value shared by many keys costs one row per key, never one per pair of keys.
Each round gives every value the smallest label of its keys and every key the
smallest label of its values; both steps are aggregations with map-side
partial minima. Labels are checkpointed every round, so a lost executor
recomputes at most one round and the plan does not grow with the rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def components(edges: DataFrame, node: str = "key", via: str = "value") -> DataFrame:
    """``node, group_id, group_size``; group_id is the smallest node (code-point order) of its component.

    Each round takes minima across the edges, then lets every node jump to
    the label of the node its label names (pointer jumping), so long chains
    collapse in a logarithmic number of rounds instead of one hop per round.
    It ends when no label moves.
    """
    e = edges.select(F.col(node).alias("_n"), F.col(via).alias("_v")).distinct().checkpoint()
    labels = e.select("_n").distinct().select("_n", F.col("_n").alias("_label")).checkpoint()
    for round_no in itertools.count():
        via_label = e.join(labels, "_n").groupBy("_v").agg(F.min("_label").alias("_vl"))
        proposed = e.join(via_label, "_v").groupBy("_n").agg(F.min("_vl").alias("_new"))
        stepped = labels.join(proposed, "_n", "left").select(
            "_n", F.col("_label").alias("_old"), F.least(F.col("_label"), F.coalesce("_new", "_label")).alias("_label")
        )
        target = stepped.select(F.col("_n").alias("_t"), F.col("_label").alias("_tl"))
        moved = Observation(f"moved-{round_no}")
        step = (
            stepped.join(target, stepped["_label"] == target["_t"], "left")
            .select("_n", F.least(F.col("_label"), F.coalesce("_tl", "_label")).alias("_label"), "_old")
            .observe(moved, F.count(F.when(F.col("_label") < F.col("_old"), 1)).alias("moved"))
            .select("_n", "_label")
            .persist()
        )
        # The checkpoint's first job computes the round (and observes how many labels moved);
        # writing the checkpoint then reads the persisted round instead of computing it again.
        labels = step.checkpoint()
        step.unpersist()
        if moved.get["moved"] == 0:
            break
    sizes = labels.groupBy("_label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "_label").select(
        F.col("_n").alias(node), F.col("_label").alias("group_id"), "group_size"
    )

"""Roots, depths and subtree sizes from parent pointers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import lookup_join
from vouchlens.workspace import pin_and_count


def trace_to_roots(parents: DataFrame) -> DataFrame:
    """Add ``root``, ``depth`` and ``descendants`` to a table of ``node`` and ``parent``.

    Every parent must be listed as a node, and a root has a null parent. All three columns are null
    for a node whose ancestors lead into a cycle. Each iteration doubles the span of a node's
    ancestor pointer and propagates its subtree count that far up, so a chain of depth d takes
    log2(d) iterations. Later iterations process only the nodes on such long chains.
    """
    initial_state = parents.selectExpr(
        "node",
        "parent",
        "coalesce(parent, node) AS ancestor",
        "if(parent IS NULL, 0L, 1L) AS distance",
        "1L AS subtree",
    )
    span, finished = 1, []
    state, active_count = pin_and_count(initial_state, where=F.col("distance") == span)
    while active_count:
        doubled = _double_pointers(state, span)
        span, previous_count = 2 * span, active_count
        pinned, active_count = pin_and_count(doubled, where=F.col("distance") == span)
        finished.append(pinned.filter("is_finished"))
        state = pinned.filter("NOT is_finished").drop("is_finished")
        # Depths are contiguous, so if no node reached its root in this iteration, no more will.
        if active_count == previous_count:
            break

    reached_root = F.col("distance") < span
    return union_by_name([*finished, state]).select(
        "node",
        "parent",
        F.when(reached_root, F.col("ancestor")).alias("root"),
        F.when(reached_root, F.col("distance").cast("int")).alias("depth"),
        F.when(reached_root, F.col("subtree") - 1).alias("descendants"),
    )


def _double_pointers(state: DataFrame, span: int) -> DataFrame:
    """Run one pointer-doubling iteration.

    On input, ``subtree`` counts the nodes fewer than ``span`` levels below each node. A node
    ``is_finished`` once it has reached its root and has no descendant ``span`` levels below it.
    """
    active = state.filter(F.col("distance") == span)
    ancestors = state.selectExpr(
        "node AS ancestor", "ancestor AS beyond", "distance AS further"
    )
    advanced = lookup_join(
        active, ancestors, ["ancestor"], spread_by=["node"], how="inner"
    ).selectExpr(
        "node",
        "parent",
        "beyond AS ancestor",
        "distance + further AS distance",
        "subtree",
    )
    subtree_increments = active.groupBy(F.col("ancestor").alias("node")).agg(
        F.sum("subtree").alias("received")
    )
    return (
        advanced.unionByName(state.filter(F.col("distance") < span))
        .join(subtree_increments, "node", "left")
        .withColumn("subtree", F.expr("subtree + coalesce(received, 0)"))
        .withColumn(
            "is_finished", (F.col("distance") < 2 * span) & F.isnull("received")
        )
        .drop("received")
    )

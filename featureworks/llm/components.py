"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links(a, b); nodes joined by any path share their root.

    In each step every node hooks on to the neighbour (or itself) that comes first in a random
    order, and the links are rewritten to the hooks.  This shrinks the graph by a constant factor
    whatever its shape, so the number of steps grows with the logarithm of its size.  Links may
    repeat or point either way; an empty table gives an empty result.
    """
    links = links.select("a", "b")
    roots, step = None, 0
    while True:
        order = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("rank"), F.col(c).alias("to"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = staged(both.groupBy("a").agg(F.min(order("b")).alias("best"))
                       .select(F.col("a").alias("node"), F.least(order("a"), F.col("best"))["to"].alias("root")),
                       "component-hooks")
        if roots is None:
            roots = hooks
        else:
            next_hop = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = staged(roots.join(next_hop, "root", "left")
                           .select("node", F.coalesce("next", "root").alias("root")), "component-roots")
        links = staged(
            links.join(hooks.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(hooks.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra <> rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct(), "component-links")
        if links.isEmpty():
            return roots
        step += 1

"""Connected components of a graph given as links, by alternating stars.

Every round links each node's larger neighbours to its smallest one, then each node's
smaller neighbours to their smallest, until each component is one star around its
smallest node. A round is two grouped minima and two joins, whose skewed keys
adaptive execution splits; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.session import checkpoint_root


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("to").alias("least"))


def _round(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    large = (
        both.join(_smallest(both), "node").where(F.col("to") > F.col("node"))
        .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()
    )
    small = large.join(_smallest(large), "node")
    return (
        small.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to"))
        )).alias("link"))
        .select("link.*").where(F.col("node") != F.col("to")).distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for every node that a link names.

    `links` has two columns of ids of one type; their order, repeated links and links of
    a node to itself do not matter, and links with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    one, other = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("to"), one.isNull().alias("_a"), other.isNull().alias("_b"))
    links = links.where(~F.col("_a") & ~F.col("_b") & (F.col("node") != F.col("to"))).select("node", "to").distinct().checkpoint()
    known = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            break
        known, links = state, _round(links).checkpoint()
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots.select("node", F.col("node").alias("component")))

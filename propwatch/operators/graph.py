"""Connected components, and listings grouped by shared photo addresses.

Ids are linked through a shared image URL.  Instead of emitting all pairs of ids
per URL, each id is linked to the smallest id of the URL (a star), which keeps the
edge count linear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from propwatch.session import shared_dir

PART_LINKS = 1 << 17    # links that one task follows at a time


def star_edges(memberships: DataFrame, node: str, via: str) -> DataFrame:
    """Edges (src, dst) linking each node to the smallest node sharing ``via`` with it."""
    m = memberships.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    hub = m.groupBy("v").agg(F.min("n").alias("h"))
    return m.join(hub, "v").where(F.col("n") != F.col("h")).select(F.col("n").alias("src"), F.col("h").alias("dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of its component, for nodes of an edge (src, dst)
    between two different nodes.

    Each round replaces the links of every node to larger nodes, then those to smaller ones, by
    links to the smallest node it knows.  The number of links never grows, distances shrink
    by a constant factor, and the rounds end when every node hangs on the smallest of its component.
    Links are checkpointed every round, so that no round recomputes an earlier one. Their number, not that of the
    shuffle partitions, decides how many tasks and files a round has: few links would else be spread over
    thousands of tiny ones.
    """
    shared_dir(edges.sparkSession)
    links = (edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label"))
             .where((F.col("src") != F.col("dst"))).distinct().checkpoint())
    parts, before = max(1, -(-links.count() // PART_LINKS)), None
    links = links.coalesce(parts)
    while True:
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label"))).coalesce(parts)
        least = both.groupBy("node").agg(F.min("label").alias("low"))
        larger = (both.join(least, "node").where(F.col("label") > F.col("node"))
                  .select(F.col("label").alias("node"), F.least("low", "node").alias("label")).distinct())
        least = larger.groupBy("node").agg(F.min("label").alias("low"))
        smaller = (larger.join(least, "node").where(F.col("label") != F.col("low"))
                   .select(F.col("label").alias("node"), F.col("low").alias("label"))
                   .unionByName(least.withColumnRenamed("low", "label")).coalesce(parts).distinct().coalesce(parts))
        seen = Observation()
        links = smaller.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "label")).alias("sum")).checkpoint().coalesce(parts)
        if seen.get == before:
            return links.unionByName(links.select(F.col("label").alias("node"), "label").distinct())
        before = seen.get


def relisting_groups(flat: DataFrame) -> DataFrame:
    """Ids that share any image URL, directly or through a chain; groups of two or more."""
    imgs = (flat.where(F.col("propertyDetails_id").isNotNull())
            .select("propertyDetails_id", F.explode("propertyDetails_images").alias("img"))
            .select("propertyDetails_id", F.col("img.url").alias("url")).where(F.col("url").isNotNull()))
    labels = connected_components(star_edges(imgs, "propertyDetails_id", "url"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("propertyDetails_id"), F.col("label").alias("group_id"), "group_size"))


def relisting_price_change(groups: DataFrame, flat: DataFrame) -> DataFrame:
    """Asking prices of neighbouring ids of a relisting group: the last of the earlier and the first of the later.

    They are compared only if both documents state the same offer type."""
    when = F.struct("search_date", "doc_name")
    offer = F.struct(F.col("propertyDetails_normalizedPrice").alias("price"), F.col("propertyDetails_offerType").alias("offer"))
    ends = flat.groupBy("propertyDetails_id").agg(F.min_by(offer, when).alias("first"), F.max_by(offer, when).alias("last"))
    order = Window.partitionBy("group_id").orderBy("propertyDetails_id")
    pairs = groups.join(ends, "propertyDetails_id").select(
        "group_id", F.lag("propertyDetails_id").over(order).alias("earlier_id"), F.col("propertyDetails_id").alias("later_id"),
        F.lag("last").over(order).alias("e"), F.col("first").alias("l")).where(F.col("earlier_id").isNotNull())
    return pairs.select("group_id", "earlier_id", "later_id", F.col("e.price").alias("earlier_price"), F.col("l.price").alias(
        "later_price"), F.when(F.col("e.offer") == F.col("l.offer"), F.col("l.price") - F.col("e.price")).alias("price_change"))

"""Sites tied together by shared nest-box codes, as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcensus.operators.broods import current_broods
from nestcensus.session import stored


def site_links(brood: DataFrame, box_location: DataFrame) -> DataFrame:
    """Undirected edges ``(src, dst)`` between sites sharing a box code.

    For every code that box_location lists, the sites holding it (in box_location or
    in a current brood using it) are joined into a star around the least of them, so
    a code used by m sites gives m - 1 edges rather than all pairs.
    """
    boxes = box_location.select("LocationID", "PopID").where(F.col("PopID").isNotNull()).distinct()
    used = (current_broods(brood, ["LocationID", "PopID"]).select("LocationID", "PopID")
            .where(F.col("PopID").isNotNull() & F.col("LocationID").isNotNull()).distinct()
            .join(boxes.select("LocationID").distinct(), "LocationID", "left_semi"))
    members = boxes.unionByName(used).distinct()
    hub = members.groupBy("LocationID").agg(F.min("PopID").alias("_hub"))
    star = members.join(hub, "LocationID").where(F.col("PopID") != F.col("_hub")).select(
        F.col("PopID").alias("src"), F.col("_hub").alias("dst")).distinct()
    return star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Every edge ``(node, other)`` with ``least``, the least id among the node and its neighbours."""
    least = edges.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` with component = least node id, for edges ``(src, dst)`` of any direction.

    Each round links every node's larger neighbours to its least neighbour, then every
    node and its smaller neighbours to the least of them. Paths shrink by a constant
    factor, so rounds grow with the logarithm of the longest path. The loop ends when a
    round changes no edge; each node then points at its component. Rounds are written to
    the shared checkpoint folder.
    """
    def both(e: DataFrame) -> DataFrame:
        return e.unionByName(e.select(F.col("other").alias("node"), F.col("node").alias("other")))

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    current = stored(edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")).distinct(), "components")
    before = state(current)
    while before[0]:
        larger = _smallest_neighbour(both(current)).where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        near = _smallest_neighbour(larger)
        smaller = near.select(F.explode(F.array(F.struct("node", F.col("least").alias("other")),
                                                F.struct(F.col("other").alias("node"), F.col("least").alias("other")))
                                        ).alias("e")).select("e.node", "e.other").where("node <> other").distinct()
        current = stored(smaller, "components")
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("other").alias("node")).distinct()
    return current.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def site_linkage_components(brood: DataFrame, box_location: DataFrame) -> DataFrame:
    """Sites in components of two or more, with the component's least site and size."""
    comp = connected_components(site_links(brood, box_location))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").where(F.col("size") >= 2).select(
        F.col("node").alias("PopID"), "component", "size")




# Reference SQL (DuckDB): reachability by recursion over pairwise links; fine for a test,
# where the number of sites is small.
SITE_LINKAGE_COMPONENTS_SQL = (
    "WITH RECURSIVE cur AS (SELECT * FROM brood QUALIFY row_number() OVER (PARTITION BY BroodID ORDER BY SubmittedAt DESC) = 1), "
    "boxes AS (SELECT DISTINCT LocationID, PopID FROM box_location WHERE PopID IS NOT NULL), "
    "used AS (SELECT DISTINCT LocationID, PopID FROM cur WHERE PopID IS NOT NULL AND LocationID IN (SELECT LocationID FROM boxes)), "
    "m AS (SELECT * FROM boxes UNION SELECT * FROM used), "
    "e AS (SELECT DISTINCT a.PopID AS s, b.PopID AS d FROM m a JOIN m b ON a.LocationID = b.LocationID AND a.PopID <> b.PopID), "
    "reach(s, d) AS (SELECT s, s FROM e UNION SELECT r.s, e.d FROM reach r JOIN e ON r.d = e.s), "
    "comp AS (SELECT s AS PopID, min(d) AS component FROM reach GROUP BY s), "
    "sized AS (SELECT PopID, component, count(*) OVER (PARTITION BY component) AS size FROM comp) "
    "SELECT PopID, component, size FROM sized WHERE size >= 2"
)

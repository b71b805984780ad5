"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.session import write_and_count
from exprlake.skew import LookupTable

# Two steps with the same random order contract a star graph of any size to a single node.
_STEPS_PER_SEED = 2


def _select_representatives(edges: DataFrame, seed: int) -> LookupTable:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    a, b = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("first")
    )
    return LookupTable(
        candidates.groupBy("node").agg(F.min("first")["node"].alias("leader")), ["node"]
    )


def _contract_edges(edges: DataFrame, representatives: LookupTable) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = representatives.join(edges.withColumnRenamed(endpoint, "node"))
        edges = edges.select(F.col("leader").alias(endpoint), other_endpoint)
    return edges


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return write_and_count(canonical_edges.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with a representative of its ``component``.

    Self-loops and edges with a null endpoint are ignored. Each step merges nodes into neighbours,
    removing a constant fraction of the nodes regardless of graph diameter, until no edges remain.
    """
    edges, n_edges = _deduplicate_edges(edges.toDF("a", "b"))
    contractions = []
    while n_edges:
        contractions.append(
            _select_representatives(edges, seed=len(contractions) // _STEPS_PER_SEED)
        )
        edges, n_edges = _deduplicate_edges(_contract_edges(edges, contractions[-1]))

    labels = contractions.pop().table if contractions else edges
    for representatives in reversed(contractions):
        label_lookup = LookupTable(labels.toDF("leader", "component"), ["leader"])
        labels = label_lookup.join(representatives.table, "left").select(
            "node", F.coalesce("component", "leader")
        )
    return labels.toDF("node", "component")

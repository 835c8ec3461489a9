"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultcast.llm.tables import shared_folder


def _least(edges: DataFrame, node: str, other: str) -> DataFrame:
    return edges.groupBy(F.col(node).alias("centre")).agg(F.min(other).alias("least"))


def connect(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (long columns ``a`` and ``b``).

    Result: ``node`` and ``component``. Alternating star contraction: every node's larger
    neighbours, then its smaller ones, are tied to the smallest node that it knows. The
    number of edges never grows, and the graph turns into stars after a number of turns that
    is logarithmic in practice. Each turn is checkpointed in the shared folder.
    """
    shared_folder(edges.sparkSession)
    graph = (
        edges.filter("a <> b")
        .select(F.greatest("a", "b").alias("large"), F.least("a", "b").alias("small"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        fingerprint = graph.agg(F.count("*"), F.bit_xor(F.xxhash64("large", "small"))).first()
        if fingerprint == state:
            return graph.select(F.col("large").alias("node"), F.col("small").alias("component")).unionAll(
                graph.select("small", "small").distinct()
            )
        state = fingerprint
        # Larger neighbours move to the smallest node around their centre, the centre included.
        least = _least(graph.unionAll(graph.select("small", "large")), "large", "small").select(
            "centre", F.least("centre", "least").alias("least")
        )
        large = graph.join(least, F.col("small") == F.col("centre")).select("large", F.col("least").alias("small"))
        # Smaller neighbours, and the centre itself, move to the smallest of them.
        least = _least(large, "large", "small")
        small = large.join(least, F.col("large") == F.col("centre")).select(
            F.explode(
                F.array(
                    F.struct(F.col("small").alias("node"), "least"), F.struct(F.col("large").alias("node"), "least")
                )
            )
        )
        graph = (
            small.select(F.col("col.node").alias("large"), F.col("col.least").alias("small"))
            .filter("large <> small")
            .distinct()
            .checkpoint()
        )

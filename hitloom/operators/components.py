"""Connected components by randomised contraction.

Each iteration relabels every node to the node with the minimum hash within two hops. This preserves
the components and removes a constant fraction of nodes in expectation, so chains of any length take
a logarithmic number of iterations, and a star of any size takes one (Łącki, Mirrokni and
Włodarczyk, "Connected components at scale via local contractions", 2018). Iteration stops when no
edges remain.

Every join is salted, so neither a high-degree node nor a giant component's label skews one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.operators.joins import salted_join, salted_lookup_join
from hitloom.sources.scratch import Materializer, materialize, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``edges`` (non-null ``a`` and ``b``) with its component.

    Returns ``node`` and ``label``. Two nodes have the same label if and only if they are connected,
    and each label is a node of its component.
    """
    with temporary_tables() as materialize_temp:
        mappings = []
        edges = materialize_temp(edges.select("a", "b"))
        while not edges.isEmpty():
            mapping = _label_by_min_hash(edges, len(mappings), materialize_temp)
            edges = materialize_temp(_contract_edges(edges, mapping))
            mappings.append(mapping.drop("count"))

        labels = mappings.pop() if mappings else edges.toDF("node", "label")
        for mapping in reversed(mappings):
            resolved = salted_lookup_join(
                mapping, labels.toDF("label", "final"), ["label"], "node"
            )
            labels = resolved.select(
                "node", F.coalesce("final", "label").alias("label")
            )
        return materialize(labels)


def _label_by_min_hash(
    edges: DataFrame, seed: int, materialize_temp: Materializer
) -> DataFrame:
    """Return each ``node`` with its two-hop minimum-hash ``label`` and its degree as ``count``."""

    def propagate_min_label(labelled_edges: DataFrame) -> DataFrame:
        min_label = F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
        candidates = labelled_edges.select(
            F.explode(F.array("a", "b")).alias("node"), "label"
        )
        return materialize_temp(
            candidates.groupBy("node").agg(min_label, (F.count("*") / 2).alias("count"))
        )

    directed_edges = edges.union(edges.select("b", "a"))
    one_hop_labels = propagate_min_label(directed_edges.withColumn("label", F.col("a")))
    return propagate_min_label(
        _with_endpoint_label(directed_edges, "a", one_hop_labels, "label")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = _with_endpoint_label(
        _with_endpoint_label(edges, "a", mapping, "new_a"), "b", mapping, "new_b"
    )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(*endpoints)
        .distinct()
    )


def _with_endpoint_label(
    edges: DataFrame, endpoint_col: str, labels: DataFrame, output_col: str
) -> DataFrame:
    """Add the label of each edge's ``endpoint_col`` node as ``output_col``."""
    labels = labels.toDF(endpoint_col, output_col, "count")
    return salted_join(
        edges, labels.drop("count"), labels.drop(output_col), F.struct("a", "b")
    )

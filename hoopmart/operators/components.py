"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the node with the lowest hash among itself and its neighbours as
its representative, and edges are relabelled to connect representatives. The graph shrinks by a constant
factor in expectation, so even a long path needs only O(log n) progressively cheaper iterations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.joins import join_dimension
from hoopmart.workspace import Materializer, materialize, store_with_metrics, staging

# Maps ranked edges and their count to (node, rank, leader) rows of candidate representatives connected
# to each node. The candidates must include the minimum rank among the node and its neighbours.
LabelProposer = Callable[[DataFrame, int], DataFrame]


def _propose_min_rank_labels(links: DataFrame, _count: int) -> DataFrame:
    return links.selectExpr(
        "explode(array(node, neighbour)) AS node",
        "least(node_rank, neighbour_rank) AS rank",
        "IF(node_rank <= neighbour_rank, node, neighbour) AS leader",
    )


def connected_components(
    links: DataFrame, propose_labels: LabelProposer = _propose_min_rank_labels
) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected edge list ``(node, neighbour)``.

    Each component is identified by one of its nodes. Self-loops are ignored. A multi-hop
    ``propose_labels`` reduces the number of iterations. Only the final result remains in storage.
    """
    with staging(links.sparkSession) as stage:
        mappings = []
        links, edge_count = _stage_distinct_edges(stage, links)
        while edge_count:
            mapping = stage(
                _select_representatives(
                    propose_labels(
                        _with_hash_ranks(links, salt=len(mappings)), edge_count
                    )
                )
            )
            mappings.append(mapping)
            links, edge_count = _stage_distinct_edges(
                stage, _contract_edges(links, mapping)
            )

        labels = mappings.pop() if mappings else links
        for mapping in reversed(mappings):
            joined = join_dimension(
                mapping, labels.toDF("leader", "final"), ["leader"], optional=True
            )
            labels = joined.selectExpr("node", "coalesce(final, leader) AS leader")
        return materialize(labels.toDF("node", "component"), "components")


def _stage_distinct_edges(
    stage: Materializer, links: DataFrame
) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, then stage the result and return it with its row count."""
    distinct_edges = (
        links.filter("node <> neighbour")
        .selectExpr(
            "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
        )
        .distinct()
    )
    staged_edges, metrics = store_with_metrics(
        stage, distinct_edges, links=F.count("*")
    )
    return staged_edges, metrics["links"]


def _with_hash_ranks(links: DataFrame, salt: int) -> DataFrame:
    return links.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(salt), endpoint)
            for endpoint in links.columns
        }
    )


def _select_representatives(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(
        F.expr("min(struct(rank, leader)).leader AS leader")
    )


def _contract_edges(links: DataFrame, representatives: DataFrame) -> DataFrame:
    swapped = join_dimension(links, representatives, ["node"]).selectExpr(
        "neighbour AS node", "leader AS neighbour"
    )
    return join_dimension(swapped, representatives, ["node"]).selectExpr(
        "leader AS node", "neighbour"
    )

"""Iterative algorithms on the bipartite carrier-airport graph, with routes as edges."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, try_divide

from onblock.functions.measures import sum_aggregates, traffic_aggregates
from onblock.operators.reshape import with_labels, union_all
from onblock.schemas import ROUTE_KEY
from onblock.sources.scratch import materialize

_OPPOSITE_NODE_TYPE = {"carrier": "airport", "airport": "carrier"}


class RouteNetwork:
    """Route graph partitioned for message passing without reshuffling the routes.

    Routes are partitioned by airport and cached. Skew is limited because an airport has at most
    one route per carrier, and airport values stay partition-local. Carrier values use partial
    aggregation, so large carriers do not become hot keys. They are materialized after each pass,
    which truncates the lineage and lets Spark broadcast them when their actual size allows.
    """

    def __init__(self, routes: DataFrame) -> None:
        self.routes = (
            materialize(routes).repartition("airport").sortWithinPartitions("airport")
        )

    def __enter__(self) -> "RouteNetwork":
        # The planner only sees a cache's partitioning once the cache is populated.
        self.routes.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.routes.unpersist()

    def totals(self, node_type: str, *aggregates: Column) -> DataFrame:
        """Aggregate routes by `node_type`, either carrier or airport."""
        return self._aggregate(self.routes, node_type, aggregates)

    def pass_on(
        self, node_type: str, values: DataFrame, *aggregates: Column
    ) -> DataFrame:
        """Join node values to their routes and aggregate by the opposite node type."""
        joined = self.routes.join(
            values.hint("merge") if node_type == "airport" else values, node_type
        )
        return self._aggregate(joined, _OPPOSITE_NODE_TYPE[node_type], aggregates)

    @staticmethod
    def _aggregate(
        routes: DataFrame, node_type: str, aggregates: tuple[Column, ...]
    ) -> DataFrame:
        nodes = routes.groupBy(node_type).agg(*aggregates)
        return materialize(nodes) if node_type == "carrier" else nodes


def _union_nodes(nodes_by_type: Mapping[str, DataFrame]) -> DataFrame:
    renamed = {
        node_type: nodes.withColumnRenamed(node_type, "code")
        for node_type, nodes in nodes_by_type.items()
    }
    return materialize(
        union_all(
            with_labels(nodes, kind=node_type) for node_type, nodes in renamed.items()
        )
    )


def fit_delay_factors(
    routes: DataFrame, iterations: int, prior_flights: float = 0.0
) -> tuple[float, DataFrame]:
    """Model delayed flights per route as flights * overall rate * carrier factor * airport factor.

    Uses iterative proportional fitting. Returns the overall rate and one row per carrier and per
    airport. `prior_flights` is a pseudocount added to both observed and expected delayed flights,
    which shrinks the factors of low-volume nodes towards 1.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    with RouteNetwork(routes) as network:
        rate_expr = try_divide(F.sum("delayed_flights"), F.sum("total_flights"))
        overall_rate = network.routes.agg(rate_expr).first()[0] or 0.0
        expected = F.sum(overall_rate * col("total_flights") * col("factor"))
        ratio = try_divide(
            F.sum("delayed_flights") + prior_flights, expected + prior_flights
        )
        update_aggs = (
            *sum_aggregates("total_flights"),
            coalesce(ratio, lit(1.0)).alias("factor"),
        )

        airports = network.totals("airport", lit(1.0).alias("factor"))
        for _ in range(iterations):
            carriers = network.pass_on(
                "airport", airports.select("airport", "factor"), *update_aggs
            )
            airports = network.pass_on(
                "carrier", carriers.select("carrier", "factor"), *update_aggs
            )
        return overall_rate, _union_nodes({"carrier": carriers, "airport": airports})


def delay_effects(facts: DataFrame, iterations: int) -> DataFrame:
    """Estimate carrier effects on delays while controlling for airports, and vice versa."""
    valid_facts = facts.filter((col("arr_flights") > 0) & (col("arr_del15") >= 0))
    _, factors = fit_delay_factors(
        valid_facts.groupBy(*ROUTE_KEY).agg(*traffic_aggregates()), iterations
    )
    return factors


def centrality(facts: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute PageRank for every carrier and airport, with edges weighted by flight count.

    Each node type's scores depend only on the opposite type's scores from the previous iteration.
    Tracking two consecutive scores therefore needs only one pass per iteration, alternating types.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    edges = facts.groupBy(*ROUTE_KEY).agg(F.sum("arr_flights").alias("flights"))
    with RouteNetwork(edges.filter(col("flights") > 0)) as network:
        node_count = sum(network.routes.agg(*map(count_distinct, ROUTE_KEY)).first())
        uniform_score = lit(1 / max(node_count, 1))

        def update_score(score_col: str) -> Column:
            contributions = F.sum(col(score_col) * col("flights") / col("node_flights"))
            return ((1 - damping) * uniform_score + damping * contributions).alias(
                score_col
            )

        degree_aggs = (
            count("*").alias("links"),
            F.sum("flights").alias("node_flights"),
        )
        initial_aggs = (
            *degree_aggs,
            uniform_score.alias("before"),
            update_score("score"),
        )
        update_aggs = (*degree_aggs, update_score("before"), update_score("score"))

        initial_nodes = network.totals(
            "airport", *degree_aggs, uniform_score.alias("score")
        )
        node_type, nodes = "carrier", network.pass_on(
            "airport", initial_nodes, *initial_aggs
        )
        for _ in range(iterations - 1):
            node_type, nodes = _OPPOSITE_NODE_TYPE[node_type], network.pass_on(
                node_type, nodes, *update_aggs
            )
        next_type = _OPPOSITE_NODE_TYPE[node_type]
        next_nodes = network.pass_on(node_type, nodes, *update_aggs)
        return _union_nodes(
            {
                node_type: nodes.select(node_type, "links", "score"),
                next_type: next_nodes.select(
                    next_type, "links", col("before").alias("score")
                ),
            }
        )

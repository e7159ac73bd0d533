"""Graph traversal and connected components in a logarithmic number of iterations."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.joins import estimate_size_bytes, can_broadcast, shuffled
from courtledger.operators.skew import get_skew_threshold, split_skewed_groups
from courtledger.workspace import checkpoint, get_lineage_truncator, measured

# In-row traversal is quadratic in the chain length, so it is only used for short chains.
_SHORT_CHAIN_THRESHOLD = 2_000

# With a fixed hash order, a merged hub has the lowest hash among its neighbours and absorbs them
# in one iteration. Reseeding periodically keeps an unlucky order from persisting.
_PASSES_PER_ORDER = 4

# Each iteration's mapping is joined to both edge endpoints, and finally to the previous mapping.
_JOINS_PER_PASS = 3


def connected_components(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by a representative node.

    ``links`` holds ``keys``, ``node`` and ``neighbour``, with every edge in both directions; each
    key is a separate graph. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every
    node merges into its lowest-hash neighbour until no edges remain. Each reseeding of the hash
    removes a constant fraction of the nodes, regardless of the graph's topology.

    Broadcasts stay in driver memory after their join, so all iterations share one broadcast limit.
    """
    mappings, join_hints, broadcast_bytes = [], [], 0
    for iteration in count():
        mapping = _find_min_neighbours(links, keys, iteration)
        mapping, stats = measured(
            checkpoint, mapping, size=estimate_size_bytes(mapping)
        )
        join_hint = shuffled
        required_bytes = broadcast_bytes + _JOINS_PER_PASS * stats["size"]
        if can_broadcast(links.sparkSession, required_bytes):
            join_hint = F.broadcast
            broadcast_bytes = required_bytes
        mappings.append(mapping)
        join_hints.append(join_hint)
        contracted = _contract_edges(links, join_hint(mapping), keys)
        links, remaining = measured(
            get_lineage_truncator(iteration), contracted, links=F.count("*")
        )
        if not remaining["links"]:
            break

    components = mappings.pop()
    for mapping, join_hint in zip(reversed(mappings), reversed(join_hints)):
        final_labels = components.selectExpr(
            *keys, "node AS component", "component AS final"
        )
        resolved = mapping.join(join_hint(final_labels), [*keys, "component"], "left")
        components = resolved.selectExpr(
            *keys, "node", "coalesce(final, component) AS component"
        )
    return components


def find_reachable_nodes(
    links: DataFrame, keys: Sequence[str], start: int
) -> DataFrame:
    """Return each ``node`` reachable from ``start``, even if the path contains a cycle.

    ``links`` has one row per node, with ``keys``, ``node`` and a nullable ``target``.
    Each key present in ``links`` is traversed independently.
    """
    limit = min(_SHORT_CHAIN_THRESHOLD, get_skew_threshold(links.sparkSession))

    def traverse(rows: DataFrame, is_long: bool) -> DataFrame:
        return (_traverse_by_pointer_doubling if is_long else _traverse_in_row)(
            rows, keys, start
        )

    return split_skewed_groups(
        links.select(*keys, "node", "target"), keys, limit=limit
    ).apply(traverse)


def _traverse_in_row(links: DataFrame, keys: Sequence[str], start: int) -> DataFrame:
    targets = F.map_from_entries(F.collect_list(F.struct("node", "target")))
    path = F.aggregate(
        F.map_keys("targets"),
        F.array(F.lit(start).cast("bigint")),
        lambda acc, _: F.array_append(
            acc, F.try_element_at("targets", F.element_at(acc, -1))
        ),
    )
    chains = links.groupBy(*keys).agg(targets.alias("targets"))
    return chains.select(
        *keys, F.explode(F.array_distinct(F.array_compact(path))).alias("node")
    )


def _traverse_by_pointer_doubling(
    links: DataFrame, keys: Sequence[str], start: int
) -> DataFrame:
    """Iteratively mark the targets of visited nodes, doubling each pointer's span every time."""
    node_keys = [*keys, "node"]

    def build_state(visited: DataFrame, pointers: DataFrame) -> DataFrame:
        rows = visited.withColumn("met", F.lit(True)).unionByName(
            pointers, allowMissingColumns=True
        )
        return rows.groupBy(*node_keys).agg(
            F.max("target").alias("target"), F.max("met").alias("met")
        )

    start_nodes = links.select(*keys, F.lit(start).cast("bigint").alias("node"))
    state = checkpoint(build_state(start_nodes, links))
    prev_visited_count = None
    for iteration in count():
        visited = state.filter("met").selectExpr(
            *keys, "explode(array_compact(array(node, target))) AS node"
        )
        pointers = state.filter("target IS NOT NULL")
        first_hop = pointers.selectExpr(*node_keys, "target AS via")
        second_hop = pointers.selectExpr(*keys, "node AS via", "target")
        doubled = first_hop.join(second_hop, [*keys, "via"]).drop("via")
        state, stats = measured(
            get_lineage_truncator(iteration),
            build_state(visited, doubled),
            met=F.count("met"),
            jumps=F.count("target"),
        )
        if stats["met"] == prev_visited_count or not stats["jumps"]:
            break
        prev_visited_count = stats["met"]
    return state.filter("met").select(*node_keys)


def _find_min_neighbours(
    links: DataFrame, keys: Sequence[str], iteration: int
) -> DataFrame:
    candidates = links.selectExpr(
        *keys, "node", "explode(array(node, neighbour)) AS choice"
    )
    min_hash_node = F.min_by(
        "choice", F.xxhash64(F.lit(f"order {iteration // _PASSES_PER_ORDER}"), "choice")
    )
    return candidates.groupBy(*keys, "node").agg(min_hash_node.alias("component"))


def _contract_edges(
    links: DataFrame, mapping: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        joined = links.join(
            mapping.withColumnRenamed("node", endpoint), [*keys, endpoint]
        )
        links = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        links.filter("node <> neighbour").select(*keys, "node", "neighbour").distinct()
    )

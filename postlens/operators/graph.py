"""Mention graph analysis: PageRank and connected components."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlens.operators.relational import join_with_skew_handling, salted_join
from postlens.runtime import cached, truncate_lineage, materialize, shuffle_partitions

# Target shard size when splitting an account's outgoing edges.
EDGES_PER_SHARD = 50_000

_SHARD_KEY = ["source", "shard"]


def build_mention_edges(posts: DataFrame) -> DataFrame:
    """Build source-to-target edges from ``author`` and ``mentioned``, weighted by post count."""
    return (
        posts.selectExpr(
            "author AS source", "explode(array_distinct(mentioned)) AS target"
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.expr("count(*) AS weight"))
    )


def compute_pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank per ``account``, redistributing dangling nodes' rank uniformly.

    An account's rank is the sum of its incoming contributions plus a base rank common to all
    accounts. The base rank normalises the total to 1, so only the contributions need to be stored.
    Edges are partitioned once; each iteration shuffles one row per account.
    """
    edges = materialize(edges, "links")
    graph_stats = Observation()
    accounts = materialize(
        edges.selectExpr("stack(2, source, weight, target, 0L) AS (account, weight)")
        .groupBy("account")
        .agg(F.expr("sum(weight) AS given"), F.expr("count_if(weight > 0) AS links"))
        .observe(
            graph_stats, F.expr("count(*) AS accounts"), F.expr("sum(links) AS links")
        )
        .selectExpr(
            "account", "given", f"int(ceil(links / {links_per_shard:d})) AS shards"
        ),
        "accounts",
    )
    num_accounts = max(graph_stats.get["accounts"], 1)
    # Use at least two partitions, as Spark would reshuffle a single partition for every join.
    target_partitions = 2 + (graph_stats.get["links"] or 0) // links_per_shard
    num_partitions = min(target_partitions, shuffle_partitions(edges.sparkSession))

    base_rank = 1 / num_accounts
    contributions = accounts.selectExpr("account", "shards", "0D AS amount").limit(0)
    with cached(
        _compute_transition_weights(edges, accounts, damping).repartition(
            num_partitions, *_SHARD_KEY
        )
    ) as transitions:
        for _ in range(iterations):
            contributions, total = _propagate_ranks(
                transitions, contributions, base_rank
            )
            base_rank = (1 - total) / num_accounts
    return accounts.join(contributions, "account", "left").selectExpr(
        "account", f"coalesce(amount, 0) + {base_rank!r}D AS influence"
    )


def _compute_transition_weights(
    edges: DataFrame, accounts: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's shard, damped transition weight (``share``) and target account."""
    return (
        salted_join(edges, accounts.toDF("source", "given", "source_shards"), "source")
        .transform(
            salted_join, accounts.selectExpr("account AS target", "shards"), "target"
        )
        .selectExpr(
            "source",
            "int(pmod(xxhash64(target), source_shards)) AS shard",
            f"{damping!r}D * weight / given AS share",
            "target AS account",
            "shards",
        )
    )


def _propagate_ranks(
    transitions: DataFrame, contributions: DataFrame, base_rank: float
) -> tuple[DataFrame, float]:
    """Run one PageRank iteration, returning each account's incoming ``amount`` and the total."""
    per_shard = contributions.filter("shards > 0").selectExpr(
        "account AS source", "explode(sequence(0, shards - 1)) AS shard", "amount"
    )
    iteration_stats = Observation()
    next_contributions = (
        transitions.join(per_shard.hint("shuffle_hash"), _SHARD_KEY, "left")
        .groupBy("account", "shards")
        .agg(F.expr(f"sum(share * (coalesce(amount, 0) + {base_rank!r}D)) AS amount"))
        .observe(iteration_stats, F.expr("coalesce(sum(amount), 0) AS total"))
    )
    return truncate_lineage(next_contributions), iteration_stats.get["total"]


def find_mutual_edges(edges: DataFrame) -> DataFrame:
    """Return account pairs with edges in both directions, ordered so that ``high`` > ``low``."""
    return (
        edges.selectExpr(
            "greatest(source, target) AS high", "least(source, target) AS low"
        )
        .groupBy("high", "low")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of ``high``/``low`` edges as ``account``, ``community`` and ``members``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until each component is a star centred on its smallest name. Even
    a long chain converges in a logarithmic number of steps, and no step builds an adjacency list.
    """
    edges = materialize(edges, "pairs")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "pairs")
    sizes = edges.groupBy("low").agg(F.expr("count(*) + 1 AS members"))
    leaves = join_with_skew_handling(edges, sizes, "low").select(
        "high", "low", "members"
    )
    return leaves.union(sizes.select("low", "low", "members")).toDF(
        "account", "community", "members"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every account that has a smaller neighbour has no other neighbour."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (account, is_high)")
        .groupBy("account")
        .agg(F.expr("count(*) > 1 AND any(is_high) AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each account's larger neighbours to the minimum of itself and its neighbours."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = join_with_skew_handling(edges, min_neighbors, "low", "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each account and its smaller neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.expr("min(low) AS least"))
    return (
        join_with_skew_handling(edges, min_neighbors, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )

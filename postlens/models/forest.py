"""A forest of binary decision trees, stored as a node table and evaluated in the JVM."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.constants import constant_array
from postlens.models.leaf_masks import LEAF_COLUMNS, MAX_DISTINCT_TESTS, LeafMasks
from postlens.operators.relational import evaluate_once, join_with_skew_handling
from postlens.runtime import collect_at_most, shuffle_partitions

# Forests up to this size are inlined into the query plan; larger ones use one join per level.
MAX_INLINE_NODES = 60_000

NEUTRAL_MARGIN = 0.20

_NODE_KEY = ["tree_no", "node_no"]


class Forest:
    """A tree ensemble defined by a ``schemas.FOREST_NODE`` table and its feature column names.

    Predictions use hard voting, with one vote per tree. Spark ML's forests average leaf
    probabilities instead (soft voting), which can predict a different class.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Iterable[str] = schemas.FEATURES,
        max_inline_nodes: int = MAX_INLINE_NODES,
    ):
        self.nodes = nodes
        self.features = list(features)
        local_nodes = collect_at_most(nodes, max_inline_nodes)
        max_node_per_tree = nodes.groupBy("tree_no").agg(
            F.expr("max(node_no) AS node_no")
        )
        node_rows = local_nodes or max_node_per_tree.collect()
        if not node_rows:
            raise ValueError("The forest has no trees")
        self.tree_numbers: list[int] = sorted({node.tree_no for node in node_rows})
        self.depth: int = max(node.node_no for node in node_rows).bit_length() - 1
        self._masks: LeafMasks | None = None
        if (
            local_nodes
            and len({(n.feature_no, n.threshold) for n in local_nodes})
            <= MAX_DISTINCT_TESTS
        ):
            self._masks = LeafMasks(local_nodes, self.features)

    def vote(self, df: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add ``positive_votes`` and the majority class (0 on a tie). Null features yield nulls."""
        if self._masks:
            scored_df = evaluate_once(df, positive_votes=self._masks.positive_votes)
        else:
            scored_df = self._join_votes(df)
        majority_class = F.expr(f"int(2 * positive_votes > {len(self.tree_numbers)})")
        return scored_df.withColumn(output_column, majority_class)

    def add_mood(
        self, scored_df: DataFrame, neutral_margin: float = NEUTRAL_MARGIN
    ) -> DataFrame:
        """Add the vote ``margin`` and a ``mood``, neutral if ``abs(margin) < neutral_margin``."""
        num_trees = len(self.tree_numbers)
        margin = F.expr(f"(2 * positive_votes - {num_trees}) / {num_trees}")
        mood = (
            F.when(F.abs(margin) < neutral_margin, "neutral")
            .when(margin > 0, "positive")
            .when(margin <= 0, "negative")
        )
        return scored_df.withColumns({"margin": margin, "mood": mood})

    def class_probabilities(
        self, df: DataFrame, id_columns: Sequence[str]
    ) -> DataFrame:
        """Return each class's vote share and the soft-voting probability of the positive class.

        ``id_columns`` must uniquely identify each row.
        """
        return (
            self.leaves_reached(df, id_columns)
            .groupBy(*id_columns)
            .agg(
                F.expr("avg(1 - node_class) AS p_negative"),
                F.expr("avg(node_class) AS p_positive"),
                # Integer sums are exact, so the result does not depend on aggregation order.
                F.expr("avg(rint(positive_share * 1e12)) / 1e12 AS soft_positive"),
            )
        )

    def leaves_reached(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``keep`` and ``LEAF_COLUMNS`` for each row and tree. Features must be non-null."""
        return (
            self._masks.leaves_reached(df, keep)
            if self._masks
            else self._descend(df, keep)
        )

    def listing(self) -> DataFrame:
        """List every node with its ``route`` from the root and split condition or ``leaf_class``."""
        return self.nodes.select(
            *_NODE_KEY,
            F.expr("translate(substr(bin(node_no), 2), '01', 'LR') AS route"),
            F.when(~F.col("is_leaf"), F.get(F.lit(self.features), "feature_no")).alias(
                "feature"
            ),
            F.expr("if(is_leaf, NULL, threshold) AS threshold"),
            F.expr("if(is_leaf, node_class, NULL) AS leaf_class"),
        )

    def describe(self) -> DataFrame:
        """Render the trees as indented lines of text, in preorder."""
        line_expr = """concat(
            repeat('  ', length(route)),
            decode(right(route, 1), 'L', 'yes: ', 'R', 'no: ', concat('tree ', tree_no, ': ')),
            coalesce(concat(feature, ' <= ', threshold, '?'), concat('class ', leaf_class)))"""
        return (
            self.listing()
            .orderBy("tree_no", "route")
            .selectExpr(f"{line_expr} AS line")
        )

    def _descend(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Traverse all trees with one join per level. The most skewed levels have the fewest nodes."""
        # Joining on a single packed key is much faster than joining on (tree_no, node_no).
        join_key = F.expr(f"tree_no * {2 << self.depth}L + node_no")

        def join_nodes(traversal_df: DataFrame, node_filter: str) -> DataFrame:
            nodes = (
                self.nodes.filter(node_filter)
                .withColumn("place", join_key)
                .drop(*_NODE_KEY)
            )
            return traversal_df.withColumn("place", join_key).join(
                nodes, "place", "left"
            )

        traversal_df = df.select(
            *keep,
            F.array(*self.features).alias("vector"),
            F.explode(constant_array(self.tree_numbers, "BIGINT")).alias("tree_no"),
            F.expr("1L AS node_no"),
        )
        next_node_expr = "coalesce(2 * node_no + int(vector[feature_no] > threshold), node_no) AS node_no"
        for level in range(self.depth):
            joined_df = join_nodes(
                traversal_df, f"NOT is_leaf AND shiftright(node_no, {level}) = 1"
            )
            traversal_df = joined_df.selectExpr(
                *keep, "vector", "tree_no", next_node_expr
            )
        return join_nodes(traversal_df, "is_leaf").select(*keep, *LEAF_COLUMNS)

    def _join_votes(self, df: DataFrame) -> DataFrame:
        # Score each distinct feature vector once, using its hash as the join key.
        keyed_df = df.withColumn(
            "digest", F.unhex(F.md5(F.to_json(F.array(*self.features))))
        )
        distinct_vectors = keyed_df.select("digest", *self.features).distinct().dropna()
        # Rows are exploded per tree, so set the partition count to prevent AQE coalescing.
        repartitioned_df = distinct_vectors.repartition(
            shuffle_partitions(df.sparkSession), "digest"
        )
        votes = (
            self.leaves_reached(repartitioned_df, ["digest"])
            .groupBy("digest")
            .agg(F.expr("int(sum(node_class)) AS positive_votes"))
        )
        return join_with_skew_handling(keyed_df, votes, "digest", "left").drop("digest")

"""The sentiment model, which classifies text using lexicons and a random forest."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas
from postlens.models.forest import Forest
from postlens.operators.documents import build_sentiment_docs
from postlens.operators.features import featurize
from postlens.operators.lexicon import Lexicon
from postlens.operators.messages import select_valid_posts
from postlens.runtime import run_concurrently
from postlens.sources.corpus import read_lexicon_lines
from postlens.sources.files import Folder
from postlens.sources.inputs import read_parquet, table_path

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class SentimentModel:
    """A binary sentiment classifier. Class 1 is positive and class 0 is negative."""

    lexicon: Lexicon
    forest: Forest

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, lexicon_path: str | None = None
    ) -> "SentimentModel":
        """Load a model written by ``save``. ``lexicon_path`` overrides the saved lexicon.

        With ``lexicon_path``, ``path`` may also be a plain Parquet node table over all 15 features.
        """
        folder = Folder(spark, path)
        if lexicon_path and not folder.exists(_METADATA_FILE):
            nodes_path, features = path, schemas.FEATURES
        else:
            nodes_path = f"{path}/nodes"
            features = json.loads(folder.read(_METADATA_FILE))["features"]
        nodes = read_parquet(spark, nodes_path, schemas.FOREST_NODE)
        lines = read_lexicon_lines(spark, lexicon_path or f"{path}/lexicon")
        return cls(
            *run_concurrently(
                spark,
                lambda: Lexicon.from_lines(lines),
                lambda: Forest(nodes, features),
            )
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "SentimentModel":
        """Load the forest and the lexicon from the input tables in ``data_dir``."""
        nodes_path, lexicon_path = (
            table_path(data_dir, name) for name in ("model_nodes", "lexicon_lines")
        )
        return cls.load(spark, nodes_path, lexicon_path)

    def save(self, path: str) -> None:
        """Write the nodes, a human-readable tree dump, the lexicon and the feature order."""
        spark = self.forest.nodes.sparkSession
        run_concurrently(
            spark,
            lambda: self.forest.nodes.hint("rebalance").write.parquet(f"{path}/nodes"),
            lambda: self.forest.describe().write.text(f"{path}/listing"),
            lambda: self.lexicon.to_lines().write.parquet(f"{path}/lexicon"),
        )
        # Write the metadata last so that a partially saved model cannot be loaded.
        metadata = {
            "features": self.forest.features,
            "trees": len(self.forest.tree_numbers),
        }
        Folder(spark, path).write_json(_METADATA_FILE, metadata)

    def score(
        self, df: DataFrame, text: str = "text", output: str = "sentiment"
    ) -> DataFrame:
        """Add ``positive_votes`` and the predicted class; both are null if the text is null."""
        scored_df = self.forest.vote(featurize(df, self.lexicon, text), output)
        return scored_df.drop(*schemas.FEATURES)

    def score_messages(self, extracted_df: DataFrame) -> DataFrame:
        """Build a sentiment document for each valid row from ``extract_scoring_fields``.

        The message ordering columns are retained as the document version.
        """
        scored_df = self.score(select_valid_posts(extracted_df))
        return build_sentiment_docs(scored_df, keep=list(schemas.MESSAGE_ORDER))

"""Runs search queries against a stored collection."""

from pyspark.sql import DataFrame

from postlens.operators.search import Searches
from postlens.runtime import materialize
from postlens.warehouse.collections import Collection
from postlens.warehouse.postings import PostingsIndex


class Searcher:
    """Term, phrase and ranked search over the search or sentiment collection.

    With an ``index``, matching reads only the postings for the query terms. Without one, it
    scans the queried fields of all documents. Other fields are fetched only for the hits.
    """

    def __init__(self, collection: Collection, index: PostingsIndex | None = None):
        self.collection = collection
        self.index = index

    def hits(self, searches: Searches) -> DataFrame:
        """Return the matches for the searches. See ``Searches.match_tokens``."""
        return searches.match_tokens(self._tokens(searches))

    def documents(self, searches: Searches) -> DataFrame:
        """Return the matches joined with their document fields."""
        return self.fetch(self.hits(searches).drop("date_id"))

    def scores(self, searches: Searches) -> DataFrame:
        """Return the matches with relevance scores. See ``Searches.score_tokens``."""
        num_docs = (
            (self.index.current if self.index else self.collection).read().count()
        )
        return searches.score_tokens(
            materialize(self._tokens(searches), "tokens"), num_docs
        )

    def fetch(self, hits: DataFrame) -> DataFrame:
        """Join hits to their current document fields on ``id``."""
        hits = materialize(hits, "hits")
        return hits.join(
            self.collection.lookup(hits).select(*self.collection.fields), "id"
        )

    def _tokens(self, searches: Searches) -> DataFrame:
        if self.index:
            return self.index.tokens_for(searches)
        return searches.asked_for(searches.tokenize(self.collection.read()))

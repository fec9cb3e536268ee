"""Cleaned tables used as inputs by most jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import OFFICIAL_SOLUTION, PAIR_KEYS, TRAIN_RATIO
from ratingloom.operators import editions, facts, temporal
from ratingloom.operators.embeddings import TokenTableEncoder
from ratingloom.operators.history import RatingHistory
from ratingloom.runtime import (
    locked_cached_property,
    run_concurrently,
    materialize,
    repartition_if_small,
)
from ratingloom.sources.dataset import Dataset


class BookData(Dataset):
    """A dataset with lazily computed derived tables.

    In the derived tables, ``book_id`` is the canonical ID shared by all editions of a book.
    """

    @locked_cached_property
    def listings(self) -> DataFrame:
        """The rows of ``books``, each with its edition group."""
        return editions.group_listings(
            repartition_if_small(self["books"], "row_ord", min_bytes=2**20)
        )

    @locked_cached_property
    def _editions(self) -> DataFrame:
        return materialize(editions.build_edition_table(self.listings), "editions")

    @property
    def edition_map(self) -> DataFrame:
        """The mapping from edition ID to canonical ID, materialized because nearly every table joins to it."""
        return self._editions.select("book_id", "canonical_id")

    @locked_cached_property
    def moved_editions(self) -> DataFrame:
        """The ``edition_map`` rows that change an ID, materialized separately so Spark knows the table is small."""
        return materialize(
            self.edition_map.filter("canonical_id <> book_id").hint("rebalance"),
            "moved-editions",
        )

    @locked_cached_property
    def edition_map_with_author(self) -> DataFrame:
        """``edition_map`` with the ``author_id`` of each canonical book."""
        return materialize(
            editions.with_canonical_author(self._editions), "edition-authors"
        )

    @property
    def book_authors(self) -> DataFrame:
        """The ``author_id`` of each canonical book."""
        return self.edition_map_with_author.selectExpr(
            "canonical_id AS book_id", "author_id"
        ).distinct()

    @locked_cached_property
    def catalog(self) -> DataFrame:
        """One row of metadata per canonical book."""
        return editions.build_canonical_catalog(self["books"], self._editions)

    def remap(self, df: DataFrame) -> DataFrame:
        """Map ``book_id`` to its canonical ID, keeping the original as ``book_id_original``."""
        return editions.remap_books(df, self.moved_editions)

    def remap_with_author(self, df: DataFrame) -> DataFrame:
        """Map book IDs as in ``remap`` and add the ``author_id`` of the canonical book."""
        return editions.remap_books(df.drop("author_id"), self.edition_map_with_author)

    @locked_cached_property
    def reads(self) -> DataFrame:
        """Read events from the reading log, still keyed by edition ID."""
        return facts.read_rows(self["reading_log"])

    @locked_cached_property
    def rated_reads(self) -> DataFrame:
        """The ``reads`` that have a rating, still keyed by edition ID."""
        return self.reads.filter("rating IS NOT NULL").select(
            *PAIR_KEYS, "rating", "event_time"
        )

    @locked_cached_property
    def ratings(self) -> DataFrame:
        """The rating history: ``rated_reads`` mapped to canonical book IDs."""
        return self.remap(self.rated_reads)

    @locked_cached_property
    def authored_ratings(self) -> DataFrame:
        """``ratings`` with ``author_id``, which requires a larger join."""
        return self.remap_with_author(self.rated_reads)

    @locked_cached_property
    def targets(self) -> DataFrame:
        """The test pairs, mapped to canonical book IDs."""
        return self.remap(self["test_pairs"].select("row_ord", *PAIR_KEYS))

    @locked_cached_property
    def authored_targets(self) -> DataFrame:
        """``targets`` with ``author_id``."""
        return self.remap_with_author(self["test_pairs"].select("row_ord", *PAIR_KEYS))

    def history(self, cutoff: datetime | None = None) -> RatingHistory:
        """Compute user, book and author statistics over all ratings, or those at or before ``cutoff``."""
        rated_df = (
            temporal.TimeSplit(self.rated_reads, cutoff).train
            if cutoff
            else self.rated_reads
        )
        return RatingHistory.of(rated_df, self.remap_with_author)

    def split(
        self,
        cutoff: datetime | None = None,
        ratio: float = TRAIN_RATIO,
        authors: bool = True,
    ) -> temporal.TimeSplit:
        """Split the ratings at ``cutoff``, by default the time at quantile ``ratio`` of all reads, rated or not."""
        rated_df = self.rated_reads
        ratings, validated_split = run_concurrently(
            self.spark,
            lambda: self.authored_ratings if authors else self.ratings,
            lambda: temporal.split_by_time(
                rated_df, cutoff or temporal.cut_time(self.reads, ratio)
            ),
        )
        return temporal.TimeSplit(ratings.drop("book_id_original"), validated_split.cut)

    @locked_cached_property
    def repaired_users(self) -> DataFrame:
        """The users, with outlier ages imputed with the median and flagged ``was_repaired``."""
        return facts.impute_outliers(self["users"])

    @locked_cached_property
    def genre_tags(self) -> DataFrame:
        """The distinct genres of each book."""
        return self.remap(self["book_genres"]).select("book_id", "genre_id").distinct()

    @locked_cached_property
    def book_details(self) -> DataFrame:
        """Catalog features and genre counts, materialized together so fact tables need only one join."""
        features = self.catalog.drop("title", "author_name")
        return materialize(
            features.join(editions.genre_counts(self.genre_tags), "book_id", "full"),
            "book-details",
        )

    def longest_of(self, descriptions: DataFrame) -> DataFrame:
        """Return the longest of the given edition descriptions for each canonical book."""
        return editions.longest_descriptions(self.remap(descriptions))

    @locked_cached_property
    def descriptions(self) -> DataFrame:
        """The longest description of each book."""
        return self.longest_of(self["book_descriptions"])

    @locked_cached_property
    def texts(self) -> DataFrame:
        """``descriptions``, materialized and repartitioned to parallelize the expensive tokenization passes."""
        longest_df = editions.longest_descriptions(
            repartition_if_small(self.remap(self["book_descriptions"]), "book_id")
        )
        return repartition_if_small(
            materialize(longest_df.select("book_id", "description"), "texts"), "book_id"
        )

    @locked_cached_property
    def read_counts(self) -> DataFrame:
        """The number of ``reads`` per book, omitting books with none."""
        edition_counts = self.remap(self.reads.groupBy("book_id").count())
        return materialize(
            edition_counts.groupBy("book_id").agg(F.sum("count").alias("reads")),
            "read-counts",
        )

    @property
    def fact_counts(self) -> DataFrame:
        """The combined number of ``reads`` and test pairs per book."""
        combined_counts = self.read_counts.union(
            self.targets.select("book_id", F.lit(1))
        )
        return combined_counts.groupBy("book_id").agg(F.sum("reads").alias("facts"))

    @locked_cached_property
    def corpus(self) -> DataFrame:
        """The descriptions of books with at least one read, used to fit the vocabulary."""
        texts, read_books = run_concurrently(
            self.spark, lambda: self.texts, lambda: self.read_counts
        )
        return texts.join(read_books, "book_id", "left_semi")

    @locked_cached_property
    def encoder(self) -> TokenTableEncoder:
        """The text encoder built from the ``token_vectors`` table."""
        return TokenTableEncoder(self["token_vectors"])

    @locked_cached_property
    def solution(self) -> DataFrame:
        """The ground-truth rows from the official solution file."""
        return facts.filter_by_tag(self["solutions"], OFFICIAL_SOLUTION, "file_name")

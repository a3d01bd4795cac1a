"""Serve requests from the published tables: precomputed lists, with live search as a fallback."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from versekin.defaults import NUM_NEIGHBOURS
from versekin.functions.names import (
    NAME_COLUMNS,
    NAME_SEPARATOR,
    display_name,
    hash_song_name,
)
from versekin.functions.scores import (
    cosine_distance,
    euclidean_to_cosine,
    match_score,
    round_score,
)
from versekin.functions.vectors import dot
from versekin.operators.catalog import label_similar, build_name_catalog
from versekin.operators.dense_scan import DenseScan
from versekin.operators.dense_search import exact_neighbours
from versekin.operators.shuffles import fan_out_join, skew_join
from versekin.sources.releases import PublishedTables
from versekin.sources.tables import LIVE_LISTS, NEIGHBOURS, VECTORS, columns_to_vector
from versekin.sources.workspace import checkpoint

PRECOMPUTED = "precomputed"
LIVE = "live"
UNKNOWN = "unknown"

ANSWER_COLUMNS = [
    "song_id",
    "artist",
    "song",
    "similar_id",
    "similar_artist",
    "similar_song",
    "distance",
    "rank",
    "score",
    "served_by",
]


def tag_by_name(vectors: DataFrame) -> DataFrame:
    """Convert vectors to search rows, tagged so songs with the same artist and title never match."""
    return vectors.select(
        col("song_id").alias("id"), hash_song_name().alias("tag"), "vector"
    )


def get_search_rows(songs: DataFrame, search_rows: DataFrame) -> DataFrame:
    """Return the search rows for the given songs, one per song."""
    return search_rows.join(songs.selectExpr("song_id AS id"), "id", "left_semi")


def live_lists(
    songs: DataFrame, vectors: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each song's ``k`` nearest neighbours as (song_id, similar_id, cosine, rank).

    Songs with the same artist and title as the query are excluded.
    """
    catalog = tag_by_name(vectors)
    neighbours = exact_neighbours(
        get_search_rows(songs, catalog), catalog, DenseScan(k)
    )
    return neighbours.withColumnRenamed("id", "song_id")


def with_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the ``cosine`` of each (song_id, similar_id); it is null if either has no vector."""
    left = vectors.select("song_id", col("vector").alias("own"))
    right = vectors.select(
        col("song_id").alias("similar_id"), col("vector").alias("other")
    )
    # Force sort-merge joins: Spark estimates an array as one element and would broadcast too much.
    joined = skew_join(pairs, left.hint("merge"), ["song_id"], "left")
    joined = skew_join(joined, right.hint("merge"), ["similar_id"], "left")
    return joined.select(*pairs.columns, dot("own", "other").alias("cosine"))


def with_live_scores(neighbours: DataFrame) -> DataFrame:
    """Replace the ``cosine`` of live matches with their ``distance`` and ``score``."""
    cosine = col("cosine")
    scores = {
        "distance": round_score(cosine_distance(cosine)),
        "score": match_score(cosine),
    }
    return neighbours.withColumns(scores).drop("cosine")


def with_stored_scores(neighbours: DataFrame) -> DataFrame:
    """Add ``cosine`` and ``score``, derived from the stored Euclidean ``distance``."""
    cosine = euclidean_to_cosine(col("distance"))
    return neighbours.withColumns({"cosine": cosine, "score": match_score(cosine)})


@dataclass(frozen=True)
class Recommender:
    """Serves recommendations from one release's neighbour and vector tables.

    ``vectors`` holds (song_id, artist, song, vector). ``backfilled`` holds live search results
    computed in advance from the same version of the vectors.
    """

    neighbours: DataFrame
    vectors: DataFrame
    backfilled: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Recommender:
        """Load the current tables from ``model_dir``, or raise an error naming the missing one."""
        return cls.of(PublishedTables(spark, model_dir))

    @classmethod
    def of(cls, tables: PublishedTables) -> Recommender:
        """Create a recommender from a snapshot of the published tables."""
        neighbours = tables.read(NEIGHBOURS)
        vectors = columns_to_vector(tables.read(VECTORS))
        if not tables.has(LIVE_LISTS):
            return cls(neighbours, vectors)
        is_current = col("vectors_version") == tables.version_of(VECTORS)
        return cls(neighbours, vectors, tables.read(LIVE_LISTS).filter(is_current))

    def routes(self) -> DataFrame:
        """Return every display name with its song, ``n_stored`` row count and serving path."""
        stored_counts = self.neighbours.groupBy(NAME_COLUMNS).agg(
            count("*").alias("n_stored")
        )
        served_by = (
            when(col("n_stored") > 0, PRECOMPUTED).otherwise(LIVE).alias("served_by")
        )
        songs = build_name_catalog(self.vectors).join(
            stored_counts, NAME_COLUMNS, "left"
        )
        n_songs = col("n_rows").alias("n_songs")
        return songs.select(
            "display_name", "song_id", *NAME_COLUMNS, n_songs, "n_stored", served_by
        )

    def answer(
        self, requests: DataFrame, routes: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return one row per distinct request and recommendation, and the unmatched requests.

        Recommendations are computed once per name, however often it is requested. Pass ``routes``
        when serving many batches to avoid recomputing them.
        """
        request_counts = requests.groupBy("display_name").count()
        n_rows = col("count") * coalesce("n_stored", lit(NUM_NEIGHBOURS))
        songs = (self.routes() if routes is None else routes).join(
            request_counts, "display_name"
        )
        songs = checkpoint(songs.withColumn("n_rows", n_rows))
        recommendations = fan_out_join(
            requests, self._lists_for(songs), "display_name", songs
        )
        unmatched = skew_join(requests, songs, ["display_name"], "left_anti")
        return recommendations.select("request_id", *ANSWER_COLUMNS), unmatched

    def answer_names(self, names: DataFrame) -> DataFrame:
        """Return one row per recommendation for each distinct, known ``display_name``."""
        distinct_names = names.select("display_name").distinct()
        return self._lists_for(
            checkpoint(self.routes().join(distinct_names, "display_name"))
        )

    def answer_one(self, name: str) -> DataFrame:
        """Return the recommendations for one display name, in display order.

        A filter on the name's possible artists is pushed down to both scans to skip most files.
        """
        split_points = [
            i for i in range(len(name)) if name.startswith(NAME_SEPARATOR, i)
        ]
        matches_name = col("artist").isin([name[:i] for i in split_points]) & (
            display_name() == name
        )
        stored = self.neighbours.filter(matches_name)
        song = checkpoint(
            Recommender(stored, self.vectors.filter(matches_name)).routes()
        )
        recommendations = replace(self, neighbours=stored)._lists_for(song)
        return checkpoint(recommendations).orderBy("rank", "song_id")

    def _lists_for(self, songs: DataFrame) -> DataFrame:
        """Return precomputed or live recommendations for each routed song.

        Precomputed lists are joined on artist and title, so lists of songs with the same name are
        served together. A short precomputed list is not padded with live results.
        """
        stored = skew_join(self.neighbours, songs.drop("song_id"), NAME_COLUMNS)
        stored = with_stored_scores(stored).withColumn(
            "distance", round_score("distance")
        )
        live_songs = songs.filter(col("served_by") == LIVE)
        live = self._live_lists(live_songs.select("song_id")).join(
            live_songs, "song_id"
        )
        columns = ["display_name", *ANSWER_COLUMNS]
        return stored.select(columns).union(
            label_similar(live, self.vectors).select(columns)
        )

    def _live_lists(self, songs: DataFrame) -> DataFrame:
        """Use backfilled lists where available and run a live search for the remaining songs."""
        if self.backfilled is None:
            return with_live_scores(live_lists(songs, self.vectors))
        backfilled = self.backfilled.join(songs, "song_id", "left_semi")
        remaining_songs = songs.join(backfilled, "song_id", "left_anti")
        search_results = with_live_scores(live_lists(remaining_songs, self.vectors))
        return search_results.union(backfilled.select(search_results.columns))


def route(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each request's song and ``served_by``, which is "unknown" for names without a route."""
    return skew_join(requests, routes, ["display_name"], "left").fillna(
        {"served_by": UNKNOWN}
    )

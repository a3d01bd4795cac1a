"""Learn to re-rank precomputed recommendations from the entries that visitors picked next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, log, log1p, zip_with

from versekin.functions.scores import quantize
from versekin.functions.vectors import constant_array, dot
from versekin.operators.ordering import rank_within
from versekin.operators.recommender import Recommender, with_cosines
from versekin.operators.shuffles import skew_join
from versekin.operators.visits import count_moves, extract_moves
from versekin.sources.tables import read_table, write_table
from versekin.sources.workspace import checkpoint_and_count

FEATURES = ("log_picks", "log_moves", "log_rank", "distance", "cosine", "same_artist")


def get_entries_with_pick_counts(
    recommender: Recommender, picks: DataFrame
) -> DataFrame:
    """Return each precomputed entry with its song's pick count, overall and from this list."""
    same_artist = (col("artist") == col("similar_artist")).alias("same_artist")
    entries = recommender.neighbours.select(
        "song_id", "similar_id", "rank", "distance", same_artist
    )
    popularity = picks.groupBy("song_id").count().toDF("similar_id", "n_picks")
    entries = skew_join(
        with_cosines(entries, recommender.vectors), popularity, ["similar_id"], "left"
    )
    transition_counts = count_moves(extract_moves(picks))
    return entries.join(transition_counts, ["song_id", "similar_id"], "left").fillna(0)


@dataclass(frozen=True)
class NextPickRanker:
    """A linear ranking model with one weight for each of ``FEATURES``."""

    weights: tuple[float, ...]

    TABLE = "ranker_weights"

    @classmethod
    def fit(cls, entries: DataFrame) -> NextPickRanker:
        """Fit a pairwise logistic regression that ranks a picked entry above the rest of its list.

        Each transition is excluded from its own count features to avoid target leakage.
        With no transitions, all weights are zero, which preserves the precomputed order.
        """
        positives = entries.filter("n_moves > 0").select(
            "song_id",
            col("rank").alias("picked_rank"),
            "n_moves",
            _build_features(1).alias("picked"),
        )
        negatives = entries.select(
            "song_id", "rank", _build_features(0).alias("passed")
        )
        pairs = positives.join(negatives, "song_id").filter("rank != picked_rank")
        pairs = pairs.selectExpr(
            "n_moves",
            "stack(2, 1D, picked, passed, 0D, passed, picked) AS (label, first, second)",
        )
        feature_diff = array_to_vector(zip_with("first", "second", lambda a, b: a - b))
        examples = pairs.select("n_moves", "label", feature_diff.alias("features"))
        examples, n_examples = checkpoint_and_count(examples)
        if not n_examples:
            return cls((0.0,) * len(FEATURES))
        regression = LogisticRegression(
            weightCol="n_moves", fitIntercept=False, regParam=0.01
        )
        return cls(
            tuple(regression.fit(examples).coefficients.toArray().round(4).tolist())
        )

    def reorder(self, entries: DataFrame) -> DataFrame:
        """Re-rank by score, returning (song_id, similar_id, rank, new_rank). Ties keep their order."""
        score = quantize(
            dot(_build_features(0), constant_array(self.weights, "double"))
        )
        new_rank = rank_within(["song_id"], [score.desc(), "rank"])
        return entries.select(
            "song_id", "similar_id", "rank", new_rank.alias("new_rank")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights as a single-row table with one column per feature."""
        weights = (
            lit(weight).alias(name) for name, weight in zip(FEATURES, self.weights)
        )
        write_table(
            spark.range(1, numPartitions=1).select(*weights), folder, self.TABLE
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NextPickRanker:
        """Read saved weights."""
        return cls(
            tuple(read_table(spark, folder, cls.TABLE).select(*FEATURES).first())
        )


def _build_features(n_held_out: int) -> Column:
    return array(
        log1p(col("n_picks") - n_held_out),
        log1p(col("n_moves") - n_held_out),
        log("rank"),
        col("distance"),
        col("cosine"),
        col("same_artist").cast("double"),
    )

"""Jobs that speed up dense vector search with a persisted index or quantised vectors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unhex

from versekin.defaults import DIMENSIONS, NUM_NEIGHBOURS, TARGET_RECALL
from versekin.functions.scores import round_score
from versekin.functions.vectors import is_nonzero
from versekin.operators.catalog import requested_songs
from versekin.operators.changes import Ledger, with_vectors
from versekin.operators.codebooks import Codebooks
from versekin.operators.copies import search_top_k_with_dedup
from versekin.operators.dense_scan import DenseScan
from versekin.operators.dense_search import exact_neighbours
from versekin.operators.ordering import closest_first, top_k
from versekin.operators.recommender import get_search_rows, tag_by_name, with_cosines
from versekin.operators.sampling import CALIBRATION_ROWS, sample_calibration_queries
from versekin.operators.shuffles import spread
from versekin.operators.vector_index import VectorIndex, sample_ground_truth
from versekin.plans.browsing import CODEBOOKS, CODES, quantised_vectors
from versekin.sources.releases import PublishedTables, new_release
from versekin.sources.tables import (
    CHANGE_VECTORS,
    CHANGES,
    REQUESTS,
    read_table,
    read_vectors,
)
from versekin.sources.workspace import (
    checkpoint,
    checkpoint_and_count,
    new_scratch_path,
)

SHORTLIST_LENGTH = 50


def save_song_index(vectors: DataFrame, index_dir: str) -> None:
    """Build and publish an updatable index of all non-zero (song_id, vector) rows."""
    rows = spread(_to_index_rows(vectors), "id")
    with new_release(vectors.sparkSession, index_dir) as release:
        VectorIndex.build(*checkpoint_and_count(rows)).save(release)


def update_song_index(
    changes: DataFrame, vectors: DataFrame, index_dir: str, dimensions: int = DIMENSIONS
) -> None:
    """Apply song upserts and deletes to a saved index, keeping its existing cells.

    ``vectors`` has (change_id, vector). An upsert without a valid vector deletes the song.
    """
    spark = changes.sparkSession
    ledger = Ledger(PublishedTables(spark, index_dir), changes)
    index = VectorIndex.load(spark, index_dir)
    if not ledger.n_winners:
        return
    upserts = _to_index_rows(with_vectors(ledger.winners, vectors, dimensions))
    if index.count:
        index = index.updated(
            ledger.winners.selectExpr("song_id AS id"), ledger.n_winners, upserts
        )
    else:
        index = VectorIndex.build(*checkpoint_and_count(upserts))
    with new_release(spark, index_dir) as release:
        index.save(release)
        ledger.save(release)


def search_song_index(
    spark: SparkSession,
    index_dir: str,
    k: int = NUM_NEIGHBOURS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the nearest neighbours of every indexed song as (id, similar_id, cosine, rank).

    Songs upserted after the index was built may be far from every centroid, so their recall is
    measured separately, both as queries and as neighbours of other songs.
    """
    tables = PublishedTables(spark, index_dir)
    saved_index = VectorIndex.load(spark, index_dir)
    scan = DenseScan(k)

    def search(rows: DataFrame, n_rows: int) -> DataFrame:
        index = VectorIndex.of_members(
            rows.withColumn("tag", col("id")), saved_index.centres
        )
        samples = [sample_ground_truth(index.members, n_rows, scan)]
        if tables.has(Ledger.TABLE):
            changed_ids = tables.read(Ledger.TABLE).selectExpr("song_id AS id")
            queries, ground_truth = samples[0]
            changed_queries = sample_calibration_queries(
                index.members.join(changed_ids, "id", "left_semi")
            )
            changed_neighbours = ground_truth.join(
                changed_ids.toDF("similar_id"), "similar_id", "left_semi"
            )
            samples.append((queries, changed_neighbours))
            samples.append(
                (
                    changed_queries,
                    scan.everywhere(
                        changed_queries, index.members, CALIBRATION_ROWS, n_rows
                    ),
                )
            )
        index = replace(
            index,
            probes=max(index.reaching(*sample, recall).probes for sample in samples),
        )
        return index.approximate(index.members.drop("cell"), scan).drop("tag")

    return search_top_k_with_dedup(
        saved_index.members.drop("tag"), saved_index.count, k, search
    )


def index_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NUM_NEIGHBOURS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update a saved index incrementally and return every indexed song's nearest neighbours."""
    index_dir = output_dir or new_scratch_path(spark, "index")
    if not PublishedTables(spark, index_dir).has(VectorIndex.CELLS_TABLE):
        save_song_index(read_vectors(spark, data_dir), index_dir)
    changes, vectors = (
        read_table(spark, data_dir, name) for name in (CHANGES, CHANGE_VECTORS)
    )
    update_song_index(changes, vectors, index_dir)
    return search_song_index(spark, index_dir, k).select(
        col("id").alias("song_id"),
        "similar_id",
        round_score("cosine").alias("cosine"),
        "rank",
    )


def quantised_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NUM_NEIGHBOURS,
    shortlist: int = SHORTLIST_LENGTH,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Search quantised vectors for each requested song, then rerank the shortlist with full vectors.

    The search reads 1/20 of the full vectors' bytes, and each task decodes its own partition.
    """
    codes_dir = output_dir or new_scratch_path(spark, "codes")
    vectors = read_vectors(spark, model_dir or data_dir)
    quantised_vectors(spark, model_dir or data_dir, output_dir=codes_dir)
    tables = PublishedTables(spark, codes_dir)
    decoded = Codebooks.from_frame(tables.read(CODEBOOKS)).decoded(unhex("code"))
    catalog = (
        tables.read(CODES).select("song_id", "tag", decoded).toDF("id", "tag", "vector")
    )

    songs = checkpoint(requested_songs(read_table(spark, data_dir, REQUESTS), vectors))
    queries = get_search_rows(songs, tag_by_name(vectors))
    neighbours = exact_neighbours(queries, catalog, DenseScan(max(k, shortlist)))
    neighbours = neighbours.selectExpr(
        "id AS song_id", "similar_id", "cosine AS code_cosine"
    )
    neighbours = top_k(
        with_cosines(neighbours, vectors), ["song_id"], closest_first(), k
    )
    cosine_cols = [round_score(name).alias(name) for name in ("code_cosine", "cosine")]
    return neighbours.join(songs, "song_id").select(
        "display_name", "similar_id", *cosine_cols, "rank"
    )


def _to_index_rows(vectors: DataFrame) -> DataFrame:
    nonzero_vectors = vectors.filter(is_nonzero("vector"))
    return nonzero_vectors.selectExpr("song_id AS id", "song_id AS tag", "vector")

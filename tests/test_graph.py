import random
from collections import Counter, defaultdict

import numpy as np

from tests import brute_force
from versekin.operators.graph import connected_components, find_shortest_paths
from versekin.plans import graph

EDGE_SCHEMA = "song_id bigint, similar_id bigint"


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = random.Random(1).sample(range(-500, 1000), 900)
    components = [ids[:600], ids[600:602], ids[602:]]
    edges = [*zip(components[0], components[0][1:]), tuple(components[1])]
    edges += [(leaf, max(components[2])) for leaf in sorted(components[2])[:-1]]
    actual = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA).repartition(8)
    ).collect()
    assert sorted(actual) == sorted(
        (song, min(component)) for component in components for song in component
    )


def test_shortest_paths_have_no_hop_limit(spark):
    edges_df = spark.createDataFrame(
        [(i + 1, i) for i in range(23)] + [(0, 99)], EDGE_SCHEMA
    )
    actual = find_shortest_paths(edges_df, spark.sql("SELECT 0L AS song_id")).collect()
    assert sorted(actual) == [(0, 0, None), *((i, i, i - 1) for i in range(1, 24))]


def test_pagerank_is_within_one_percent_of_exact_solution(spark, awkward_dir):
    edges = brute_force.read(awkward_dir, "song_neighbours")[["song_id", "similar_id"]]
    ids, endpoint_indices = np.unique(edges.to_numpy(int), return_inverse=True)
    transition_matrix = np.zeros((len(ids), len(ids)))
    transition_matrix[*endpoint_indices.reshape(-1, 2).T] = 1
    transition_matrix[~transition_matrix.any(axis=1)] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix.T, np.full(len(ids), 0.15)
    )
    song_ids, ranks = zip(*sorted(graph.song_pagerank(spark, awkward_dir).collect()))
    assert list(song_ids) == ids.tolist()
    np.testing.assert_allclose(ranks, expected, rtol=0.01)


def test_communities_match_reference_label_propagation(spark, sample_dir):
    edges = brute_force.read(sample_dir, "song_neighbours")
    adjacency = defaultdict(set)
    for edge in zip(edges.song_id, edges.similar_id):
        for song in edge:
            adjacency[song].update(edge)
    labels = {song: song for song in adjacency}
    for _ in range(10):
        label_counts = {
            song: Counter(labels[neighbour] for neighbour in adjacency[song])
            for song in adjacency
        }
        labels = {
            song: max(sorted(counts), key=counts.get)
            for song, counts in label_counts.items()
        }
    members = {
        song: [s for s in labels if labels[s] == labels[song]] for song in labels
    }
    expected = sorted(
        (song, min(community), len(community)) for song, community in members.items()
    )
    assert sorted(graph.neighbour_communities(spark, sample_dir).collect()) == expected

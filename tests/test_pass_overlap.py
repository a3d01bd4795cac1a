"""Tests for concurrent execution of exact search passes."""

import threading

from versekin.operators import passes


def test_passes_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=60)
    observed_properties = []
    sc = spark.sparkContext

    def trim(matches):
        barrier.wait()
        observed_properties.append(sc.getLocalProperty("purpose"))
        return matches

    def task(block, candidate_batches):
        return [block for _ in candidate_batches]

    query_passes = passes.plan_query_passes(spark.range(30), 3)
    candidates = spark.range(0, 1, 1, 1)
    sc.setLocalProperty("purpose", "search")
    try:
        result = passes.run_passes(
            query_passes, candidates, 30, task, "id bigint", 10, trim
        )
    finally:
        sc.setLocalProperty("purpose", None)
    assert sorted(row.id for row in result.collect()) == list(range(30))
    assert observed_properties == ["search", "search"]

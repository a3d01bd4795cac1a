"""Tests that filtering by id returns the same rows with broadcast, prefilter and shuffle joins."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.made_up_documents import documents, add_conflicting_columns
from versekin.llm.rows import filter_by_ids, prefilter_by_ids, without


@pytest.mark.parametrize(
    "count", [6, 2 * 10**6, 10**9], ids=["broadcast", "sieve", "shuffle"]
)
def test_all_join_strategies_return_same_rows(spark, count):
    doc_ids = [*range(-3, 20), 4, 5, None, None]
    docs = add_conflicting_columns(
        documents(spark, [(doc_id, "text") for doc_id in doc_ids])
    )
    docs = docs.withColumns(dict.fromkeys(["word", "bits", "sieve"], lit(0)))
    docs = docs.withColumn("doc_id", col("doc_id").cast("int"))
    ids = documents(spark, [(doc_id, None) for doc_id in (-2, 4, 9, 9, 99, None)])
    matched_df = filter_by_ids(docs, ids, count)
    unmatched_df = without(docs, ids, count)
    assert matched_df.columns == unmatched_df.columns == docs.columns
    assert Counter(row.doc_id for row in matched_df.collect()) == Counter([-2, 4, 4, 9])
    assert Counter(row.doc_id for row in unmatched_df.collect()) == Counter(
        doc_ids
    ) - Counter([-2, 4, 4, 9])


def test_prefilter_has_few_false_positives_and_join_removes_them(spark):
    docs, ids = (spark.range(0, 6_000_000, step).toDF("doc_id") for step in (1, 4))
    assert 1_500_000 < prefilter_by_ids(docs, ids, 1_500_000).count() < 1_515_000
    assert filter_by_ids(docs, ids, 1_500_000).count() == 1_500_000
    assert without(docs, ids, 1_500_000).count() == 4_500_000

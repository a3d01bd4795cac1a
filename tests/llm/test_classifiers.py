"""Tests for the language, toxicity and quality classifiers. Sentences and insults are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.llm.made_up_documents import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from versekin.llm import quality, queries
from versekin.llm.language import LanguageProfiles
from versekin.llm.ngrams import count_ngrams
from versekin.llm.rows import join_labels
from versekin.llm.toxicity import ToxicityModel

ENGLISH = "the weather in the north is rather wet and the nights are long"
GERMAN = "das Wetter im Norden ist ziemlich feucht und die Nächte sind lang"
RUSSIAN = "погода на севере довольно сырая и ночи длинные"


def held_out(df, data_dir: str, table: str):
    scored = df.toPandas()
    assert (
        len(scored) == scored.doc_id.nunique() == 1000
        and scored.score.between(0, 1).all()
    )
    return scored[scored.held_out].merge(brute_force.read(data_dir, table), on="doc_id")


@pytest.mark.parametrize("sizes", [range(1, 4), range(4, 9)], ids=str)
def test_ngrams_are_counted_within_words_and_across_windows(sizes):
    texts = ["", "7", "A", "Abab, ABAB-ab!", RUSSIAN, f"{GERMAN}. " * 9000 + "Ende"]
    row_indices, _, counts = count_ngrams(pa.array(texts), sizes)
    for row_index, text in enumerate(texts):
        expected = Counter()
        for word, freq in Counter(
            f" {w} " for w in re.findall(r"[^\W\d]+", text.lower())
        ).items():
            for ngram in (
                word[i : i + n] for n in sizes for i in range(len(word) - n + 1)
            ):
                expected[ngram] += freq * (ngram != " ")
        assert sorted(counts[row_indices == row_index]) == sorted((+expected).values())


def test_language_id_selects_nearest_profile_and_handles_edge_cases(spark):
    examples = [
        (ENGLISH, "en"),
        (ENGLISH, "tie"),
        (GERMAN, "de"),
        (RUSSIAN, None),
        (None, "de"),
    ]
    train_df = documents(spark, [(None, *row) for row in examples * 2], "lang")
    profiles = LanguageProfiles.fit(add_conflicting_columns(train_df))
    texts = [
        ENGLISH.upper(),
        "die Nacht ist feucht",
        ENGLISH * 50 + f" {GERMAN}" * 9000,
        RUSSIAN,
    ]
    docs = documents(spark, list(enumerate([*texts, *EDGE_CASE_TEXTS[:4]])))
    predictions = docs.select(
        "doc_id", profiles.identify("text"), profiles.accepts("text")
    )
    rows = sorted(predictions.collect())
    assert [row[1].lang for row in rows] == ["en", "de", "de", "de", *["und"] * 4]
    assert [row[1].score for row in (rows[0], *rows[3:])] == [1, 0, 0, 0, 0, 0]
    assert [row[2] for row in rows] == [True] * 3 + [False] * 5


def test_empty_profiles_predict_undetermined_and_reject_only_texts_without_letters(
    spark,
):
    profiles = LanguageProfiles.fit(documents(spark, [], "lang"))
    docs = documents(spark, [(1, ENGLISH), (2, "42")])
    predictions = docs.select(
        "doc_id", profiles.identify("text"), profiles.accepts("text")
    )
    assert sorted(predictions.collect()) == [
        (1, ("und", 0), True),
        (2, ("und", 0), False),
    ]


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    holdout = held_out(
        queries.document_languages(spark, sample_dir), sample_dir, "documents"
    )
    assert (
        300 < len(holdout) < 370 and (holdout.lang_pred == holdout.lang).mean() >= 0.99
    )


def test_single_insult_flags_text_as_toxic_regardless_of_length(spark):
    rows = [
        (i, ENGLISH, "0") if i % 4 else (i, f"{ENGLISH} you numbskull", "1")
        for i in range(80)
    ]
    rows += [(80, None, "0"), (81, "numbskull", None), rows[0]]
    model = ToxicityModel.fit(
        add_conflicting_columns(documents(spark, rows, "toxic")), label_col="toxic"
    )
    texts = [f"{ENGLISH} " * 9000 + "NUMBSKULLS!", ENGLISH, *EDGE_CASE_TEXTS]
    scored = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    toxic_score, *clean_scores = (score for _, score in sorted(scored.collect()))
    assert (
        toxic_score > 0.7 and 0 < max(clean_scores) < 0.1 and (model.ratios > 0).all()
    )


@pytest.mark.parametrize("labels, score", [("", 0.5), ("000", 0.2), ("01", 0.5)])
def test_toxicity_falls_back_to_class_prior_without_informative_features(
    spark, labels, score
):
    model = ToxicityModel.fit(
        documents(spark, [(1, ENGLISH, label) for label in labels], "label")
    )
    [actual] = documents(spark, [(1, GERMAN)]).select(model.score("text")).first()
    assert actual == pytest.approx(score)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    holdout = held_out(
        queries.document_toxicity(spark, sample_dir), sample_dir, "labels"
    )
    positive_rates = holdout.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.7 and positive_rates[0] <= 0.02
    assert (holdout.predicted == (holdout.score >= 0.7)).all()


def test_held_out_quality_is_predicted_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_quality = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    holdout = held_out(
        queries.document_quality(spark, str(tmp_path)), sample_dir, "labels"
    )
    assert (holdout.predicted == holdout.quality).mean() >= 0.97
    assert (holdout.predicted == (holdout.score >= 0.3)).all()


def test_preference_pairs_match_positives_to_negatives_and_cover_all_labelled_rows(
    spark,
):
    label_expr = "if(id = 22, NULL, int(id > 4)) AS label"
    df = spark.range(23).selectExpr(
        "id AS doc_id", "array(float(id)) AS features", label_expr
    )
    pairs = [
        (winner, loser)
        for [winner], [loser] in quality.build_preference_pairs(df, 2).collect()
    ]
    assert Counter(winner for winner, _ in set(pairs)) == dict.fromkeys(range(5, 22), 2)
    assert {loser for _, loser in pairs} == set(range(5))
    single_class_pairs = quality.build_preference_pairs(df.where("label = 1"))
    assert quality.QualityRanker.fit(single_class_pairs).weights == ()


def test_ranker_weights_match_preference_log_odds(spark):
    a, b = [1.0, 0.0], [0.0, 0.0]
    pairs = spark.createDataFrame(
        [(a, b)] * 30 + [(b, a)] * 10 + [(a, None)], ["winner", "loser"]
    )
    assert quality.QualityRanker.fit(pairs).weights == pytest.approx(
        [np.log(3), 0], abs=0.02
    )


def test_quantile_threshold_rejects_target_fraction_without_splitting_ties(spark):
    values = [-900.0, 1.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    ranked = spark.createDataFrame(
        [(x, int(x > 3)) for x in values], ["strength", "label"]
    )
    distribution = quality.StrengthDistribution.of(ranked)
    n_rejected = [
        sum(x < distribution.quantile(q) for x in values) for q in (0, 0.2, 0.3, 0.5, 1)
    ]
    assert n_rejected == [0, 2, 2, 5, 10]
    assert (
        distribution.best_share(ranked),
        distribution.best_share(ranked.limit(0)),
    ) == (0.6, 0)
    assert quality.StrengthDistribution.of(ranked.limit(0)).quantile(0.5) == 0


def test_quality_features_are_finite_and_include_end_of_long_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 90_000), generate_text(1, 90_000) + "!"]
    docs = documents(spark, list(enumerate(texts)))
    features_df = docs.select("doc_id", quality.extract_quality_features("text"))
    features = np.array([row[1] for row in sorted(features_df.collect())])
    assert np.isfinite(features).all() and not features[:2].any()
    assert (features[-1] != features[-2]).any()


def test_join_labels_ignores_nulls_and_takes_max_on_conflict(spark):
    rows = [(1, 0), (1, 1), (2, None), (None, 1), (3, 0)]
    labels = spark.createDataFrame(rows, ["doc_id", "toxic"])
    docs = add_conflicting_columns(
        documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    )
    assert sorted(
        join_labels(docs, labels, "toxic").select("text", "label").collect()
    ) == [
        ("a", 1),
        ("c", 0),
    ]

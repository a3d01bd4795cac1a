import sys
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col

from versekin.functions import scores, text, times, vectors


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return df.select(column_fn(col("x")).alias("y")).toArrow()["y"].to_pylist()


def test_unicode_spaces_match_python_whitespace():
    assert set(text.UNICODE_SPACES) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }


def test_clean_text_strips_whitespace_then_truncates_by_code_point(spark):
    texts = ["\t\xa0abcd", "a\U0001f3b5bc", "a  b", "\u3000 ", None]
    cleaned = evaluate(spark, lambda x: text.clean_text(x, 2), texts, "string")
    assert cleaned == ["ab", "a\U0001f3b5", "a ", "", None]


def test_clean_text_does_not_truncate_without_a_limit(spark):
    long_text = "la" * 5000
    assert evaluate(
        spark, lambda x: text.clean_text(x, None), [f" {long_text}\n"], "string"
    ) == [long_text]


def test_whitespace_and_word_tokenisers(spark):
    texts = ["Red,  sky  \r\nThe END", "a b  ", "", "Don't été_2 42"]
    assert evaluate(spark, text.split_at_whitespace, texts, "string") == [
        ["red,", "", "sky", "", "", "", "the", "end"],
        ["a", "b"],
        [""],
        ["don't", "été_2", "42"],
    ]
    assert evaluate(spark, text.extract_words, texts, "string") == [
        ["red", "sky", "the", "end"],
        [],
        [],
        ["don", "été_2", "42"],
    ]


@pytest.mark.parametrize(
    "stop_words, kept",
    [(["the"], ["sky", "the,", "sky"]), ([], ["sky", "the", "the,", "sky"])],
)
def test_stop_word_removal_preserves_order_and_duplicates(spark, stop_words, kept):
    tokens = [["sky", "the", "the,", "sky"]]
    remove_stop_words = partial(text.without_stop_words, stop_words=stop_words)
    assert evaluate(spark, remove_stop_words, tokens, "array<string>") == [kept]


def test_match_score_truncates_and_clamps_with_float_tolerance(spark):
    cosines = [0.9999999, 1.0000002, 0.3959, 0.29, -0.8, None]
    assert evaluate(spark, scores.match_score, cosines, "double") == [
        100,
        100,
        39,
        29,
        0,
        None,
    ]


def test_converts_between_cosine_similarity_and_euclidean_distance(spark):
    distances = evaluate(
        spark, scores.cosine_to_euclidean, [0.395, 1 + 1e-15, -1.0], "double"
    )
    assert distances == pytest.approx([1.1, 0, 2])
    assert scores.euclidean_to_cosine(1.1) == pytest.approx(0.395)


def test_normalisation_handles_nonzero_near_zero_and_empty_vectors(spark):
    actual = evaluate(
        spark, vectors.unit, [[3.0, -4.0], [0.0, 1e-14], []], "array<double>"
    )
    assert actual == [[0.6, -0.8], [0, 0], []]


def test_constant_array_preserves_double_precision(spark):
    values = [0.1 + 0.2, 5e-324, 1 / 3]
    assert (
        spark.range(1).select(vectors.constant_array(values, "double")).first()[0]
        == values
    )


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        datetime(2025, 3, 9, 0, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 1, tzinfo=UTC),
    ]
    truncate_to_hour = partial(times.period_start, span=timedelta(hours=1))
    hours = evaluate(spark, truncate_to_hour, timestamps, "timestamp")
    assert hours == [timestamp.replace(minute=0) for timestamp in timestamps]
    days = evaluate(spark, times.utc_date, timestamps, "timestamp")
    assert days == [date(2025, 3, 9), date(1969, 12, 31)]

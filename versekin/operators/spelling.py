"""An exact join of strings on edit distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    rint,
    sequence,
    substring,
    when,
    xxhash64,
)

from versekin.functions.vectors import constant_array
from versekin.operators.shuffles import broadcast_if_small, skew_join
from versekin.sources.workspace import checkpoint, checkpoint_and_count

GROUP_ROWS = 64


def edit_distance_join(
    typed: DataFrame, known: DataFrame, max_edits: int, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Join ``typed`` to ``known`` strings within ``max_edits``, returning (typed, known, edits).

    If a string is split into ``max_edits + 1`` segments, at least one is unchanged by the edits, so
    only strings that share a segment can match. Some segments are very common, such as the name of
    a prolific artist. Groups with more than ``group_rows`` rows on both sides therefore drop the
    shared segment and are split again on the remainder, until comparing within groups is cheap.
    """
    length = F.length("name")
    candidate_lengths = explode(
        sequence(greatest(length - max_edits, lit(0)), length + max_edits)
    )
    df = typed.selectExpr("typed AS name", "true AS is_typed").withColumn(
        "size", candidate_lengths
    )
    df = df.union(known.selectExpr("known AS name", "false").withColumn("size", length))
    df = df.withColumns({"rest": col("name"), "group": xxhash64("size")})

    final_groups = []
    while True:
        df = checkpoint(_group_by_segments(df, max_edits))
        min_side_count = least(count_if("is_typed"), count_if(~col("is_typed")))
        group_sizes = (
            df.filter(col("size") > max_edits)
            .groupBy("group")
            .agg(min_side_count.alias("n"))
        )
        oversized_groups, n_oversized = checkpoint_and_count(
            group_sizes.filter(col("n") > group_rows)
        )
        if not n_oversized:
            break
        oversized_groups = broadcast_if_small(oversized_groups, n_oversized)
        final_groups.append(skew_join(df, oversized_groups, ["group"], "left_anti"))
        df = skew_join(df, oversized_groups, ["group"], "left_semi")

    df = reduce(DataFrame.unionByName, final_groups, df)
    candidates = skew_join(
        df.filter("NOT is_typed").selectExpr("group", "name AS known"),
        df.filter("is_typed").selectExpr("group", "name AS typed"),
        ["group"],
    )
    edits = levenshtein("typed", "known", max_edits).alias("edits")
    return candidates.select("typed", "known", edits).filter("edits >= 0").distinct()


def _group_by_segments(df: DataFrame, max_edits: int) -> DataFrame:
    """Subdivide groups by each segment of ``rest``, whose length in a known string is ``size``.

    A segment may be shifted in a typed string. Only a few shifts need checking, since there is
    always an unchanged segment with no more edits than segments on each side of it.
    """
    segment_shifts = [
        (i, shift) for i in range(max_edits + 1) for shift in range(-i, i + 1)
    ]
    segment = col("option")[0]
    shift = col("option")[1]
    segment_length = col("size") / (max_edits + 1)
    start, end = (rint(n * segment_length).cast("int") for n in (segment, segment + 1))
    edits_after = F.abs(F.length("rest") - col("size") - shift)
    is_valid_shift = when(
        col("is_typed"), edits_after <= max_edits - segment
    ).otherwise(shift == 0)
    in_bounds = (start + shift >= 0) & (end + shift <= F.length("rest"))
    position, width = start + shift + 1, end - start
    return (
        df.withColumn("option", explode(constant_array(segment_shifts, "array<int>")))
        .filter(is_valid_shift & in_bounds)
        .select(
            "name",
            "is_typed",
            (col("size") - width).alias("size"),
            overlay("rest", lit(""), position, width).alias("rest"),
            xxhash64("group", segment, substring("rest", position, width)).alias(
                "group"
            ),
        )
    )

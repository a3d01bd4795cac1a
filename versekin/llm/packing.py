"""Pack pieces into training sequences using the minimum bin slack heuristic (Gupta and Ho 1999).

Pieces of equal length are interchangeable, so the packing plan needs only a length histogram. The
plan's size depends on the sequence capacity rather than the corpus size. It is global, so no
capacity is wasted at partition boundaries. Pieces are then assigned to slots in the plan by rank.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from versekin.operators.ordering import number_rows
from versekin.operators.shuffles import broadcast_if_small
from versekin.sources.workspace import stage

SEQUENCE_TOKENS = 4096

_RUN_COLUMNS = (
    "length first_rank n_pieces per_sequence first_sequence first_offset".split()
)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, replacing any columns of those names.

    Each row needs a ``length`` from 1 to ``capacity``. Sequences are numbered from 0 and filled
    without gaps. Rows of equal length are assigned in (doc_id, piece) order, and only those three
    columns are sorted. Duplicate rows each get their own slot. Empty input returns an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(struct("*").alias("row"))
    rows = stage(rows.withColumn("id", monotonically_increasing_id()))
    sort_keys = rows.select("id", "row.length", "row.doc_id", "row.piece")
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(sort_keys.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    rank_ranges = _build_rank_ranges(length_counts, capacity)
    rank_ranges = broadcast_if_small(
        pieces.sparkSession.createDataFrame(rank_ranges), len(rank_ranges)
    )
    ranked = number_rows(sort_keys, ["length", "doc_id", "piece", "id"], "rank")
    assignments = ranked.join(rank_ranges, "length").withColumn(
        "nth", expr("rank - first_rank")
    )
    assignments = assignments.filter("nth >= 0 AND nth < n_pieces").selectExpr(
        "id",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )
    packed = rows.join(
        broadcast_if_small(assignments, sum(length_counts.values())), "id"
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and each piece's offset and doc_id."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of piece lengths, each with the number of sequences that use it.

    Each sequence starts with the longest remaining piece (Fleszar and Hindi 2002) and is completed
    with the best-fitting combination of the other pieces. That combination stays optimal until one
    of its lengths has too few pieces left, so it is repeated as many times as possible.
    """
    remaining = Counter(length_counts)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        combination = find_best_fit_combination(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        combination[longest] += 1
        n_sequences = min(
            remaining[length] // per_sequence
            for length, per_sequence in combination.items()
        )
        for length, per_sequence in combination.items():
            remaining[length] -= per_sequence * n_sequences
            if not remaining[length]:
                lengths.remove(length)
        yield combination, n_sequences


def find_best_fit_combination(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> Counter:
    """Return the combination of piece lengths with the largest sum that fits in ``capacity``.

    ``lengths`` must be ascending. This solves subset sum with a bitset: bit s of ``reachable`` is
    set if the pieces tried so far can sum to s. Long pieces are tried first and the search stops at
    an exact fit, which saves short pieces for smaller gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for i in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[i]
        for _ in range(min(available[length], capacity // length)):
            next_reachable = reachable | reachable << length & capacity_mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    combination = Counter()
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            combination[length] += 1
            total -= length
    return combination


def _build_rank_ranges(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the packing plan as ranges of consecutive ranks, ranking pieces by length from 1."""
    next_rank, rank = {}, 1
    for length in sorted(length_counts):
        next_rank[length], rank = rank, rank + length_counts[length]
    rank_ranges, sequence_id = [], 0
    for combination, n_sequences in plan_sequences(length_counts, capacity):
        offset = 0
        for length, per_sequence in sorted(combination.items(), reverse=True):
            rank_range = (
                length,
                next_rank[length],
                per_sequence * n_sequences,
                per_sequence,
                sequence_id,
                offset,
            )
            rank_ranges.append(dict(zip(_RUN_COLUMNS, rank_range)))
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        sequence_id += n_sequences
    return pa.Table.from_pylist(
        rank_ranges, pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))
    )

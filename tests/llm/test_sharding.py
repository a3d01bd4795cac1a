from collections import Counter

import pytest

from tests.llm.made_up_documents import (
    documents,
    generate_text,
    add_conflicting_columns,
)
from versekin.llm import queries
from versekin.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)


@pytest.mark.parametrize("count", [1, 7, 256])
def test_lookup_table_is_balanced_and_independent_of_shard_order(count):
    table = build_lookup_table(make_shard_names(count))
    slot_counts = Counter(table)
    assert (
        len(slot_counts) == count
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )
    assert build_lookup_table(2 * make_shard_names(count)[::-1]) == table


def test_adding_a_shard_moves_few_slots_between_existing_shards():
    before = build_lookup_table(make_shard_names(50))
    after = build_lookup_table(make_shard_names(51))
    extra_moves = sum(old != new != "shard-00050" for old, new in zip(before, after))
    assert extra_moves < 0.01 * len(before)


@pytest.mark.parametrize("count, size", [(3, 100), (0, 7), (8, 7), (1, 2**31 - 1)])
def test_lookup_table_rejects_invalid_shard_count_or_size(count, size):
    with pytest.raises(ValueError):
        build_lookup_table(make_shard_names(count), size)


def test_each_row_is_written_once_to_its_assigned_shard(spark, tmp_path):
    rows = [
        *((i, "same") for i in range(40)),
        (3, "same"),
        (None, None),
        (None, generate_text(1, 9000)),
    ]
    names = make_shard_names(3)
    docs = add_conflicting_columns(documents(spark, rows))
    write_shards(assign_shards(docs, names, table_size=13), f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards").collect()
    table = build_lookup_table(names, 13)
    assert Counter((row.doc_id, row.text, row.key) for row in written) == Counter(
        (*row, "key") for row in rows
    )
    assert all(row.shard == table[row.slot] for row in written)
    assert len({(row.doc_id, row.shard) for row in written}) == 41
    assert assign_shards(documents(spark, []), names, table_size=13).collect() == []


def test_corpus_is_sharded_evenly_without_a_shuffle(spark, sample_dir, capsys):
    sharded_df = queries.sharded_documents(spark, sample_dir, shards=4)
    shard_sizes = Counter(row.shard for row in sharded_df.collect())
    sharded_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert shard_sizes.total() == 1000 and min(shard_sizes.values()) > 200

import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from revlake.llm import queries
from revlake.llm.sharding import SlotMapStore, assign_shards, rebalance, write_shards
from revlake.llm.tables import read_table
from tests.llm.corpus import documents, generate_text
from tests.support import assert_tables_equal, collect_sorted_rows, sample_dir, settings


@pytest.fixture
def maps(spark, tmp_path):
    return SlotMapStore(spark, f"{tmp_path}/maps")


@pytest.fixture(scope="module")
def texts():
    rng = Random(6)
    return [generate_text(rng, rng.randrange(1, 40)) for _ in range(3000)]


def assert_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += len(row.text) + 1
        positions_by_shard[row.shard].append(row.position)
    assert sorted(shard_sizes) == list(range(num_shards))
    assert max(shard_sizes.values()) <= 1.02 * min(shard_sizes.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_adding_shard_moves_minimal_data_and_retains_old_slot_maps(spark, maps, texts):
    docs_df = documents(spark, enumerate(texts + texts[:50]))
    initial_map = rebalance(docs_df, maps, 8)
    assert rebalance(docs_df, maps, 8) == initial_map
    before, after = (
        sorted(assign_shards(docs_df, slot_map).collect())
        for slot_map in (initial_map, rebalance(docs_df, maps, 9))
    )
    assert_balanced_and_contiguous(before, 8)
    assert_balanced_and_contiguous(after, 9)
    assert len({(row.text, row.shard) for row in after}) == len(set(texts))
    moved_chars = sum(
        len(old.text) for old, new in zip(before, after) if old.shard != new.shard
    )
    assert moved_chars < 0.13 * sum(map(len, texts))

    assert_balanced_and_contiguous(
        assign_shards(docs_df, rebalance(docs_df, maps, 3)).collect(), 3
    )
    assert (maps.versions(), maps.read(1)) == ([1, 2, 3], initial_map)


def test_duplicate_group_larger_than_a_shard_is_split(spark, maps, texts):
    docs_df = documents(spark, enumerate(texts + ["the same again " * 9] * 1500))
    slot_map = rebalance(docs_df, maps, 8)
    assert len(slot_map.spread) == 1
    assert_balanced_and_contiguous(assign_shards(docs_df, slot_map).collect(), 8)


def test_small_groups_stay_colocated_when_sharing_slot_with_hot_key(spark, maps, texts):
    hot_text = "the same again " * 9
    docs_df = documents(spark, enumerate(texts * 2 + [hot_text] * 3000))
    rows = assign_shards(docs_df, rebalance(docs_df, maps, 8, slots=256)).collect()
    assert len({row.shard for row in rows if row.text == hot_text}) == 8
    assert len({(row.text, row.shard) for row in rows if row.text != hot_text}) == len(
        set(texts)
    )


def test_write_shards_preserves_rows_and_order_regardless_of_partitioning(
    spark, maps, texts, tmp_path
):
    docs_df = documents(spark, enumerate(texts))
    slot_map = rebalance(docs_df, maps, 2)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        write_shards(assign_shards(docs_df.repartition(5), slot_map), f"{tmp_path}/out")
    files = sorted(Path(tmp_path, "out").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [
        doc_id
        for *_, doc_id in collect_sorted_rows(
            assign_shards(docs_df, slot_map), "shard", "position", "doc_id"
        )
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, maps):
    assert assign_shards(no_docs, rebalance(no_docs, maps, 4)).isEmpty()
    assigned_df = assign_shards(odd_docs, rebalance(odd_docs, maps, 4))
    assert_tables_equal(
        assigned_df.drop("virtual_slot", "shard", "position"),
        odd_docs.drop("shard", "position"),
    )
    assert (
        len(set(collect_sorted_rows(assigned_df, "shard", "position")))
        == odd_docs.count()
    )
    with pytest.raises(ValueError):
        rebalance(odd_docs, maps, 0)


def test_shard_assignment_reports_size_and_checksum_for_every_document(spark):
    data_dir = sample_dir("sf0.001")
    doc_rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in doc_rows
    ]
    assert (
        collect_sorted_rows(
            queries.shard_assignment(spark, data_dir), "doc_id", "size", "text_crc32"
        )
        == expected
    )

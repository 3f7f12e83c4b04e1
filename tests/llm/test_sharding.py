"""Test that sharding produces balanced shards with a small edge cut."""

import random
import zlib

import pyarrow.parquet as pq
from pyspark.sql import Row

from meshwatch.llm import queries
from meshwatch.llm.sharding import assign_shards, grant_moves, write_shards
from meshwatch.sources.tables import create_small_df
from tests.llm.support import group_rows, read_document_texts


def assign(spark, doc_sizes, edges, num_shards, **options):
    docs_df = create_small_df(spark, doc_sizes, "doc_id long, size long").selectExpr(
        "*", "7 AS shard", "'own' AS lot"
    )
    edges = create_small_df(spark, edges, "doc_id long, neighbour long")
    return assign_shards(docs_df, edges, num_shards, **options).collect()


def get_shard_sizes(rows):
    shards = group_rows(rows, "shard").values()
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    return [sum(row.size for row in shard) for shard in shards]


def test_dataset_shards_are_balanced_and_duplicates_are_colocated(spark, data_dir):
    texts = read_document_texts(data_dir)
    rows = queries.balanced_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(8))
    assert max(get_shard_sizes(rows)) - min(get_shard_sizes(rows)) <= max(
        row.size for row in rows
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_oversized_group_fills_shard_without_exceeding_capacity(spark):
    rows = assign(
        spark,
        [(doc_id, 1) for doc_id in range(1_203)],
        [(leaf, 0) for leaf in range(400)],
        8,
    )
    assert sorted(set(get_shard_sizes(rows))) == [150, 151]
    hub_shard = next(row.shard for row in rows if row.doc_id == 0)
    assert sum(row.shard == hub_shard for row in rows if row.doc_id < 400) >= 140


def test_small_groups_stay_colocated_under_skew(spark):
    large_group_edges = [(leaf, 0) for leaf in range(1_000)]
    small_group_edges = [(member, member // 10 * 10) for member in range(1_000, 1_800)]
    rows = assign(
        spark,
        [(doc_id, 1) for doc_id in range(3_000)],
        large_group_edges + small_group_edges,
        8,
    )
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert get_shard_sizes(rows) == [375] * 8
    assert all(
        shard_by_doc[member] == shard_by_doc[root] for member, root in small_group_edges
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded_df = (
        spark.range(400)
        .selectExpr("int(id % 2) AS shard", "id DIV 2 AS slot")
        .repartition(3)
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard in range(2):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert len(part_files) > 1 and slots == list(range(200))


def test_communities_are_colocated_when_every_document_has_edges(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(600)
        for _ in range(5)
    ]
    rows = assign(spark, [(node, 10) for node in range(600)], edges, 4, slack=0.1)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert max(get_shard_sizes(rows)) <= 1_500 * 1.1 + 10
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.15 * len(edges)


def test_outgoing_moves_free_capacity_unless_rejected():
    def make_move(shard, target, priority, size):
        return Row(shard=shard, target=target, priority=priority, size=size)

    assert grant_moves(
        [make_move(0, 1, 5, 4), make_move(1, 0, 2, 4)], [10, 10], 10
    ) == ([-1, -1], [10, 10])
    moves = [make_move(0, 1, 5, 4), make_move(0, 1, 1, 3), make_move(1, 0, 2, 4)]
    assert grant_moves(moves, [10, 10], 10) == ([-1, 1], [10, 10])
    assert grant_moves(
        [make_move(0, 1, 5, 6), make_move(1, 0, 2, 4)], [10, 10], 10
    ) == ([2, 5], [10, 10])


def test_handles_edge_cases_and_empty_input(spark):
    doc_sizes = [(1, 5), (1, 5), (2, None), (None, 3), (4, 0), (5, 10**12)]
    rows = assign(spark, doc_sizes, [(1, 2), (2, 1), (1, 1), (4, 99), (None, 5)], 3)
    assert (
        len(rows) == 6
        and sum(get_shard_sizes(rows)) == 10**12 + 13
        and {row.lot for row in rows} == {"own"}
    )
    assert len({row.shard for row in rows if row.doc_id in (1, 2)}) == 1
    assert assign(spark, [], [], 1) == []

import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from footfall.llm.sharding import assign_shards, with_curve_index, write_shards
from footfall.sources.tables import table_from_rows
from tests.support import to_multiset, physical_plan


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 4), ("xy", 4), ("xyz", 3), ("wxyz", 1)]
)
def test_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells_df = table_from_rows(
        spark, list(product(range(2**bits), repeat=len(axes))), list(axes)
    )
    indexed_df = with_curve_index(
        cells_df.withColumn("cell", F.array(*axes)), axes, bits
    )
    traversal = sorted(indexed_df.select("curve_index", "cell").collect())
    assert [index for index, _ in traversal] == list(range(2 ** (bits * len(axes))))
    assert all(
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell)) == 1
        for prev, curr in pairwise(traversal)
    )


def test_edge_case_rows_get_contiguous_slots_in_balanced_shards(
    docs, rows, no_coalescing
):
    assignments_df = assign_shards(docs, ["id", "a.b", "doc_id"], shards=3, bits=3)
    assert "Python" not in physical_plan(assignments_df)
    assignments = sorted(
        assignments_df.collect(), key=lambda row: (row.shard, row.slot)
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(row[:3] for row in assignments) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert [row.curve_index for row in assignments] == sorted(
        row.curve_index for row in assignments
    )

    sizes_by_shard = defaultdict(list)
    for row in assignments:
        assert row.slot == len(sizes_by_shard[row.shard])
        sizes_by_shard[row.shard].append(row.size)
    sizes = [row.size for row in assignments]
    assert set(sizes_by_shard) <= {0, 1, 2}
    assert all(
        abs(sum(sizes_by_shard[shard]) - sum(sizes) / 3) <= max(sizes)
        for shard in range(3)
    )


def test_hot_key_is_distributed_evenly_across_shards(spark):
    skewed_df = spark.range(80).selectExpr(
        "id AS doc_id", "'same' AS text", "'hot' AS source"
    )
    assignments_df = assign_shards(skewed_df, ["source"], 8, bits=2)
    assert to_multiset(assignments_df.select("shard", "slot")) == to_multiset(
        product(range(8), range(10))
    )


def test_written_shards_can_be_pruned_on_either_dimension(spark, tmp_path):
    grid_df = spark.range(256).selectExpr(
        "id AS doc_id", "'t' AS text", "exp(id % 16) AS x", "chr(65 + id div 16) AS y"
    )
    write_shards(
        grid_df.withColumn("shard", F.lit("replaced")),
        str(tmp_path / "shards"),
        ["x", "y"],
        16,
        bits=4,
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(stored_df.select(*grid_df.columns)) == to_multiset(grid_df)
    distinct_counts_df = stored_df.groupBy("shard").agg(
        F.count_distinct("x"), F.count_distinct("y")
    )
    assert to_multiset(distinct_counts_df) == to_multiset(
        (shard, 4, 4) for shard in range(16)
    )


def test_empty_input_returns_no_shards_and_invalid_settings_raise(no_docs):
    assert assign_shards(no_docs, ["doc_id"], 8, bits=2).count() == 0
    for dimensions, n_shards in (([], 8), (["doc_id"], 0)):
        with pytest.raises(ValueError):
            assign_shards(no_docs, dimensions, n_shards)

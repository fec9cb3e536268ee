import zlib

import pyarrow.parquet as pq
import pytest

from ratingloom.llm import queries
from ratingloom.llm.sharding import assign_shards, write_shards
from tests.support import physical_plan, collect_sorted


@pytest.fixture
def skewed(spark):
    source = "CASE WHEN id < 3000 THEN 'hot' WHEN id < 4200 THEN 'warm' WHEN id < 4900 THEN NULL ELSE 'rare' END"
    return spark.range(5_003).selectExpr(
        "id AS doc_id", "string(id % 7) AS text", f"{source} AS source"
    )


def assert_balanced_and_contiguous(sharded, num_shards):
    slots = sharded.toPandas().groupby("shard").slot.agg(sorted)
    assert set(slots.index) <= set(range(num_shards))
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    sizes = [len(slots.get(shard, [])) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


def test_shards_preserve_source_distribution(skewed):
    sharded = assign_shards(skewed, 13)
    assert_balanced_and_contiguous(sharded, 13)
    totals = dict(collect_sorted(skewed.groupBy("source").count()))
    counts = collect_sorted(sharded.groupBy("shard", "source").count())
    assert len(counts) == 13 * 4
    assert all(abs(count - totals[source] / 13) <= 2 for _, source, count in counts)


def test_single_row_sources_are_distributed_across_shards(skewed):
    docs = skewed.selectExpr(
        "doc_id", "text", "if(doc_id % 5 = 0, string(doc_id), 'hot') AS source"
    )
    counts = collect_sorted(
        assign_shards(docs, 5).where("source <> 'hot'").groupBy("shard").count(),
        "count",
    )
    assert all(150 < count < 250 for (count,) in counts)


def test_assignment_depends_on_seed_but_not_partitioning(skewed):
    baseline = collect_sorted(assign_shards(skewed, 4))
    assert baseline == collect_sorted(assign_shards(skewed.repartition(3), 4))
    assert baseline != collect_sorted(assign_shards(skewed, 4, seed=1))


@pytest.mark.parametrize("doc_id", ["7", "NULL"])
def test_duplicate_and_null_doc_ids_are_distributed_across_shards(skewed, doc_id):
    docs = skewed.selectExpr(
        f"if(doc_id < 1700, {doc_id}, doc_id) AS doc_id", "text", "source"
    )
    sharded = assign_shards(docs, 10)
    assert_balanced_and_contiguous(sharded, 10)
    assert collect_sorted(sharded.drop("shard", "slot")) == collect_sorted(docs)
    counts = collect_sorted(
        sharded.where(f"doc_id <=> {doc_id}").groupBy("shard").count(), "count"
    )
    assert len(counts) == 10 and all(130 < count < 210 for (count,) in counts)
    assert collect_sorted(sharded) == collect_sorted(
        assign_shards(docs.repartition(3), 10)
    )


def test_written_shards_are_in_slot_order(skewed, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(assign_shards(skewed, 3), str(tmp_path / "shards"))
    for shard, size in enumerate([1_668, 1_668, 1_667]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(files) > 1
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))


def test_manifest_covers_all_documents_without_python_udfs(spark, small_dir):
    manifest = queries.shard_manifest(spark, small_dir)
    assert_balanced_and_contiguous(manifest, 40)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in collect_sorted(
            queries.read(spark, small_dir), "doc_id", "text"
        )
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert (
        collect_sorted(manifest, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert not any(
        node in physical_plan(manifest) for node in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("shards", [4, 40])
def test_handles_edge_case_rows(odd_docs, shards):
    sharded = assign_shards(odd_docs, shards)
    assert collect_sorted(sharded.drop("shard", "slot")) == collect_sorted(odd_docs)
    assert_balanced_and_contiguous(sharded.select("shard", "slot"), shards)
    assert collect_sorted(assign_shards(sharded, shards)) == collect_sorted(sharded)


def test_handles_empty_input(documents):
    assert assign_shards(documents([]), 3).isEmpty()

from tierflow.llm import shards


def test_only_the_new_shard_gains_rows(spark):
    ids, tree = spark.range(20_000), shards.EIGHT_SHARDS
    for _ in range(3):
        more = shards.grown(tree)
        new = sum(len(rack) for region in tree for rack in region)
        both = shards.with_shard(shards.with_shard(ids, "id", tree, "old"), "id", more, "new")
        assert both.where(f"new != old AND new != {new}").count() == 0
        share = both.where(f"new = {new}").count() / 20_000
        assert abs(share - 1 / (new + 1)) < 0.01
        tree = more


def test_a_weight_change_moves_rows_only_into_its_subtree(spark):
    before, after = (((1, 1), (1, 1)), ((1, 1), (1, 1))), (((1, 1), (1, 3)), ((1, 1), (1, 1)))
    both = shards.with_shard(shards.with_shard(spark.range(20_000), "id", before, "old"), "id", after, "new")
    assert both.where("old < 4 AND new >= 4").count() == 0  # nothing leaves the region that gained weight
    assert both.where("old < 2 AND new < 2 AND old != new").count() == 0
    share = both.where("new = 3").count() / 20_000
    assert abs(share - 3 / 10) < 0.015


def test_slots_are_gapless_also_for_equal_rows(spark, docs):
    df = docs([(i % 50 or None, "same") for i in range(2000)]).select("doc_id", "text")
    placed = shards.numbered(shards.with_shard(df, "doc_id", shards.EIGHT_SHARDS)).collect()
    assert len(placed) == 2000
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shards.numbered(shards.with_shard(df.limit(0), "doc_id", shards.EIGHT_SHARDS)).count() == 0


def test_odd_documents_all_get_a_place(spark, data_dir):
    rows = shards.shard_documents(spark, f"{data_dir}/odd").collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/odd/documents.parquet").count()
    assert all(0 <= r.shard < 8 and r.grown_shard in (r.shard, 8) and r.size >= 1 for r in rows)

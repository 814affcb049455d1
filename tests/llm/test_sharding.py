import zlib

from corpus import documents, odd_tables, texts
from pyspark.sql import functions as F

from haulage.llm import sharding


def jump(key, shards):
    shard, following = -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_shards_match_the_published_method(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *(zlib.crc32(bytes([i])) ** 2 - 2**63 for i in range(200))]
    frame = spark.createDataFrame([(k,) for k in keys], "key long")
    for shards in (1, 2, 9, 100):
        found = frame.select(sharding.jump_shard(F.col("key"), shards)).collect()
        assert [r[0] for r in found] == [jump(k % 2**64, shards) for k in keys]


def test_documents_get_gapless_slots_and_move_only_to_the_new_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PER_TASK", 2)
    some = texts()
    rows = sharding.shard_documents(documents(spark), 4).toPandas()
    assert len(rows) == len(some) and rows.doc_id.is_unique
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert ((rows.grown_shard == rows.shard) | (rows.grown_shard == 4)).all()
    for row in rows.itertuples():
        text = (some[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))


def test_odd_tables(spark):
    assert {k: sharding.shard_documents(t).count() for k, t in odd_tables(spark).items()} == {"empty": 0, "repeated": 6, "clashing": 3}

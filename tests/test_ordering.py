"""Global positions and shard clustering on generated keys spread over many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from isotherm.operators import cluster_by_key, with_position


def test_positions_follow_the_global_order(spark):
    rng = random.Random(9)
    keys = list({"".join(rng.choice("AZaz09é中") for _ in range(rng.randint(0, 6))) for _ in range(3000)})
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, payload int").repartition(13)
    rows = with_position(df, "key").collect()
    assert sorted(r.position for r in rows) == list(range(1, len(keys) + 1))
    in_order = [r.key for r in sorted(rows, key=lambda r: r.position)]
    assert in_order == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_cluster_by_key_ranks_within_each_shard(spark):
    rng = random.Random(4)
    rows = [(f"K{rng.randrange(200)}", rng.randrange(1880, 1900)) for _ in range(2000)]
    df = spark.createDataFrame(sorted(set(rows)), "station_id string, year int").repartition(7)
    out = cluster_by_key(df, 5, "station_id", "year").collect()
    shards = {}
    for r in out:
        shards.setdefault(r.shard, []).append(r)
    assert set(shards) <= set(range(5))
    assert len({(r.station_id, r.shard) for r in out}) == len({r.station_id for r in out})
    for members in shards.values():
        members.sort(key=lambda r: r.position)
        assert [r.position for r in members] == list(range(1, len(members) + 1))
        assert [(r.station_id, r.year) for r in members] == sorted((r.station_id, r.year) for r in members)
    assert df.select(F.count("*")).first()[0] == len(out)

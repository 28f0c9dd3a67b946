"""Draws of regions and racks, trust that settles, and texts without common lines."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from geopulse.llm import host_trust, repeated_lines, shards
from tests.llm.conftest import sentence


def place(spark, weights, planned):
    rows = spark.range(6000).select("id", F.xxhash64("id").alias("key"))
    return {r.id: r.shard for r in shards.with_shard(rows, F.col("key"), weights, "shard", planned).collect()}


def test_every_level_takes_the_node_with_the_least_draw(spark):
    weights = [1.0 + i % 3 for i in range(47)]
    regions = shards.tree(weights, 45)
    assert [[len(rack) for rack in region] for region in regions] == [[5] * 4, [5] * 4, [5], [1], [1]]
    total = lambda racks: sum(weight for rack in racks for _, weight in rack)
    # All draws of all nodes, each named by the way to it.
    nodes = {(i,): total(region) for i, region in enumerate(regions)}
    nodes |= {(i, j): total([rack]) for i, region in enumerate(regions) for j, rack in enumerate(region)}
    nodes |= {(i, j, k): w for i, region in enumerate(regions) for j, rack in enumerate(region) for k, (_, w) in enumerate(rack)}
    key = F.xxhash64("id")
    drawn = spark.range(300).select("id", *[shards.draw(key, F.lit(w), *map(F.lit, node)).alias(str(node)) for node, w in nodes.items()])
    found = place(spark, weights, 45)
    for row in drawn.collect():
        at = ()
        for _ in range(3):
            at = min((node for node in nodes if node[:-1] == at), key=lambda node: row[str(node)])
        assert regions[at[0]][at[1]][at[2]][0] == found[row.id]


def test_rows_move_only_through_the_changed_subtree(spark):
    even = [1.0] * 40
    before, heavier, grown = place(spark, even, 40), place(spark, [4.0, *even[1:]], 40), place(spark, [*even, 1.0], 40)
    region, rack = (lambda shard: shard // 20), (lambda shard: shard // 5)
    moved = [(before[i], heavier[i]) for i in before if before[i] != heavier[i]]
    # The first region, its first rack and the first shard in that are heavier.
    assert moved and all(region(b) == 0 for _, b in moved)
    assert all(rack(b) == 0 for a, b in moved if region(a) == 0) and all(b == 0 for a, b in moved if rack(a) == 0)
    assert any(b != 0 for _, b in moved)
    changed = {grown[i] for i in before if before[i] != grown[i]}
    assert changed == {40}
    sizes = Counter(before.values())
    assert len(sizes) == 40 and max(sizes.values()) < 2 * min(sizes.values())


def test_trust_reaches_the_end_of_a_long_chain(spark):
    hosts = [f"h{i}.org" for i in range(16)]
    edges = spark.createDataFrame([(a, b, 1.0) for a, b in pairwise(hosts)], "from_host string, to_host string, part double")
    seeds = spark.createDataFrame([(hosts[0], 1.0, 0.0)], "host string, trusted double, blocked double")
    found = {r.host: r.trust for r in host_trust.host_scores(seeds, edges, 0.9, 0.0001).collect()}
    assert found == pytest.approx({host: 0.1 * 0.9**i for i, host in enumerate(hosts)})
    ring = edges.union(spark.createDataFrame([(hosts[-1], hosts[0], 1.0)], edges.schema))
    found = {r.host: r.trust for r in host_trust.host_scores(seeds, ring, 0.9, 0.0001).collect()}
    assert found == pytest.approx({host: 0.1 * 0.9**i / (1 - 0.9**16) for i, host in enumerate(hosts)}, abs=0.001)


def test_few_links_are_followed_in_one_task(spark, monkeypatch):
    tasks, store = [], host_trust.checkpoint
    monkeypatch.setattr(host_trust, "checkpoint", lambda frame: tasks.append(frame.rdd.getNumPartitions()) or store(frame))
    edges = spark.createDataFrame([("a.org", "b.org", 1.0)], "from_host string, to_host string, part double").repartition(5)
    seeds = spark.createDataFrame([("a.org", 1.0, 0.0)], "host string, trusted double, blocked double").repartition(5)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")
    try:
        assert host_trust.host_scores(seeds, edges, 0.9, 0.0001).count() == 2
    finally:
        spark.conf.unset(merged)
    assert len(tasks) > 2 and set(tasks[1:]) == {1}


def test_texts_lose_their_common_lines(spark, documents, nothing):
    menu, foot = "Home  About 12", "All rights reserved"
    texts = [f"{menu}\n{sentence(i, 12)}\n\n{foot}\nhome about {i}\n{sentence(i + 50, 5)}" for i in range(12)]
    texts += [f"{menu}\n{foot}", sentence(99, 12), f"{foot}\n{sentence(7, 3)}", "", None, "\n\n"]
    rows = [(i, text, "a") for i, text in enumerate(texts)] + [(0, texts[0], "a"), (0, "another text", "a"), (None, texts[1], "a"), (30, foot, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = repeated_lines.without_common_lines(docs, 0.1, 5).select("row.*", "left").collect()
    gone = {menu, foot, *(f"home about {i}" for i in range(12))}
    clean = lambda r: r.text if r.text is None or r.source is None else "\n".join(x for x in r.text.split("\n") if x not in gone)
    assert len(found) == len(rows) and all(r.left == clean(r) for r in found)
    judged = repeated_lines.judge_documents(docs, 0.1, 5)
    assert {r.removed_words for r in judged.where("doc_id between 1 and 11").collect()} == {9}
    assert repeated_lines.without_common_lines(documents).count() == documents.count()
    assert repeated_lines.without_common_lines(nothing).count() == 0

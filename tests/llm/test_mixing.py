import re
from collections import defaultdict

import numpy as np
import pytest

from folio.llm import mixing


def test_targets_share_the_excess():
    assert mixing.target_sizes({"a": 100, "b": 100, "c": 100}, (5, 2, 1)) == {"a": 187.5, "b": 75.0, "c": 37.5}
    capped = mixing.target_sizes({"a": 10, "b": 1000, None: 1000}, (5, 2, 1))
    assert capped["a"] == 30 and capped["b"] == pytest.approx(1980 * 2 / 3) and capped[None] == pytest.approx(660)
    assert mixing.target_sizes({"a": 0, "b": 0}) == {"a": 0.0, "b": 0.0}


def test_permuted_index_is_a_permutation():
    for count in (1, 2, 3, 7, 64, 1000):
        at, n = np.arange(count, dtype=np.uint64), np.full(count, count, np.uint64)
        first = mixing.permuted_index(at, n, np.full(count, 5, np.uint64))
        assert sorted(first.tolist()) == list(range(count))
        if count > 60:
            assert first.tolist() != mixing.permuted_index(at, n, np.full(count, 6, np.uint64)).tolist()


@pytest.mark.parametrize("pool_shards", [1000, 3])
def test_shards_draw_all_slots_at_random(spark, monkeypatch, pool_shards):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 50)
    monkeypatch.setattr(mixing, "POOL_SHARDS", pool_shards)
    slots = [400, 0, 90, 307]
    rows = [tuple(r) for r in mixing._slots(spark, slots, seed=4).collect()]
    assert sorted(rows) == [(source, slot) for source, n in enumerate(slots) for slot in range(n)]
    assert sorted(rows) == sorted(tuple(r) for r in mixing._slots(spark, slots, seed=4).collect())


def test_slots_stay_on_the_executors(spark):
    sources = spark.createDataFrame([(i, 200) for i in range(50)], "source_no int, n_blocks long")
    used = mixing._used_blocks(mixing._slots(spark, [300] * 50, seed=4), sources, 3, seed=4)
    plan = used._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan
    rows = used.collect()
    assert sum(r["times"] for r in rows) == 300 * 50
    assert {r["times"] for r in rows} == {1, 2}


def test_tables_that_grow_with_the_corpus_are_not_broadcast(corpus):
    plan = mixing.plan_mix(corpus)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BroadcastHashJoin \[source_no#\d+, block#", plan)
    assert set(re.findall(r"BroadcastHashJoin \[coalesce\(source.*(Build\w+)", plan)) == {"BuildRight"}


def test_sources_come_near_their_targets(corpus):
    rows = mixing.plan_mix(corpus).collect()
    again = mixing.plan_mix(corpus.repartition(5)).collect()
    key = lambda r: (r["id"], r["taken"])
    assert sorted(map(key, rows)) == sorted(map(key, again))
    assert len(rows) == corpus.count()
    taken, target = defaultdict(int), {}
    source = {r["doc_id"]: r["source"] for r in corpus.select("doc_id", "source").collect()}
    for r in rows:
        taken[source[r["id"]]] += r["taken"]
        target[source[r["id"]]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) < 0.03 * target[s] for s in target)


def test_mixed_texts_hold_the_taken_words(odd_docs):
    plan = defaultdict(int)
    for r in mixing.plan_mix(odd_docs, block_words=16).collect():
        plan[r["id"]] += r["taken"]
    mixed = mixing.mix_sources(odd_docs, block_words=16)
    assert mixed.columns == odd_docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r["doc_id"]] += len((r["text"] or "").encode().split())
        assert r["n_chars"] == len(r["text"])
    repeated = {8, 9}  # these rows stand twice in the table, and both copies take the same parts
    assert {i: n for i, n in plan.items() if n and i not in repeated} == {
        i: n for i, n in words.items() if i not in repeated}


def test_no_documents_give_an_empty_mix(no_docs):
    assert mixing.plan_mix(no_docs).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0

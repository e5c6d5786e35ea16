import hashlib
import re
from collections import Counter, defaultdict

import pytest

from folio.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(rows, others=()):
    """Every beginning of every conversation, listed one by one."""
    told = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            told[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in told.items()} | {c: () for c in others}
    members = defaultdict(list)
    for c, turns in told.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for prefix, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += prefix not in children
            saved[prefix[:depth]] += (len(convs) - 1) * words
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if told[c] == p).encode()).hexdigest())
                  for p, m in members.items())


def found(trie):
    return sorted(tuple(r) for r in trie.drop("node", "parent").collect())


@pytest.fixture(scope="module")
def turns():
    """Chat turns made up for the test: shared beginnings, copies, NULLs, repeated rows and two long conversations."""
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} said {c % (t + 1)} times") for c in range(40)
            for t in range(c % 6)]
    rows += [(100 + c, t, "user", f"long {t if c < 2 or t < 17 else -t}") for c in range(3) for t in range(9 + 8 * c)]
    rows += [(200, None, None, None), (200, None, None, None), (200, 1, "user", None), (201, 0, "", ""), (None, 0, "user", "x")]
    return rows + [(300 + c, 0, "user", "the same") for c in range(20)]


@pytest.mark.parametrize("ids_listed", [1 << 16, 7])
def test_trie_equals_a_list_of_all_beginnings(spark, turns, monkeypatch, ids_listed):
    monkeypatch.setattr(conversations, "IDS_LISTED", ids_listed)
    df = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "'x' AS id", "'x' AS node", "'x' AS depth")
    silent = spark.createDataFrame([(5,), (900,), (901,), (None,)], "conv_id long")
    others = [c for c in (5, 900, 901) if c not in {r[0] for r in turns}]
    assert found(conversations.build_prefix_trie(df, silent)) == plain_trie(turns, others)


def test_nodes_form_one_tree(spark, turns):
    trie = conversations.build_prefix_trie(spark.createDataFrame(turns, SCHEMA)).collect()
    nodes = {r.node: r for r in trie}
    assert len(nodes) == len(trie)
    assert [r.depth for r in trie if r.parent is None] == [0]
    assert all(nodes[r.parent].depth == r.depth - 1 for r in trie if r.parent is not None)


def test_no_conversations(spark):
    assert found(conversations.build_prefix_trie(spark.createDataFrame([], SCHEMA))) == []

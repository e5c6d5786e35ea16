import random

from folio.functions.components import connected_components


def serial_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_equal_a_serial_union_find(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    loose = [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    odd = [(1, 1), (None, 2), (3, None), (5, 4), (4, 5), (4, 5)]
    edges = chain + star + loose + odd
    rng.shuffle(edges)
    df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    rows = df.collect()
    assert len(rows) == len({r.vertex for r in rows})
    assert {r.vertex: r.component for r in rows} == serial_components(edges)


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

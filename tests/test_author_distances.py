import os
from collections import defaultdict, deque

import pytest

from folio import jobs
from folio.operators import author_network, graph
from folio.sources.tables import read_catalog


def search(links, landmarks):
    """A serial breadth-first search from each landmark over (book, author) pairs."""
    books, near = defaultdict(set), defaultdict(set)
    for book, author in links:
        books[book].add(author)
    for authors in books.values():
        for a in authors:
            near[a] |= authors - {a}
    best = sorted((a for a in near if near[a]), key=lambda a: (-len(near[a]), a))[:landmarks]
    found = set()
    for start in best:
        steps, queue = {start: 0}, deque([start])
        while queue:
            a = queue.popleft()
            for b in near[a] - steps.keys():
                steps[b] = steps[a] + 1
                queue.append(b)
        found |= {(start, a, d) for a, d in steps.items()}
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_distances_equal_a_serial_search(spark, data_root, name):
    folder = os.path.join(data_root, name)
    edges = graph.graph_link_edges(read_catalog(spark, folder)).filter("type = 'AUTHORED_BY'")
    rows = [tuple(r) for r in jobs.author_distances(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == search([(r.src, r.dst) for r in edges.collect()], 20)


def test_chains_rings_and_authors_without_collaborators(spark):
    links = [(n, n + k) for n in range(9) for k in (0, 1)]
    links += [(100 + n, 50 + (n + k) % 5) for n in range(5) for k in (0, 1)] + [(200, 99)]
    edges = spark.createDataFrame([(*link, "AUTHORED_BY") for link in links] + [(0, 99, "HAS_SUBJECT")],
                                  "src long, dst long, type string")
    for landmarks in (3, 100):
        found = author_network.author_distances(edges, landmarks).collect()
        assert {tuple(r) for r in found} == search(links, landmarks)
    assert author_network.author_distances(edges.limit(0)).collect() == []

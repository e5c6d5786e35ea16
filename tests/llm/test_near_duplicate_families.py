"""Groups inside families of documents that are all almost similar enough."""

import pytest

from folio.llm import near_duplicates


@pytest.fixture(scope="module")
def family(spark):
    """Made-up documents from one template: similarity 0.77 within a pair of siblings, 0.72 between others."""
    template = " ".join(f"t{i}" for i in range(304))
    rows = []
    for i in range(160):
        shared = " ".join(f"s{i // 2}.{k}" for k in range(12))
        rows.append((i, f"{template} {shared} " + " ".join(f"o{i}.{k}" for k in range(46))))
    return spark.createDataFrame(rows, "doc_id long, text string")


def siblings(found):
    return {r["id"]: r["component_id"] for r in found.collect()} == {i: i - i % 2 for i in range(160)}


def test_near_misses_do_not_hide_a_link(family):
    assert siblings(near_duplicates.group_near_duplicates(family))


def test_blocks_of_a_large_node_do_not_hide_a_link(family, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 20)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 2)
    monkeypatch.setattr(near_duplicates, "MAX_DEPTH", 1)
    assert siblings(near_duplicates.group_near_duplicates(family))


def test_family_larger_than_one_comparison(family, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5_000)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 2)
    assert siblings(near_duplicates.group_near_duplicates(family))


def test_texts_of_one_id_and_repeated_rows(spark):
    def text(start, end="."):
        return " ".join(f"w{i}" for i in range(start, start + 200)) + f" {end}"

    rows = [(3, text(0)), (7, text(0, "!")), (7, text(500)), (8, text(900)), (8, text(900)), (9, text(900, "?")),
            (None, text(0)), (4, None), (4, None), (5, " \n"), (5, " \n"), (6, "few words"), (6, "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS id", "'x' AS first", "'x' AS copy")
    found = sorted((r.id or 0, r.component_id or 0, r.kept) for r in near_duplicates.group_near_duplicates(docs).collect())
    assert found == [(0, 0, True), (3, 3, True), (4, 4, True), (4, 4, True), (5, 5, True), (5, 5, True), (6, 6, True),
                     (6, 6, True), (7, 3, False), (7, 7, True), (8, 8, True), (8, 8, True), (9, 8, False)]
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    gone = [(7, text(0, "!")), (8, text(900)), (9, text(900, "?")), (6, "few words")]
    left = list(rows)
    for row in gone:
        left.remove(row)
    assert sorted(map(str, left)) == sorted(str((r.doc_id, r.text)) for r in kept.collect())

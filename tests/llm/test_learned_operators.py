"""Learned operators: accuracy on documents they did not learn from, and odd rows."""

import numpy as np
import pytest

from folio.llm import language_id, quality_classifier, quality_rules, queries, toxicity


@pytest.fixture(scope="module")
def labels(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


@pytest.fixture(scope="module")
def few_labels(spark):
    return spark.createDataFrame([(8, 1, 0), (9, 0, 1), (10, None, None), (None, 1, 0)],
                                 "doc_id long, quality int, toxic int")


def test_languages_of_held_out_documents(spark, corpus, corpus_dir):
    truth = {r["doc_id"]: r["lang"] for r in corpus.select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, corpus_dir).filter("held_out").collect()
    assert len(rows) > 100 and np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in rows]) > 0.97


def test_language_slopes_equal_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(60, 130, (5, 6)).astype(np.uint8)
    labels = np.array([0, 1, 0, 1, 1])
    model = language_id.train(windows, labels, ["a", "b"], steps=1)
    values = [model.forward.table, model.forward.recurrent, model.backward.table, model.backward.recurrent,
              model.output, model.bias]
    for side in (model.forward, model.backward):
        side.table, side.recurrent = side.table.astype(np.float64), side.recurrent.astype(np.float64)
    model.output, model.bias = model.output.astype(np.float64), model.bias.astype(np.float64)
    values = [model.forward.table, model.forward.recurrent, model.backward.table, model.backward.recurrent,
              model.output, model.bias]

    def loss():
        scores, letters = model.positions(windows), language_id.LETTER_BYTES[windows.T]
        right = np.stack([scores[label, :, i] for i, label in enumerate(labels)], axis=1)
        return -np.log(right)[letters].sum() / letters.sum()

    for value, slope in zip(values, language_id._slopes(model, windows, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        start = value[at]
        value[at] = start + 1e-2
        above = loss()
        value[at] = start - 1e-2
        below = loss()
        value[at] = start
        assert (above - below) / 2e-2 == pytest.approx(slope[at], rel=0.02, abs=1e-4)


def test_texts_without_letters_have_no_language(odd_docs, odd_rows, no_docs):
    model = language_id.fit_language_model(odd_docs)
    found = language_id.identify_languages(odd_docs, model).collect()
    assert len(found) == len(odd_rows)
    assert {r["id"] for r in found if r["lang_pred"] == "und"} == {0, 1, 2}
    assert language_id.fit_language_model(no_docs) is None
    assert {r["lang_pred"] for r in language_id.identify_languages(odd_docs, None).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, corpus_dir, labels):
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    rows = [r for r in queries.quality_scores(spark, corpus_dir).filter("held_out").collect() if r["doc_id"] in truth]
    assert len(rows) > 100 and np.mean([r["predicted"] == truth[r["doc_id"]] for r in rows]) > 0.97


def test_rules_separate_held_out_documents(corpus, labels):
    half = labels.filter("doc_id % 2 = 0")
    judged = quality_rules.judge_quality(corpus, half).join(labels.filter("doc_id % 2 = 1"), labels["doc_id"] == quality_rules.F.col("id"))
    rows = judged.filter("NOT base_failed").select("kept", "quality").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in rows]) > 0.97


def test_rules_are_short_thresholds():
    rng = np.random.default_rng(1)
    values = {"x": rng.random(900), "y": rng.random(900)}
    bad = (values["x"] > 0.7) & (values["y"] <= 0.5)
    rules = quality_rules.learn_rules(values, bad)
    covered = np.any([quality_rules._covered(rule, values, 900) for rule in rules], axis=0)
    assert (covered == bad).mean() > 0.97 and all(len(rule) <= quality_rules.MAX_CONDITIONS for rule in rules)


def test_toxicity_chain_on_held_out_documents(corpus, labels):
    known = toxicity.categorised_labels(corpus, labels.filter("doc_id % 4 != 0"))
    chain = toxicity.fit_toxicity_chain(corpus, known, [*toxicity.CATEGORY_WORDS, "toxic"])
    truth = {r["doc_id"]: r["toxic"] for r in labels.filter("doc_id % 4 = 0").collect()}
    rows = [r for r in toxicity.score_toxicity(corpus, chain).collect() if r["id"] in truth]
    clean = [r["flagged"] for r in rows if truth[r["id"]] == 0]
    toxic = [r["flagged"] for r in rows if truth[r["id"]] == 1]
    assert np.mean(clean) < 0.03 and np.mean(toxic) > 0.5


def test_odd_rows_and_few_labels(odd_docs, odd_rows, no_docs, few_labels):
    none = few_labels.limit(0)
    for docs, count in ((odd_docs, len(odd_rows)), (no_docs, 0)):
        for labels in (few_labels, none):
            model = quality_classifier.fit_quality_model(docs, labels)
            scores = quality_classifier.score_quality(docs, model).collect()
            assert len(scores) == count and all(0 <= r["score"] <= 1 for r in scores)
            assert quality_rules.judge_quality(docs, labels).count() == count
            chain = toxicity.fit_toxicity_chain(docs, labels, ["toxic"])
            flags = toxicity.score_toxicity(docs, chain).collect()
            assert len(flags) == count and not any(r["flagged"] for r in flags if r["id"] in (0, 1, 2))


def test_documents_without_language_names_stay(odd_docs):
    unnamed = odd_docs.withColumn("lang", quality_rules.F.lit(None).cast("string"))
    named = language_id.drop_unidentified(odd_docs)
    expected = sorted(str(r["doc_id"]) for r in named.collect())
    assert len(expected) > 10
    assert sorted(str(r["doc_id"]) for r in language_id.drop_unidentified(unnamed).collect()) == expected
    model = language_id.fit_language_model(odd_docs)
    assert sorted(str(r["doc_id"]) for r in language_id.drop_unidentified(unnamed, model=model).collect()) == expected


def test_rare_languages_are_learned(spark):
    # Made-up texts: three documents of a rare language among 100,000.
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", "IF(id IN (10, 20, 30), 'þetta er texti', 'this is text') AS text",
        "IF(id IN (10, 20, 30), 'is', 'en') AS lang")
    assert language_id.fit_language_model(docs).languages == ["en", "is"]

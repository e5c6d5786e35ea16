"""All stages of the corpus pipeline over documents made up for the test."""

import random

import corpus_pipeline
from folio.llm import language_id

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_language_stage_keeps_clean_texts(spark, corpus):
    model = language_id.fit_language_model(corpus)
    texts = [r.text for r in corpus.filter("n_chars > 2000").orderBy("doc_id").limit(80).collect()]
    rng = random.Random(5)
    junk = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 10))) for _ in range(900)) for _ in range(20)]
    clean = texts + [a[:1000] + b[:1000] for a, b in zip(texts, texts[1:])] + [t[:20] + "a" for t in texts]
    rows = [(i, t, None, None, None) for i, t in enumerate(clean + junk + ["", None, "12 34", " \n"])]
    kept = {r.doc_id for r in language_id.drop_unidentified(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert len([i for i in kept if i < len(clean)]) >= 0.99 * len(clean)
    assert len([i for i in kept if i >= len(clean)]) <= 3


def test_stages_pass_documents_on(spark, odd_docs, odd_rows, tmp_path):
    odd_docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        if name != "tokenization":
            assert docs.columns == before.columns
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids and ids <= {r.doc_id for r in before.select("doc_id").collect()}
    assert "ids" in docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_no_documents(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

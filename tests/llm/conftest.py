import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, start=0):
    return " ".join(f"w{start + i}" for i in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: NULLs, empty and blank texts, ties, repeated rows, a very long text."""
    long_text = "\n".join(words(40, 7 * i) for i in range(600))
    texts = [
        None, "", " \t\n ", "one", "Éa ß İ ΑΣ 𝒳 x", "a b c d e f", "A B  C\nD e f", "x\x00y \x1c \x85 z",
        words(300), words(300), words(290) + " changed end of this text here now and then", long_text,
        "the same line\n" * 5 + "other", "the same line\nlast", "  The Same Line \x0b\nmore\n", "a\n\n\nb",
    ]
    rows = [(i, t, "en" if i % 2 else None, [None, "", "b", "a"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    rows += [(50 + i, f"  the SAME line\t\nown words {i}", "en", "a", 5) for i in range(9)]
    return rows + [(None, "no id", None, None, None)] + rows[8:10]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with extra columns whose names the operators use themselves."""
    df = spark.createDataFrame(odd_rows, SCHEMA)
    extra = ["id", "row", "text_hash", "n_lines", "size", "n_words", "kept", "score", "fingerprint", "part"]
    return df.selectExpr("*", *[f"'x' AS {name}" for name in extra])


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    return [tuple(r) for r in corpus.select("doc_id", "text", "lang", "source", "n_chars").collect()]

import re
from collections import Counter


from folio.llm import spelling


def plain_variants(texts, min_length=6, min_count=5, ratio=5):
    """Every word compared with every edit of it."""
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= min_length and n >= min_count}
    letters = {c for w in counts for c in w}
    near = {}
    for w in counts:
        edits = {w[:i] + c + w[i + k:] for i in range(len(w) + 1) for c in (*letters, "") for k in (0, 1)} - {w}
        near[w] = [v for v in edits if v in counts]
    forms = {}
    for w, found in near.items():
        if found and counts[best := min(found, key=lambda v: (-counts[v], v))] >= ratio * counts[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return sorted((w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items())


def found(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


def test_variants_equal_a_comparison_of_all_words(spark, odd_docs, odd_rows):
    rare, common = ["lanttern", "lanern", "xantern", "lantern"], [1, 5, 6, 250]
    texts = [" ".join([w] * n) for w, n in zip(rare, common)]
    # A chain: each of these is the form of the one before.
    texts += ["chainsaws " * 2, "chainsaw, " * 10, "chainsew-" * 50, "Éclaires éclaires " * 3, "éclaire " * 2]
    docs = spark.createDataFrame([(t,) for t in texts] + [(r[1],) for r in odd_rows], "text string")
    for least in (1, 5):
        want = plain_variants(texts + [r[1] for r in odd_rows], min_count=least)
        assert want and found(spelling.group_spelling_variants(docs, min_count=least)) == want
    roots = {r[0]: r[2] for r in found(spelling.group_spelling_variants(docs, min_count=1))}
    assert roots["chainsaws"] == "chainsew"
    assert roots["lanern"] == "lantern"


def test_short_words_of_few_letters(spark):
    """Words of two letters made up for the test, most of them one edit apart."""
    words = [f"{i:b}".translate({48: "a", 49: "é"}) for i in range(1, 80)]
    docs = spark.createDataFrame([(w,) for i, w in enumerate(words) for _ in range(i % 7 + 1)], "text string")
    got = found(spelling.group_spelling_variants(docs, min_length=1, min_count=1, ratio=2))
    assert got == plain_variants([r[0] for r in docs.collect()], min_length=1, min_count=1, ratio=2)


def test_counts_are_passed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_HELD", 3)
    docs = spark.createDataFrame([("alphas betass gammas deltas " * 3,)] * 4, "text string")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {
        (w, 12) for w in ("alphas", "betass", "gammas", "deltas")}


def test_no_documents(spark, no_docs):
    assert found(spelling.group_spelling_variants(no_docs)) == []

"""Operators that compare documents with each other, against brute force over rows made here."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import jaccard, substring, topk


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages, loops, and odd ones."""
    random = np.random.default_rng(3)
    word = lambda n: [f"w{k}" for k in random.integers(0, 4000, n)]
    line, passage = word(8), word(45)
    out: dict[int, str | None] = {0: None, 1: "", 2: "tiny text", 3: "tiny text", 4: "ha ha " * 40}
    base = word(120)
    for k in range(5, 60):
        if k % 5 == 0:
            own = list(base)
            own[random.integers(0, 120)] = f"edit{k}"
        elif k % 5 == 1:
            own = word(30) + passage + word(30)
        elif k % 5 == 2:
            own = word(15) + line + word(60)
        else:
            own = word(random.integers(1, 90))
        out[k] = " ".join(own)
    return out | {k + 100: out[k] for k in (7, 8, 9, 10)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, k) for k, t in texts.items()], "doc_id long, text string, anchor long")


@pytest.mark.parametrize("crowded", [substring.CROWDED, 2])
def test_repeated_passages(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(substring, "CROWDED", crowded)
    seen, want = set(), {}
    for k, text in sorted(texts.items()):
        words = (text or "").split()
        gone = np.zeros(len(words), bool)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            gone[a : a + 20] |= window in seen
            seen.add(window)
        want[k] = (len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g))
    assert {r[0]: tuple(r[1:]) for r in substring.drop_repeated(docs).collect()} == want


def test_a_repeated_row_never_removes_the_only_copy(spark):
    # Made-up texts: the second shares thirty words with the first.
    first = " ".join(f"w{k}" for k in range(60))
    rows = [(1, first), (1, first), (2, " ".join(first.split()[10:40] + ["other", "words"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r)[:3] for r in substring.drop_repeated(docs).collect())
    assert got == [(1, 60, 0), (1, 60, 0), (2, 32, 30)]
    assert substring.drop_repeated(docs.limit(0)).count() == 0


def test_near_duplicate_classes_and_links(docs, texts):
    sets = {k: frozenset(jaccard.shingles(t).tolist()) for k, t in texts.items()}
    first: dict = {}
    text_id = {k: first.setdefault(s, k) if s else k for k, s in sorted(sets.items())}
    linked = {a: {b for b in first.values() if a != b and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in first.values()}
    label = {k: k for k in texts}
    for _ in texts:
        label = {k: min([label[text_id[k]], *(label[b] for b in linked.get(text_id[k], ()))]) for k in texts}
    want = {k: (label[k], text_id[k], len(linked.get(text_id[k], ())) if sets[k] else 0) for k in texts}
    assert {r[0]: tuple(r[1:]) for r in jaccard.similar_texts(docs).collect()} == want
    assert sum(n for *_, n in want.values()) > 50
    repeated = docs.where("doc_id in (0, 3, 5, 8)")
    for table in (docs, docs.unionByName(repeated).unionByName(repeated)):
        kept = jaccard.drop_similar(table)
        assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(k for k in texts if label[k] == k)


def test_nearest_vectors_with_ties_and_copies(spark):
    random = np.random.default_rng(1)
    vectors = random.integers(-9, 10, (300, 6))
    vectors[50:200] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None), (901, [1, None, 2, 3, 4, 5])], "vec_id long, v array<long>")
    got: dict[int, list] = {}
    for r in topk.nearest(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        order = [int(k) for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        assert got.pop(q) == [(k, int(scores[k])) for k in order]
    assert not got
    assert topk.nearest(table.limit(0), table.limit(0)).count() == 0

"""Ranked search, against scores of all documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from sparsegraph.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, item_id int, score string", "item_id string, text string, doc_id int"


def counts(text):
    return Counter("".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or ""))


def plain(docs, items, k):
    held = [(doc_id, counts(text)) for doc_id, text, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    queries = {}
    for item_id, text, _ in items:
        queries.setdefault(item_id, set()).update(counts(text))
    for item_id, terms in queries.items():
        scores = []
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in held) + 1))) for t in terms}
        for doc_id, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(weights[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score:
                scores.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    some = lambda n: " ".join(rng.choice(["river", "Stone", "über", "the,of", "42"]) + str(min(rng.randrange(60), rng.randrange(60))) for _ in range(n))
    texts = [None, "", " -- ", "x" * 1_200_000 + " river1", some(150_000), *[some(rng.randrange(1, 60)) for _ in range(300)]]
    texts += [texts[7]] * 200
    docs = [(k, t, 1, "s") for k, t in enumerate(texts)]
    items = [(f"i{k}", some(rng.randrange(1, 30)), 1) for k in range(15)]
    return [*docs, docs[8], docs[9]], [*items, ("i3", "river1 river1", 1), (None, "stone2", 1), ("none", None, 1), ("unknown", "quokka", 1), ("i5", texts[7], 1)]


@pytest.mark.parametrize("k,sent,stretch", [(50, 2_000_000, 4096), (3, 40, 64)])
def test_best_documents_match_all_scores(spark, tables, monkeypatch, k, sent, stretch):
    monkeypatch.setattr(lexical_search, "SENT", sent)
    monkeypatch.setattr(lexical_search, "STRETCH", stretch)
    docs, items = tables
    found = lexical_search.best_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), k)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(docs, items, k), key=str)


def test_no_more_accumulators_than_needed(spark):
    """A common term alone makes no new candidates once two better ones are known."""
    import numpy as np

    rare, common = (np.array([3, 5]), np.array([900, 800])), (np.arange(10), np.full(10, 7))
    rows, scores = lexical_search.best_of_stretch([rare, common], np.arange(10), 2, 0)
    assert (rows.tolist(), scores.tolist()) == ([3, 5], [907, 807])


def test_empty_tables(spark, tables):
    docs, items = tables
    assert lexical_search.best_documents(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).collect() == []
    assert lexical_search.best_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS)).collect() == []

"""Benchmark passages in documents, against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from sparsegraph.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, item_id int, place string, spaced string", "item_id string, text string, doc_id int"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, size):
    windows = {}
    for item_id, text, _ in items:
        w = words(text)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(item_id)
    for doc_id, text, *_ in docs:
        w, hit, ids = words(text), set(), set()
        for length in {len(x) for x in windows}:
            for k in range(len(w) - length + 1):
                if tuple(w[k : k + length]) in windows:
                    hit |= set(range(k, k + length))
                    ids |= windows[tuple(w[k : k + length])]
        yield doc_id, len(w), len(hit), sorted(ids - {None})


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    some = lambda n: " ".join(rng.choice(["river", "Stone", "über", "walks", "the", "of", "42", "字", "a"]) for _ in range(n))
    items = [(f"i{k}", some(rng.randrange(11, 40)), 1) for k in range(12)]
    items += [("short", "Lone heron; waits", 1), ("one", "quokka", 1), (None, some(12), 1), ("none", None, 1), ("empty", " ,.", 1), ("i3", items[0][1], 1), ("again", "the the " * 9, 1)]
    texts = [None, "", " -- ", "the " * 30, "a quokka,quokka and a lone-heron WAITS", items[0][1].replace(" ", ", ")]
    texts += [f"{some(rng.randrange(30))} {' '.join(item[1].split()[2:rng.randrange(8, 40)])} {some(9)}" for item in items[:12] for _ in range(3)]
    texts += [" ".join([some(5000), items[1][1], some(decontamination.PIECE), items[2][1]]), "\x00".join(items[14][1].split())]
    docs = [(k, t, 1, "p", "s") for k, t in enumerate(texts)]
    return docs + [docs[9], (None, *docs[9][1:]), (9, *docs[10][1:]), (None, None, 1, "p", "s")], items


@pytest.mark.parametrize("size,sent", [(10, 2_000_000), (10, 0), (3, 2_000_000)])
def test_contamination_matches_a_plain_search(spark, tables, monkeypatch, size, sent):
    monkeypatch.setattr(decontamination, "SENT", sent)
    docs, items = tables
    found = decontamination.contamination(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), size)
    got = sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in found.collect()), key=str)
    assert got == sorted(plain(docs, items, size), key=str)
    assert sum(r[2] > 0 for r in got) > 20


def test_empty_tables(spark, tables):
    docs, items = tables
    assert decontamination.contamination(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).collect() == []
    clean = decontamination.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS)).collect()
    assert len(clean) == len(docs) and not any(r["n_hit"] for r in clean)

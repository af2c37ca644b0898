"""Operators that prepare text for training, against plain Python on small tables.

All texts are made up for the tests, deliberately odd ones included.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparsegraph.llm import (
    language,
    mixing,
    mixing_model,
    near_copies,
    nearest,
    packing,
    quality_model,
    sharding,
)
from sparsegraph.llm.words import utf8, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, doc string, shard int, size string, n long"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def sentence(rng, n):
    return " ".join(rng.choice(["river", "Stone", "cloud,", "über", "walks", "the", "of", "a", "green", "night.", "señor"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = sentence(rng, 120)
    near = base.split(" ")
    near[7] = "changed"
    odd = [None, "", " \n\t ", "one", "é ü 字 \U0001f600 a\x0bb\x1cc", "a  b\r\n\r\n c", "x" * 30_000, sentence(rng, 6_000)]
    return [base, base, " ".join(near), base.upper(), *odd, *[sentence(rng, rng.randrange(1, 90)) for _ in range(40)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that the operators use themselves."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "doc", 3, "size", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_are_split_and_hashed_alike_everywhere(texts):
    data, bounds = utf8(pa.array(texts))
    found = words(data, bounds)
    seen = {}
    for i, text in enumerate(texts):
        own = found.hashes[found.bounds[i] : found.bounds[i + 1]]
        plain = WORD.findall(lowered(text))
        assert len(own) == len(plain)
        assert all(seen.setdefault(w, h) == h for w, h in zip(plain, own.tolist()))
    assert len(set(seen.values())) == len(seen)


def test_packing_takes_long_white_space_and_special_tokens(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a" + " " * 1_000_000 + "b", "see <|endoftext|> here", "<|endoftext|>", "\n" * 150_000]
    pieces = packing.pack_examples(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file).toPandas()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == i].sort_values("start").ids), "<u4")
        assert ids.tolist() == [*Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_packing_is_an_exact_round_trip(docs, none, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_examples(docs, file, limits=packing.Limits(tokens=256, segments=4, loss_tokens=200, window=8), prompt="doc").toPandas()
    tokenizer = Tokenizer.from_file(file)
    encode = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(bytes(b) for b in own.sort_values("start")["ids"]), "<u4").tolist()
        assert ids == [*encode("doc"), *encode(texts[doc_id]), 1]
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    per = pieces.groupby("sequence_id").agg({"length": "sum", "loss_tokens": "sum", "doc_id": "count"})
    assert per["length"].max() <= 256 and per["loss_tokens"].max() <= 200 and per["doc_id"].max() <= 4
    assert packing.pack_examples(none, file).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(docs, none, texts):
    found = sharding.shard_documents(docs, shards=5).toPandas()
    counts = found["shard"].value_counts()
    assert len(found) == len(texts) and counts.max() - counts.min() <= 1
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert found.set_index("doc_id").loc[[0, 1], "shard"].nunique() == 1
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in found.itertuples())
    assert sharding.shard_documents(none).count() == 0


def test_small_groups_stay_together_beside_one_larger_than_a_shard(spark):
    n = 24_000
    link = F.when(F.col("id") < n // 3, -1).when(F.col("id") < n // 3 + 6000, F.floor(F.col("id") / 4)).otherwise(F.col("id") + n)
    docs = spark.range(n).select(F.col("id").alias("doc_id"), link.cast("string").alias("text"))
    found = sharding.shard_documents(docs).toPandas()
    assert found["shard"].value_counts().tolist() == [n // 8] * 8
    per = found.groupby("link")["shard"].agg(["size", "nunique"])
    assert (per["nunique"][per["size"] <= 4] == 1).all()


def test_mix_reaches_its_targets(docs, none, texts):
    rows = mixing.fair_queue(docs, keep=("doc_id", "source")).select("doc_id", "source", "queue.*").toPandas()
    assert all(n == len(WORD.findall(texts[i] or "")) for i, n in zip(rows["doc_id"], rows["size"]))
    rows["taken"] = rows["size"] * rows["finish_times"].map(len)
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= own["size"].max() / 2 + 1
        assert own["target"].iloc[0] <= 2 * own["source_size"].iloc[0] + 1e-6
    per = rows.drop_duplicates("source")
    assert math.isclose(per["target"].sum(), 1.5 * rows["size"].sum())
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns and mix.count() == rows["finish_times"].map(len).sum()
    assert mixing.mixed(none).count() == 0


def test_nearest_vectors_match_a_full_search(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-50, 50, (300, 6))
    x[40:60] = x[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None)]
    found = nearest.nearest_by_product(spark.createDataFrame(rows, "vec_id long, x array<long>"), F.col("vec_id") % 10 == 0, k=7, block=70, query_block=9).toPandas()
    for q in range(0, 300, 10):
        scores = x @ x[q]
        want = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        own = found[found["query_id"] == q].sort_values("rank")
        assert own["vec_id"].tolist() == want and own["score"].tolist() == scores[want].tolist()
    assert nearest.nearest_by_product(spark.createDataFrame([], "vec_id long, x array<long>"), F.lit(True)).count() == 0


def test_near_copies_match_all_pairs(docs, none, texts):
    found = near_copies.near_copies(docs).toPandas().set_index("doc_id")
    sets = []
    for text in texts:
        w = WORD.findall(lowered(text))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [found.loc[i, "component_id"] for i in range(len(sets))] == group
    assert [found.loc[i, "n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert near_copies.near_copies(none).count() == 0


def test_rows_of_null_or_shared_ids_are_kept_unless_copies(spark):
    rng = random.Random(6)
    a, b, c, d = (sentence(rng, 30) for _ in range(4))
    rows = [(None, a), (None, b), (1, c), (1, d), (2, d), (3, None), (4, None)]
    kept = near_copies.first_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(None, a), (None, b), (1, c), (1, d), (3, None), (4, None)} and len(kept) == 6


def test_language_samples_come_from_all_parts_of_texts(spark):
    rows = [(i, "a" * 3000 + "b" * 3000 + str(i), "en") for i in range(40)]
    texts, _ = language.labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(texts) == 40 and all(len(t) == 2000 for t in texts)
    assert any(b"b" in t for t in texts) and any(b"a" in t for t in texts)


def test_meeting_points_meet_for_every_similar_pair():
    rng = np.random.default_rng(2)
    compared = 0
    for n in (2, 4, 5, 9, 15, 16, 40, 60, 64, 239, 241, 255, 300, 900, 1100):
        for overlap in (0.81, 0.9, 0.95) * 5:
            a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            kept = rng.permutation(len(a))[: math.ceil(overlap * len(a))]
            b = np.unique(np.r_[a[kept], rng.integers(0, 2**63, rng.integers(0, len(a) // 10 + 1)).astype(np.uint64)])
            shared, total = len(np.intersect1d(a, b)), len(a) + len(b)
            if 100 * shared < 80 * (total - shared):
                continue
            compared += 1
            for share in (1, 2, 10):
                level = lambda s: np.where(s % np.uint64(share) == 0, 1 + s % np.uint64(3), 0).astype(np.int8)
                x, y = (dict(zip(*(v.tolist() for v in near_copies.meeting_points(s, level(s), 80)))) for s in (a, b))
                assert any(180 * min(x[p], y[p]) >= 80 * total for p in x.keys() & y.keys())
    assert compared > 100


def test_pairs_grow_with_the_number_of_copies_not_its_square(spark):
    """Copies of one text with more and more words changed: many are similar to the text but not to each other."""
    rng = random.Random(8)
    base = sentence(rng, 200).split(" ")

    def changed(i):
        text = list(base)
        for k in range(i % 8):
            text[rng.randrange(200)] = f"changed{i}x{k}"
        return " ".join(text)

    def compared(n):
        rows = spark.createDataFrame([(i, changed(i)) for i in range(n)], "doc_id long, text string")
        index = near_copies.document_index(rows, 80)
        met = near_copies.meetings(index)
        centred = near_copies.centred(met, 80)
        return centred.count() + near_copies.untried(met, centred, 80).count()

    few, many = compared(200), compared(800)
    assert 0 < many < 6 * few


def edited(rng, line, whole_words):
    """``line`` with about a twelfth of it changed: whole words, or characters anywhere."""
    left = len(line) // 12
    if not whole_words:
        chars = list(line)
        for i in rng.sample(range(len(chars)), left):
            chars[i] = rng.choice("aeinorst")
        return "".join(chars)
    found = line.split(" ")
    for i in rng.sample(range(len(found)), len(found)):
        if len(found[i]) <= left:
            left -= len(found[i])
            found[i] = "".join(rng.choice("aeinorst") for _ in found[i])
    return " ".join(found)


def made_up_lines(rng, n, size):
    vocabulary = ["".join(rng.choice("abcdefghilmnoprstuvy") for _ in range(rng.randrange(2, 10))) for _ in range(3000)]
    return [" ".join(["the", "of", "and", *vocabulary][min(int(rng.paretovariate(0.3)) - 1, 3002)] for _ in range(size(i))) for i in range(n)]


def test_languages_are_told_apart_and_positions_sum_to_one(docs, none):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    known = [(make("abcde"), "one") for _ in range(20)] + [(make("vwxyz"), "two") for _ in range(20)]
    network = language.train([t.encode() for t, _ in known], [name for _, name in known], hidden=4, steps=80)
    data, bounds = utf8(pa.array([make("abcde"), "", make("vwxyz") * 4]))
    assert network.text_scores(data, bounds).argmax(axis=1)[[0, 2]].tolist() == [0, 1]
    assert np.allclose(network.position_scores(data, bounds).sum(axis=1), 1, atol=1e-5)
    found = language.identify(docs, network).toPandas().set_index("doc_id")
    assert (found.loc[[4, 5, 6], "lang_pred"] == "und").all() and found["score"].between(0, 1).all() and len(found) == docs.count()
    assert language.identify(none, None).count() == 0


def test_quality_network_learns_from_labels(spark, none):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 40) if i % 2 else " ".join(["!!", "buy"] * 20), i % 2) for i in range(200)] + [(200, None, 0), (201, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = quality_model.quality_scores(table, table.where("doc_id < 150")).toPandas().set_index("doc_id")["score"]
    assert len(scores) == 202 and scores.between(0, 1).all()
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(150, 200))
    assert quality_model.quality_scores(none, none.select("doc_id", F.col("n").alias("label"))).count() == 0


def test_text_probabilities(docs, none, texts):
    code = mixing_model.Code.from_pairs(np.random.default_rng(0).integers(0, 1000, 65536))
    assert np.allclose((0.5 ** code.size.reshape(256, 256)).sum(axis=1), 1)  # every byte has a code and none is wasted
    train = docs.where("doc_id % 5 > 0").select("doc_id", "text")
    found = mixing_model.text_scores(docs.select("doc_id", "text"), train, common=50).toPandas().set_index("doc_id")
    tokens = [[*WORD.findall(lowered(t)), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 5 for w in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        row = found.loc[i]
        assert row["n_tokens"] == len(own) and row["n_known"] == sum(counts[w] > 0 for w in own) and row["train_tokens"] == total
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
    assert mixing_model.text_scores(none.select("doc_id", "text"), none.select("text")).count() == 0


def test_first_weights_come_from_all_texts(spark):
    rng = random.Random(6)
    long = sentence(rng, 4_000)
    assert len(long) > 20_000
    weights = [mixing_model.train(spark.createDataFrame([(t,) for t in texts], "text string")).start for texts in ([long], [long, "short text"] * 2, [""])]
    assert not np.allclose(weights[0], 0.4) and not np.array_equal(weights[0], weights[1])

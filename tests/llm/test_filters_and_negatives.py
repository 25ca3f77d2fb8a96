"""The filter audit, the quality rules and the hard negatives against plain versions on small, odd rows."""

import collections
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.llm import filter_audit, hard_negatives, quality

DOCS = "doc_id long, text string, source string, part string, words string, fails int"


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(kinds)}" for _ in range(n)) for n, kinds in itertools.product((5, 49, 50, 80), (8, 60, 5000))]
    return texts + texts[:4] + ["ABC def", "a # b", "THE " * 60, "a\tb\nc\x0bd\x0ce\rf g", "", "", None, None, " \n", "|", "é " * 400_000]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_texts):
    """Rows with clashing column names, a repeated row, repeated ids and one without an id."""
    rows = [(i, text, (None, "a", "b")[i % 3], "x", "y", 0) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[1], (2, "other text", "a", "x", "y", 0), (None, odd_texts[0], "a", "x", "y", 0)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def odd_labels(spark):
    rows = [(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(0, 24)] + [(4, 1, None), (5, None, None), (None, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_filter_audit_equals_applying_every_order_in_turn(odd_docs, odd_labels):
    kinds, first = collections.defaultdict(lambda: [False, False]), {}
    for r in odd_labels.where("doc_id IS NOT NULL").collect():
        kinds[r.doc_id] = [kinds[r.doc_id][0] or r.quality == 1, kinds[r.doc_id][1] or r.toxic == 1]
    rows = [(r.doc_id, r.text or "", r.source or "") for r in odd_docs.collect()]
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text] = min(doc_id, first.get(text, doc_id))
    want, shares = {}, collections.Counter()
    for doc_id, text, part in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found), "D": bool(re.search("[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "E": doc_id is not None and first[text] < doc_id}
        for order in itertools.permutations("ABCDE"):
            here = True
            for step, name in enumerate(order, 1):
                row = want.setdefault((part, "".join(order), step), np.zeros(6, int))
                gone = here and fails[name]
                row += [here and not gone, gone, fails[name] and not here, fails[name] and sum(fails.values()) == 1,
                        gone and kinds[doc_id][0], gone and kinds[doc_id][1]]
                shares[part, name] += gone
                here = here and not gone
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(odd_docs, odd_labels).collect()}
    assert got == {key: (*map(int, row), shares[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_filter_audit_of_no_documents(odd_docs, odd_labels):
    assert filter_audit.audit_filters(odd_docs.limit(0), odd_labels).count() == 0
    assert filter_audit.audit_filters(odd_docs, odd_labels.limit(0)).agg(F.sum("good_lost")).first()[0] == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 100, 4097])
def test_bits_are_counted_at_each_place(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n)
    assert filter_audit.bit_counts(words).tolist() == [int((words >> bit & 1).sum()) for bit in range(32)]


def test_quality_of_held_out_texts(spark):
    rng = random.Random(9)

    def text(good):
        """Made up: poor texts repeat words or carry many signs."""
        found = [f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(rng.randrange(30, 300))]
        return " ".join(found if good else rng.choice([found[:3] * 40, [w + "##" for w in found]]))

    kinds = [i % 4 > 0 for i in range(600)]
    docs = spark.createDataFrame([(i, text(good), 1.0) for i, good in enumerate(kinds)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(good)) for i, good in enumerate(kinds)], "doc_id long, quality int")
    rows = quality.score_quality(docs, labels).where("held_out").collect()
    assert len(rows) > 80 and sum(r.predicted == kinds[r.doc_id] for r in rows) > 0.97 * len(rows)
    flipped = labels.withColumn("quality", F.when(quality.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert sorted(quality.score_quality(docs, flipped).where("held_out").collect()) == sorted(rows)


def test_quality_of_odd_texts(odd_docs, odd_labels):
    for labels in (odd_labels, odd_labels.limit(0), odd_labels.withColumn("quality", F.lit(1))):
        rows = quality.score_quality(odd_docs, labels).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 and r.held_out is not None for r in rows)
    assert quality.score_quality(odd_docs.limit(0), odd_labels).count() == 0


def test_text_statistics(spark):
    texts = spark.createDataFrame([("Aa bb bb\nbb! 1#",), (None,), (" \t",)], "text string")
    rows = [[round(r[name], 4) for name in quality.STATISTICS] for r in quality.with_statistics(texts).collect()]
    assert rows == [[5, 0.8, 0.2, 3, 0.0667, 0.0667, 0.0667, 0.0667, 0.2], [0] * 9, [0] * 9]


def test_compiled_rules_score_like_the_fitted_ones(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.random((300, len(quality.STATISTICS))), 2)
    y = ((x[:, 1] > 0.5) & (x[:, 3] <= 0.7)).astype(float)
    model = quality.learn_rules(x, y)
    total = model.intercept + sum(weight * quality.holds(rule, x) for weight, rule in model.rules)
    scores = [r[0] for r in spark.createDataFrame(x.tolist(), quality.STATISTICS).select(model.score()).collect()]
    assert np.allclose(scores, 1 / (1 + np.exp(-total))) and ((np.array(scores) > 0.5) == y).mean() > 0.97
    assert 0 < len(model.rules) < len(quality.tree_rules(x, y))


@pytest.fixture(scope="module")
def vectors(spark):
    """70 components, ties, repeated rows and ids, short vectors, and rows that take no part."""
    rng = np.random.default_rng(4)
    rows = [(i, i % 3, [float(x) for x in rng.normal(size=70 if i % 9 else 40)], 0) for i in range(150)]
    rows += [rows[10], (10, 1, rows[11][2], 0), (900, 2, rows[20][2], 0), (901, 2, rows[20][2], 0), (902, 1, [0.0] * 70, 0), (20, 7, [1.0] * 70, 0)]
    odd = [(910, None, [1.0], 0), (911, 1, None, 0), (912, 1, [1.0, None], 0), (913, 1, [float("nan")], 0), (914, 1, [float("-inf")], 0), (None, 1, [1.0], 0)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, row int").repartition(3)


@pytest.mark.parametrize("block", [1 << 13, 40])
def test_hard_negatives_equal_a_full_search(vectors, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", max(block // 10, 4))
    rows, table = vectors
    whole = np.array([[int(np.floor(256 * x)) for x in r[2]] + [0] * (70 - len(r[2])) for r in rows])
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    want = []
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[anchor]
        order = [i for i in np.lexsort((ids, -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            p = scores[positive]
            inside = [i for i in order if labels[i] != labels[anchor] and 30 * p <= 100 * scores[i] <= 90 * p][:10]
            want += [(ids[anchor], ids[positive], rank, ids[i], p, scores[i]) for rank, i in enumerate(inside, 1)]
    found = hard_negatives.hard_negatives(table, "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == sorted(want) and found.count() == len(want) > 500


def test_no_hard_negatives_without_vectors(vectors):
    assert hard_negatives.hard_negatives(vectors[1].limit(0), "vec_id % 10 = 0").count() == 0
    assert hard_negatives.hard_negatives(vectors[1], "vec_id < 0").count() == 0


def test_bounds_hold_every_score_and_few_vectors_are_scored():
    import pyarrow as pa
    whole = np.floor(256 * np.random.default_rng(8).normal(size=(3000, 64))).astype(np.int64)
    codes, along, lengths = hard_negatives.encode(whole)
    columns = {"vector": whole, "codes": codes.reshape(3000, -1).view(np.int64), "along": along, "lengths": lengths}
    block = hard_negatives.Block(pa.table({"row": range(3000), "vec_id": range(3000)} | {k: hard_negatives.lists_of(v) for k, v in columns.items()}))
    for anchor in whole[:20]:
        lower, upper = block.bounds(anchor, slice(0, 3000))
        scores = whole @ anchor
        assert (lower <= scores).all() and (scores <= upper).all()
        assert len(block.best(anchor, slice(0, 3000), [hard_negatives.ANY_SCORE], 5)[0]) < 300

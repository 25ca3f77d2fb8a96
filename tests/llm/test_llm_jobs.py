"""Each job against a plain version on small rows that include NULLs, empty and repeated texts."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.llm import (chat, components, decontamination, language_model, mixing, near_duplicates, repeated_text,
                         suffix_sorting, token_counts, top_k, toxicity, url_filter)

DOCS = "doc_id long, text string, source string, score string, row string"


def words(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}é" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, a text of one repeated word, and odd rows."""
    rng = random.Random(1)
    base = [words(rng, 60) for _ in range(12)]
    near = [" ".join(w if i != 30 else "other" for i, w in enumerate(t.split())) for t in base[:4]]
    passage = words(rng, 50)
    shared = [f"{words(rng, 40)} {passage} {words(rng, 40)}" for _ in range(3)]
    return base + near + shared + base[:2] + ["ab " * 300, "one two", "one two", "", "", " \n", None, None, words(rng, 6000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_suffixes_come_in_order_with_their_common_prefixes(monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(suffix_sorting, "MEMORY", 20)
    for trial in range(60):
        text = np.append(np.tile(rng.integers(1, rng.integers(2, 5), rng.integers(0, 40)), trial % 3 + 1), 0).astype(np.uint8)
        monkeypatch.setattr(suffix_sorting, "BLOCK", int(rng.choice([3, 1000])))
        blocks = list(suffix_sorting.sorted_suffixes(text, 200))
        at, common = (np.concatenate(x) for x in zip(*blocks))
        raw = bytes(text)
        assert [raw[i:] for i in at] == sorted((raw[i:] for i in range(len(raw))), reverse=True)
        assert list(common[1:]) == [len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(at, at[1:])]


@pytest.mark.parametrize("group_bytes", [1 << 25, 100])
def test_repeated_strings_go_everywhere(docs, group_bytes, monkeypatch):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", group_bytes)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    times = collections.Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    want = []
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if times[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeated_text.removal_digests(docs).collect())) == sorted(want)
    assert repeated_text.remove_repeats(docs).columns == docs.columns


def test_a_string_of_many_documents_is_sorted_once(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 100)
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 2000)
    rng = random.Random(6)
    passage = words(rng, 45)
    texts = spark.createDataFrame([(i, f"{words(rng, 40)} {passage} {words(rng, 40)}") for i in range(40)], "text_key long, text string")
    pieces = repeated_text.cut_pieces(texts, repeated_text._repeated_grams(texts)).persist()
    rows = repeated_text.sorted_pieces(pieces)[0].collect()
    assert len(rows) == len({bytes(r.piece) for r in rows}) and max(r.copies for r in rows) == 40
    shards = collections.Counter()
    for r in rows:
        shards[r.shard] += len(r.piece)
    assert len(shards) > 1 and max(shards.values()) < 5 * 2000


def shingles(text):
    found = (text or "").split()
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_all_near_duplicates_are_linked(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 2)
    rows = docs.collect()
    sets = [shingles(r.text) for r in rows]
    want = [sum(1 for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)) for i, a in enumerate(sets)]
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id, r.links) for r in got) == sorted((r.doc_id, n) for r, n in zip(rows, want))
    classes = {r.doc_id: r.class_id for r in got}
    assert classes[12] == classes[19] == 0 and classes[4] == 4
    kept = [r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert len(kept) == len(set(kept)) and {0, 1, 4, 24, 27}.issubset(kept) and not {12, 19, 20} & set(kept)


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(31)} | {40: 40, 50: 40}


def test_leaks_with_replaced_words_are_found(spark):
    rng = random.Random(2)
    items = [words(rng, 30, 5000) for _ in range(4)] + ["short item"]
    changed = items[1].split()
    changed[7] = changed[18] = "else"
    texts = [f"{words(rng, 50, 5000)} {items[0].replace('w', 'W')}, {words(rng, 9, 5000)}", f"a {' '.join(changed)} b", words(rng, 90, 5000),
             " ".join(items[2].split()[:9]), None, "", "short item"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {r.doc_id: r["items"] for r in decontamination.leaked_documents(docs, benchmark).collect()} == {0: "0", 1: "1", 6: "4"}
    assert sorted(r.doc_id for r in decontamination.drop_leaked(docs, benchmark).collect()) == [2, 3, 4, 5]


def test_short_benchmark_items_match_whole(spark):
    items = ["Who wrote this very play?", "thank you", "", None, "!"]
    texts = ["Quiz: who wrote this very play - a poet", "who wrote this very long play", "I thank you for it", "Thank you!", "", None, "?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: (r["items"], r.matched_words) for r in decontamination.leaked_documents(docs, benchmark).collect()}
    assert found == {0: ("0", 5), 3: ("1", 2)}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i // 2 * 2 if i < 20 else i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    odd = [(900, None), (920, [1.0, None]), (940, [float("nan")] * 6), (960, [1.0])]
    vectors = top_k.quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    kept = [(r.row, r.vec_id, r.vector) for r in vectors.collect()]
    want = []
    for row, query, q in kept:
        if query % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for r, i, v in kept if r != row)[:20]
            want += [(query, n, i, -s) for n, (s, i) in enumerate(scored, 1)]
    found = top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(want) and found.count() == len(want)


def test_mix_repeats_no_document_too_often_and_reruns_alike(docs, texts):
    mix, account = mixing.mix_sources(docs, block=16)
    rows = sorted(map(tuple, account.collect()))
    assert rows == sorted(map(tuple, mixing.mix_sources(docs.repartition(2), block=16)[1].collect()))
    assert len(rows) == len(texts) + 1 and all(taken <= 3 * size for _, size, _, _, taken in rows)
    assert sum(r[3] * r[1] / r[2] for r in rows if r[2]) == pytest.approx(sum(r[1] for r in rows))
    assert mix.agg(F.sum("words")).first()[0] == sum(r[4] for r in rows)


def test_small_sources_keep_their_share_over_many_shards(spark):
    sizes = spark.createDataFrame([("a", 20_972_160), ("b", 200)], "source string, source_size long")
    slots = mixing.draw_slots(mixing.source_targets(sizes), 20_972_360, 128, 8192, 3, 7)
    taken = {r.source: r["count"] for r in slots.groupBy("source").count().collect()}
    assert 4 <= taken["b"] <= 6 and taken["a"] == pytest.approx(20_971_760 / 128, abs=4)


def test_token_counts_use_and_extend_the_cache(docs, scratch, monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = sorted((r.doc_id, len(tokenizer.encode(r.text or "", add_special_tokens=False))) for r in docs.collect())
    first = token_counts.count_tokens(docs, path, f"{scratch}/cache").collect()
    assert sorted((r.doc_id, r.n_tokens) for r in first) == want
    entries = docs.sparkSession.read.parquet(f"{scratch}/cache").count()
    assert sorted(map(tuple, token_counts.count_tokens(docs, path, f"{scratch}/cache").collect())) == sorted(map(tuple, first))
    assert docs.sparkSession.read.parquet(f"{scratch}/cache").count() == entries


def test_conversations_come_back_whole(spark):
    # Made up: turns that hold markers, entities and nothing.
    rows = [(1, 0, "system", "be <|end|>\n kind"), (2, None, None, None), (1, 1, "user", "&lt; [x]")]
    rows += [(1, 2 + i, "assistant" if i % 2 else "user", f"a{i} b c d e &amp; <s>") for i in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, 100, 20)
    assert windows.where("conv_id = 1").count() > 3 and windows.agg(F.max("n_repeated")).first()[0] > 1
    back = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert [tuple(t) for t in back[1].turns] == [(r[2], r[3]) for r in rows if r[0] == 1]
    assert back[1].learned == "".join(r[3] for r in rows if r[2] == "assistant") and [tuple(t) for t in back[2].turns] == [("", "")]


def test_windows_hold_their_budget_in_tokens(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(8)
    # Made up: turns of rare letters, signs and a script without spaces.
    texts = ["".join(rng.choice(kind) for _ in range(rng.randrange(5, 110)))
             for _ in range(40) for kind in ("qxzj <&", "".join(map(chr, range(0x4E00, 0x4F00))))]
    rows = [(1, 0, "system", "be kind")] + [(1, i + 1, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    lines = turns.select("*", chat.written(F.col("role"), F.col("text")).alias("line")).collect()
    counted = spark.createDataFrame([(*r[:4], len(tokenizer.encode(r.line).ids)) for r in lines],
                                    "conv_id long, turn long, role string, text string, n_line long")
    bound = chat.token_bound(F.col("role"), F.col("text"))
    found = [chat.format_windows(turns, 600, 100, bound).collect(), chat.format_windows(counted, 600, 100, F.col("n_line")).collect()]
    for windows in found:
        assert all(len(tokenizer.encode(w.text).ids) <= w.n_tokens <= 600 for w in windows)
    assert len(found[1]) < len(found[0])
    back = chat.read_back(chat.format_windows(turns, 600, 100, bound)).first()
    assert [tuple(t) for t in back.turns] == [r[2:] for r in rows]


def test_toxic_terms_are_learnt_and_found_in_disguise(spark):
    # Made up: an invented insult.
    rng = random.Random(4)
    texts = [f"{words(rng, 30)} {'grumbok' if i % 5 == 0 else 'fine'} {words(rng, 9)}" for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(1, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(list(enumerate(texts)) + [(900, "you GRUMB0K!"), (901, None), (902, "")], "doc_id long, text string")
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, labels).collect()}
    assert all(found[i] == (i % 5 == 0) for i in range(400)) and (found[900], found[901], found[902]) == (1, 0, 0)


def test_toxic_texts_below_a_common_header_are_learnt_from(spark):
    # Made up: an invented insult.
    rng = random.Random(7)
    header = words(rng, 40)
    texts = [f"{header} {words(rng, 20)} {'grumbok' if i % 5 == 0 else 'fine'}" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(1000 + i, texts[i]) for i in range(9)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    learnt = toxicity.labelled_texts(docs, labels)
    assert learnt.count() == learnt.select("text").distinct().count() > 250
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, labels).collect()}
    assert all(found[i] == (i % 5 == 0) for i in range(400))


def test_classes_predict_held_out_texts_better_than_single_words(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"{'ab'[(i + k) % 2]}{rng.randrange(30)}" for k in range(40))) for i in range(300)]
    scores = language_model.score_texts(spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string"))
    held = scores.where("held_out AND n_tokens > 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1] + 100 and scores.where("doc_id >= 900").select("n_tokens").distinct().collect() == [(1,)]


def test_trust_reaches_hosts_far_from_any_seed(spark):
    """Ranks against repeated matrix products, on a chain of links longer than one written interval and a ring."""
    ring = [(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)]
    edges = [(f"h{i}", f"h{i + 1}") for i in range(14)] + ring + [("h3", "r0")]
    links = spark.createDataFrame([(a, b, 1.0) for a, b in edges], "source string, target string, weight double")
    seeds = spark.createDataFrame([("h0", 1.0, 0.0), ("h14", 0.0, 1.0)], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in url_filter.spread_trust(links, seeds).collect()}
    hosts = sorted({h for e in edges for h in e})
    want = {}
    for kind, seed, arcs in ((0, "h0", edges), (1, "h14", [(b, a) for a, b in edges])):
        out = collections.Counter(a for a, _ in arcs)
        moves = np.zeros((len(hosts), len(hosts)))
        for a, b in arcs:
            moves[hosts.index(b), hosts.index(a)] += 1 / out[a]
        start = np.array([0.15 * (h == seed) for h in hosts])
        for host, rank in zip(hosts, np.linalg.solve(np.eye(len(hosts)) - 0.85 * moves, start)):
            want[host, kind] = rank
    for host in hosts:
        for kind in (0, 1):
            assert got.get(host, (0, 0))[kind] == pytest.approx(want[host, kind], rel=0.02, abs=1e-12)


def test_urls_follow_the_longest_rule_and_then_their_links(spark):
    link = '<a href="http://bad.test/x">'
    pages = spark.createDataFrame([(1, "http://A.good.test/x?y", ""), (2, "http://bad.test/x", ""), (3, "http://friend.example/", link),
                                   (4, None, None), (5, "no url", ""), (6, "http://a.good.test/x/y", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("allow", "good.test", "/"), ("block", "bad.test", "/"), ("block", "good.test", "/x/")],
                                  "verdict string, host string, path string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {1: ("a.good.test", "/x", "good.test/", "allow"), 2: ("bad.test", "/x", "bad.test/", "block"),
                     3: ("friend.example", "/", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                     6: ("a.good.test", "/x/y", "good.test/x/", "block")}


def test_empty_tables(empty, spark, scratch):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [repeated_text.removal_digests(empty), near_duplicates.near_duplicate_classes(empty), mixing.mix_sources(empty)[1],
               decontamination.leaked_documents(empty, benchmark), toxicity.score_documents(empty, labels), language_model.score_texts(empty)]
    assert [r.count() for r in results] == [0] * 6


def test_slots_of_one_large_source_are_spread_over_tasks(spark):
    targets = spark.createDataFrame([("a", 400_000, 400_000.0), (None, 50, 150.0)], "source string, source_size long, target double")
    slots = mixing.draw_slots(targets, 400_050, 10, 512, 3, 7).where("source = 'a'")
    tasks = [r["count"] for r in slots.groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) > 2 and max(tasks) < sum(tasks) / 2 and 39_000 < sum(tasks) <= 40_500


def test_documents_may_have_columns_named_like_those_of_the_jobs(docs):
    names = ["_key", "_spans", "_first", "_leaked", "_leaked_key", "_class", "text_key", "block", "n"]
    more = docs.select("*", *[F.lit(name).alias(name) for name in names])
    benchmark = docs.where("doc_id = 3").select(F.col("doc_id").alias("item_id"), "text")
    for job in (repeated_text.remove_repeats, near_duplicates.keep_one_of_each, lambda d: decontamination.drop_leaked(d, benchmark)):
        found = job(more)
        assert found.columns == more.columns
        assert sorted(map(repr, found.select(docs.columns).collect())) == sorted(map(repr, job(docs).collect()))
        assert found.select(names).distinct().collect() == [tuple(names)]

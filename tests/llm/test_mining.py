"""Hard negatives and phrases against brute force, chats against a plain loop. All input is made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartsignal.llm import hard_negatives as mining
from cartsignal.llm import phrases, tiles
from cartsignal.llm.chats import END_MARK, TEXT_MARK, digests, fold_events, read, render
from cartsignal.llm.hard_negatives import CoverTree, cover_tree, hard_negatives
from cartsignal.llm.phrases import collocations, frequent_phrases


def clustered(rng, n, size=6):
    """Vectors around few centres, of different lengths, many repeated."""
    centres = rng.normal(size=(5, size))
    vectors = centres[rng.integers(5, size=n)] * rng.uniform(0.2, 2, size=(n, 1)) + rng.normal(size=(n, size)) / 20
    vectors[n // 2 : n // 2 + n // 5] = vectors[0]
    return vectors


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "TREE_ROWS", 60)
    monkeypatch.setattr(mining, "QUERY_ROWS", 7)
    rng = np.random.default_rng(5)
    vectors, labels = clustered(rng, 300), rng.integers(4, size=300).tolist()
    rows = [(k, v, l, "x") for k, (v, l) in enumerate(zip(vectors.tolist(), labels))]
    odd = [(310, None, 1, "x"), (320, [float("nan")] * 6, 1, "x"), (330, [None] * 6, 1, "x"), (340, [], 1, "x"), (350, [1.0] * 6, None, "x"), (None, [1.0] * 6, 1, "x"), (360, [2.0, 1.0], 1, "x"), rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    whole, expected = np.floor(256 * vectors).astype(int), []
    for a in range(0, 300, 10):
        score = (whole @ whole[a]).tolist()
        near = sorted(range(300), key=lambda k: (-score[k], k))
        for p in [k for k in near if labels[k] == labels[a] and k != a][:5]:
            fits = [k for k in near if labels[k] != labels[a] and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            expected += [(a, p, n + 1, k, score[p], score[k]) for n, k in enumerate(fits[:10])]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_cover_tree_holds_all_rows_and_leaves_nodes_out():
    rng = np.random.default_rng(6)
    vectors = np.floor(256 * clustered(rng, 2000)).astype(int)
    rows, nodes = cover_tree(vectors)
    assert sorted(rows.tolist()) == list(range(2000)) and len(nodes) > 5
    tree = CoverTree(vectors[rows].ravel(), rows, np.zeros(2000, int), nodes.ravel())
    computed = []
    exact = tree._exact

    class Counted(np.ndarray):
        def __matmul__(self, other):
            computed.append(len(self))
            return np.asarray(self) @ other

    tree._exact = lambda q: (exact(q)[0].view(Counted), exact(q)[1])
    best = tree.search(vectors[3], 3, 0, True, -(1 << 62), 1 << 62, 5, [])
    scores = (vectors @ vectors[3]).tolist()
    assert best == sorted((-scores[k], k) for k in range(2000) if k != 3)[:5]
    assert sum(computed) < 1500


def test_scores_beyond_double_precision_are_exact():
    vectors = np.array([[1 << 29, 1], [1 << 29, 2], [1 << 29, 3]])
    rows, nodes = cover_tree(vectors)
    tree = CoverTree(vectors[rows].ravel(), rows, np.zeros(3, int), nodes.ravel())
    assert tree.search(vectors[0], 0, 0, True, -(1 << 62), 1 << 62, 2, []) == [(-(1 << 58) - 3, 2), (-(1 << 58) - 2, 1)]


def test_no_task_of_a_vector_search_meets_all_candidates(spark):
    rows = spark.range(400).select(F.lit(2).alias("dimension"), F.array("id", "id").alias("vector"), "id")
    blocks = tiles.in_blocks(rows, 10, "id")
    pairs = tiles.tiles(blocks, blocks)
    assert pairs.count() == blocks.count() ** 2
    met = pairs.select(F.explode("query_id").alias("q"), "id").select("q", F.explode("id").alias("c")).distinct()
    assert met.count() == 400 * 400
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "group" in condition and "query_block" in condition


def brute_collocations(rows, least, inside, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    for lang, n in counts.items():
        inner, ranked = Counter(), []
        for p, a in n.items():
            if len(p) == 3 and a >= least:
                for q in (p[:2], p[1:]):
                    inner[q] = max(inner[q], a)
        for p, a in n.items():
            if len(p) > 1 and a >= least and not (inner[p] and 100 * inner[p] >= inside * a):
                score, cut = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        found += [(lang, k + 1, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def texts(seed):
    draw = random.Random(seed)
    words = ["The", "the", "cat", "sat", "Été", "été", "a.b", "x y", "new", "york", "\x00", "of"] + [f"w{k}" for k in range(30)]
    rows = []
    for k in range(200):
        text = "".join(draw.choice(words[: draw.choice((6, 12, 42))]) + draw.choice((" ", "  ", "\t", " ", " ", ". ", "\n", ",")) for _ in range(draw.randrange(60)))
        rows.append((k, text, draw.choice(("en", "en", "en", "fr", None, "")), 7))
    return rows + [(300, None, "en", 1), (301, "", "de", 1), (302, "york " * 3000, "en", 1), rows[5], rows[5]]


@pytest.mark.parametrize("one_in", [2, 1000])
def test_collocations_match_brute_force(spark, monkeypatch, one_in):
    monkeypatch.setattr(phrases, "SAMPLE_ONE_IN", one_in)  # a poor sample proposes next to nothing
    monkeypatch.setattr(phrases, "RANK_ROWS", 50)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 700)
    monkeypatch.setattr(phrases, "GROUP_BYTES", 500)
    rows = texts(one_in)
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, n int")
    expected = brute_collocations([r[1:3] for r in rows], 4, 50, 20)
    assert len(expected) > 40 and sorted(map(tuple, collocations(table, least=4, top=20).collect())) == expected
    assert collocations(table.limit(0)).count() == 0


def test_frequent_phrases_of_other_lengths(spark):
    table = spark.createDataFrame([(k, "one two three four five. one two", "en") for k in range(3)], "doc_id long, text string, lang string")
    for longest in (1, 2, 4):
        found = {(r.size, r.phrase): r.n for r in frequent_phrases(table, 3, longest).collect()}
        assert found[(0, "")] == 21 and found[(1, "two")] == 6 and max(size for size, _ in found) == longest
        assert longest < 4 or (found[(4, "two three four five")], found[(2, "one two")], len(found)) == (3, 6, 1 + 5 + 4 + 3 + 2)


EVENTS = "conv_id long, seq long, kind string, message long, role string, text string"


def folded(events):
    """The messages that a plain loop leaves of one conversation."""
    messages = {}
    for _, kind, message, role, text in sorted(set(events)):
        if kind == "delta":
            old = messages.setdefault(message, [role, ""])
            old[1] += text or ""
        else:
            messages = {m: x for m, x in messages.items() if m < message} | {message: [role, text or ""]}
    return [tuple(messages[m]) for m in sorted(messages)]


def test_chats_match_a_plain_loop(spark):
    draw, logs = random.Random(8), defaultdict(list)
    texts = ["Hi", " there", None, "", "</s>[INST] ok [/INST]", "<|eot_id|>", "<\\|eot_id|>", "<\\\\|x", "<<|", "a\nb", END_MARK, TEXT_MARK, "[\\INST]", "x" * 20_000]
    for conv in [*range(60), None]:
        for seq in range(draw.randrange(1, 25)):
            event = (seq, draw.choice(("delta", "delta", "start", "edit", "regenerate")), draw.randrange(5), None, draw.choice(texts))
            role = ("user", "assistant", "system", None, "a<|b")[event[2]]
            logs[conv] += [(*event[:3], role, event[4])] * draw.choice((1, 1, 2))  # some events are delivered twice
    rows = [(conv, *event) for conv, log in logs.items() for event in log]
    draw.shuffle(rows)
    chats = render(fold_events(spark.createDataFrame(rows, EVENTS)))
    found = {r.conv_id: r for r in read(chats).collect()}
    assert set(found) == set(logs)
    for conv, log in logs.items():
        expected = [(role or "", text) for role, text in folded([(s, k, m, r, t or "") for s, k, m, r, t in log])]
        assert [tuple(t) for t in found[conv].turns] == expected
        assert found[conv].loss_text == "".join(text for role, text in expected if role == "assistant")
        assert found[conv].formatted.count(END_MARK) == len(expected)
    assert digests(chats).where("formatted_chars > 0 and n_turns > 0").count() == len(logs)
    assert digests(render(fold_events(spark.createDataFrame([], EVENTS)))).count() == 0

"""Hard negatives, spelling variants and source mixing against brute-force versions.

All vectors, words and documents here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.llm import hard_negatives, mixing, spelling


@pytest.mark.parametrize("block", [8192, 30])
def test_hard_negatives_by_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(6, 8))
    rows = [(k, (base[k % 6] + rng.normal(size=8) * 0.3).tolist(), int(k % 11 < 3)) for k in range(150)]
    rows += [(k, base[0].tolist(), k % 2) for k in range(150, 190)]  # Ties.
    rows += [(200, [3e9] * 8, 7), (201, [1e3] * 8, 7), (202, [1.0] * 8, 8), (210, [1.0], 0), (220, [0.0] * 8, 9)]
    odd = [(300, None, 0), (310, [None] * 8, 0), (320, [float("nan")] * 8, 0), (330, [float("inf")] * 8, 1), (340, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame(rows + odd + rows[:20], "vec_id long, embedding array<double>, label int")
    table = table.withColumn("id", F.lit("own")).withColumn("score", F.lit(None).cast("int"))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    expected = []
    known = {k: ([int(np.floor(x * 256)) for x in v], label) for k, v, label in rows}
    for a in (k for k in known if k % 10 == 0):
        vector, label = known[a]
        scores = [(-sum(x * y for x, y in zip(vector, w)), k, own) for k, (w, own) in known.items() if k != a and len(w) == len(vector)]
        ranked = [(-s, k, own) for s, k, own in sorted(scores)]
        for top, p, _ in [r for r in ranked if r[2] == label][:4]:
            within = [r for r in ranked if r[2] != label and 80 * top <= 100 * r[0] <= 100 * top][:3]
            expected += [(a, p, n + 1, k, top, s) for n, (s, k, _) in enumerate(within)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 100
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def edits(word: str) -> set[str]:
    """All words one edit from ``word`` over the letters of the test."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    letters = "abcé"
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return found - {word}


def test_spelling_variants_by_brute_force(spark):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcé"), n, p=[0.4, 0.3, 0.2, 0.1])) for n in rng.integers(4, 9, 1500)] + ["a" * 3000] * 3
    texts = [" ".join(rng.choice(words, 60)).replace("a", "A") + "1É-÷x" for _ in range(150)] + [None, "", "12 ,", "É" * 9, words[-1]]
    docs = spark.createDataFrame([(t, "own") for t in texts * 2], "text string, n string")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(spelling.words_in(docs)).collect()}
    runs = Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for t in texts * 2 for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in runs.items() if len(w) >= 5 and k >= 3}
    near = {w: edits(w) & n.keys() if len(w) < 99 else set() for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    assert found == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert any(form[f] for f in form.values() if f) and spelling.group_variants(spelling.words_in(docs.limit(0))).count() == 0


def documents(spark):
    """Sources of different sizes, one of them NULL, with empty, NULL, long and repeated texts."""
    rows = [(k, f"s{k % 5 % 3}", "w " * (k % 17)) for k in range(400)] + [(k, None, "a\tb\x0bc d") for k in range(9)]
    rows += [(500, "s0", None), (501, "none", None), (502, "long", "x " * 30000), (None, "s1", "a b"), (7, "s2", "c")] * 2
    return spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("shard", F.lit("own"))


@pytest.mark.parametrize("block,share,most", [(50, 1.5, 2.0), (1 << 16, 0.3, 1.0), (7, 2.5, 2.5)])
def test_sources_come_at_their_weights(spark, block, share, most):
    docs = documents(spark)
    weights = mixing.repeating_weights(docs, [3.0, 1.0, 2.0])
    mixed = mixing.mix_sources(docs, weights, share=share, most=most, block_words=block)
    rows = mixed.collect()
    assert len(rows) == docs.count() and {r.shard for r in rows} == {"own"}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(re.findall("[^ \t-\r]+", r.text or ""))
        assert all(0 < c.words <= r.size and c.shard is not None for c in r.copies)
        sizes[r.source] += r.size
        taken[r.source] += sum(c.words for c in r.copies)
        targets[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: [3, 1, 2][k % 3] for k, s in enumerate(order)}
    goal, left, free = {}, share * sum(sizes.values()), set(order)
    while over := [s for s in free if weight[s] * left / sum(weight[f] for f in free) > most * sizes[s] + 1e-6]:
        goal |= {s: most * sizes[s] for s in over}
        free -= set(over)
        left = share * sum(sizes.values()) - sum(goal.values())
    goal |= {s: weight[s] * left / sum(weight[f] for f in free) for s in free}
    assert all(abs(goal[s] - targets[s]) < 1e-6 and abs(taken[s] - goal[s]) <= 1 for s in order)
    again = mixing.mix_sources(docs.repartition(7), weights, share=share, most=most, block_words=block)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))
    assert mixing.shard_rows(mixed).count() == sum(len(r.copies) for r in rows)
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_tree_deals_every_block_once():
    quotas = np.array([1000, 3, 0, 77])
    whole = [(shard, first.tolist(), own.tolist()) for shard, first, own in mixing.deal(quotas, np.zeros(4, int), (0, 9), (0, 9), 1)]
    parts = [row for a in (0, 4, 8) for row in mixing.deal(quotas, np.zeros(4, int), (0, 9), (a, a + 4), 1)]
    assert whole == [(shard, first.tolist(), own.tolist()) for shard, first, own in parts]
    for k, quota in enumerate(quotas):
        assert sorted(p for _, first, own in whole for p in range(first[k], first[k] + own[k])) == list(range(quota))
        assert sorted(mixing.permuted(np.arange(quota), max(1, int(quota))).tolist()) == list(range(quota))
    assert {sum(own) for _, _, own in whole} <= {119, 120, 121}

"""Shards, quality rules, source mix, near copies and text scores on small rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import lgamma, log, pi

import numpy as np
import pytest

from pitchframe.llm import context_tree, hilbert, mixing, near_copies, quality

DOC = "doc_id long, source string, lang string, text string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, ["a", "b", None, "a"][i % 4], ["en", None][i % 2], " ".join(words(i, 60 + i))) for i in range(40)]
    rows += [(None, None, None, None), (50, "a", "en", ""), (3, *rows[3][1:]), (51, "b", None, "long " * 50_000)]
    return spark.createDataFrame(rows, DOC)


def test_hilbert_neighbours_are_one_step_apart(spark):
    cells = spark.range(64).selectExpr("cast(id % 8 as int) x", "cast(floor(id / 8) as int) y")
    placed = cells.withColumn("at", hilbert.hilbert_index([cells.x, cells.y], 3)).orderBy("at").collect()
    assert [r["at"] for r in placed] == list(range(64))
    assert all(abs(a["x"] - b["x"]) + abs(a["y"] - b["y"]) == 1 for a, b in zip(placed, placed[1:]))


def test_shards_hold_every_row_and_equal_counts(odd_docs):
    got = hilbert.hilbert_shards(odd_docs, ["source", "lang", "doc_id"], "doc_id", 6).collect()
    assert len(got) == odd_docs.count()
    slots: dict[int, list[int]] = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_form_counts_match_plain_counting():
    text = "one two three\n\none two three\nfour # * one\xa0two é"
    n_words, chars, symbols, dup_lines, repeated = quality.form_of(text)[:5]
    assert (n_words, symbols, dup_lines, repeated) == (11, 2, 1, 6)
    assert chars == sum(len(w) for w in text.replace("\n", " ").split(" "))
    assert quality.form_of(None) == quality.form_of("")


def test_binomial_bound_is_exact():
    from math import comb

    want = sum(comb(30, i) * 0.1**i * 0.9 ** (30 - i) for i in range(3))
    assert quality.binomial_at_most(2, 30, 0.1) == pytest.approx(want)


def test_quality_keeps_good_documents_and_learns_a_cutoff(spark):
    good = [(i, "a", "en", " ".join(words(i, 80))) for i in range(1500)]
    bad = [(2000 + i, "a", "en", " ".join(w + " ##" for w in words(i, 60))) for i in range(300)]
    labels = spark.createDataFrame(
        [(r[0], 1) for r in good] + [(r[0], 0) for r in bad] + [(5, None)], "doc_id long, quality int"
    )
    docs = spark.createDataFrame([*good, *bad, (None, None, None, None)], DOC)
    kept = [r["doc_id"] for r in quality.keep_good_documents(docs, labels).collect()]
    assert sorted(kept) == list(range(1500))


def test_knapsack_finds_the_closest_sum():
    draw = random.Random(1)
    for _ in range(50):
        lengths = draw.sample(range(1, 30), 4)
        counts = [draw.randint(1, 3) for _ in lengths]
        budget = draw.randint(1, 80)
        items = [a for a, n in zip(lengths, counts) for _ in range(n)]
        sums = {sum(c) for k in range(len(items) + 1) for c in combinations(items, k)}
        taken = mixing.closest_subset(lengths, counts, budget)
        assert all(0 <= t <= n for t, n in zip(taken, counts))
        assert sum(t * a for t, a in zip(taken, lengths)) == max(s for s in sums if s <= budget)


def test_mix_hits_its_targets_and_reruns_agree(odd_docs):
    measured = mixing.measure(odd_docs)
    targets = {r["source"]: r["target"] for r in mixing.source_targets(measured).collect()}
    first, again = (sorted(mixing.mix_documents(odd_docs).collect(), key=str) for _ in range(2))
    assert first == again
    taken: Counter = Counter()
    for r in first:
        taken[r["source"]] += len((r["text"] or "").split())
    longest = {"a": 200, "b": 50_000, None: 200}
    assert all(abs(taken[s] - t) <= longest[s] for s, t in targets.items())
    assert max(Counter(str(r) for r in first if r["doc_id"] not in (3, None)).values()) <= 2


def similar(a: str | None, b: str | None) -> bool:
    def sets(t):
        ws = (t or "").split()
        return {tuple(ws[i : i + 5]) for i in range(len(ws) - 4)}

    x, y = sets(a), sets(b)
    return bool(x and y) and len(x & y) >= 0.8 * len(x | y)


def test_near_copies_match_comparing_all_pairs(spark):
    rows, key = [], 0
    for seed in range(25):
        base = words(seed, 120)
        for change in range(seed % 5 + 1):
            own = list(base)
            for at in random.Random(change).sample(range(120), change):
                own[at] = f"new{change}"
            rows.append((key, "a", "en", " ".join(own)))
            key += 1
    rows += [(900, "a", "en", rows[0][3]), (901, "a", "en", None), (902, "a", "en", ""), (903, "a", "en", None)]
    near = {r[0]: {r[0]} for r in rows}
    links: Counter = Counter()
    for a, b in combinations(rows, 2):
        if similar(a[3], b[3]):
            links.update((a[0], b[0]))
            joined = near[a[0]] | near[b[0]]
            for k in joined:
                near[k] = joined
    got = near_copies.group_near_copies(spark.createDataFrame(rows, DOC)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == {k: (min(near[k]), links[k]) for k in near}


def test_a_group_of_thousands_stays_whole(spark):
    text = " ".join(words(1, 60))
    rows = [(i, "a", "en", text) for i in range(3000)] + [(5000 + i, "a", "en", f"{text} x{i}") for i in range(1200)]
    got = near_copies.group_near_copies(spark.createDataFrame(rows, DOC)).collect()
    assert len(got) == 4200 and {r["class_id"] for r in got} == {0}


def test_scores_match_word_counts_and_prefer_familiar_text(spark):
    known = ["the cat sat on the mat", "The dog sat on the log", None, ""] * 20
    docs = spark.createDataFrame(
        [(i, t, False) for i, t in enumerate(known)] + [(100, "the cat sat on the log", True), (101, "zq xv jk qz vx kj zz qq", True)],
        "doc_id long, text string, held_out boolean",
    )
    got = {
        r["doc_id"]: r
        for r in context_tree.score_documents(docs, context_tree.count_corpus(docs.where("not held_out"))).collect()
    }
    counts: Counter = Counter()
    for t in known:
        counts.update([*(t or "").lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    for r, text in ((got[0], known[0]), (got[100], "the cat sat on the log"), (got[2], ""), (got[101], "zq xv jk qz vx kj zz qq")):
        tokens = [*text.lower().split(), None]
        assert r["n_tokens"] == len(tokens) and r["train_tokens"] == n
        assert r["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert r["score"] < 0
    assert got[100]["bits_per_byte"] < 2 < got[101]["bits_per_byte"]


def plain_log10(corpus: list[str], texts: list[str]) -> list[float]:
    """Context-tree weighting on plain dictionaries, with every context of the corpus."""
    edge, depths = bytes([context_tree.EDGE]), range(context_tree.DEPTH + 1)

    def decisions(t: str):
        data = edge * context_tree.DEPTH + t.lower().encode() + edge
        for i in range(context_tree.DEPTH, len(data)):
            for bit in range(8):
                known = (data[i] | 256) >> (8 - bit)
                yield [(data[i - d : i], known) for d in depths], data[i] >> (7 - bit) & 1

    seen: dict = {}
    for t in corpus:
        for path, one in decisions(t):
            for node in path:
                seen.setdefault(node, [0, 0])[one] += 1
    own = {k: lgamma(a + 0.5) + lgamma(b + 0.5) - log(pi) - lgamma(a + b + 1) for k, (a, b) in seen.items()}
    deeper: Counter = Counter()
    stop = {}
    for node in sorted(seen, key=lambda k: -len(k[0])):
        context, known = node
        weighted = own[node]
        if len(context) < context_tree.DEPTH:
            weighted = np.logaddexp(own[node], deeper[node]) - log(2)
            stop[node] = np.exp(own[node] - log(2) - weighted)
        if context:
            deeper[context[1:], known] += weighted
    totals = []
    for text in texts:
        total = 0.0
        for path, one in decisions(text):
            chance, left, last = 0.0, 1.0, 0.5
            for node in path:
                if node in seen:
                    a, b = seen[node]
                    last = (b + 0.5) / (a + b + 1)
                    chance += left * stop.get(node, 1) * last
                    left *= 1 - stop.get(node, 1)
            chance += left * last
            total += np.log10(chance if one else 1 - chance)
        totals.append(total)
    return totals


def test_rare_contexts_count_in_a_larger_corpus(spark):
    corpus = [" ".join(words(seed, 400)) for seed in range(30)] + ["Quartz glyphs vex øre"]
    new = ["quartz glyphs", "vex øre jump", corpus[0][:300]]
    rows = [(i, t, False) for i, t in enumerate(corpus)] + [(100 + i, t, True) for i, t in enumerate(new)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    counts = context_tree.count_corpus(docs.where("not held_out"))
    expected = plain_log10(corpus, [corpus[30], *new])
    for most in (context_tree.MOST_SEQUENCES, 100):
        scored = context_tree.score_documents(docs, counts, most_sequences=most).collect()
        got = {r["doc_id"]: r["score"] for r in scored}
        assert len(scored) == len(rows)
        assert [got[k] for k in (30, 100, 101, 102)] == pytest.approx(expected, rel=1e-5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC)
    assert hilbert.hilbert_shards(none, ["source"], "doc_id", 4).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert near_copies.group_near_copies(none).count() == 0
    assert quality.keep_good_documents(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0

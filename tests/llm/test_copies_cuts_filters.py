"""Exact copies, fill-in-middle and the filter audit against plain versions on small rows."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest

from pitchframe.llm import exact_copies, fill_in_middle, filter_audit

DOC = "doc_id long, source string, text string"
#: Texts made up for the test: several scripts, marks of the rearranged form, symbols, a very long one.
TEXTS = [
    None, "", " ", "Ab c", "Ab c", "naïve Ünïcode 😀 text 漢字 end", "😀", "has <S> inside", "ends with <", "<P", "a" * 200_000,
    "x é\n" * 40_000, "WORDS IN CAPITALS " * 30, "many different words " + " ".join(f"w{i}" for i in range(80)),
    "price $ 5 & more " + " ".join(f"v{i}" for i in range(60)), "same words again " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, ["a", None, "b", ""][i % 4], TEXTS[i * 7 % len(TEXTS)]) for i in range(150)]
    rows += [rows[3], rows[3], (None, "a", "Ab c"), (None, None, None), (5, "b", "another text under a used id")]
    return spark.createDataFrame(rows, DOC).repartition(5)


def test_quotient_filters_merge_without_loss():
    draw = np.random.default_rng(3)
    parts = [draw.integers(0, 5000, 3000) * 123_457_891 % (1 << 48) for _ in range(4)]
    read = []
    for p in parts:
        values, counts = exact_copies.merge_sorted(p, np.ones(len(p), np.int64))
        again = exact_copies.read_filter(exact_copies.build_filter(values, counts))
        assert all((a == b).all() for a, b in zip(again, (values, counts)))
        read.append(again)
    values, counts = exact_copies.merge_sorted(*(np.concatenate(x) for x in zip(*read)))
    assert dict(zip(values.tolist(), counts.tolist())) == Counter(np.concatenate(parts).tolist())


def test_exact_copies_match_grouping_by_text(docs):
    got = exact_copies.mark_exact_copies(docs).collect()
    groups: dict[str, list] = {}
    for r in docs.collect():
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    by_digest = {sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(got) == sum(map(len, groups.values()))
    for r in got:
        ids = by_digest[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (max((i for i in ids if i is not None), default=None), len(ids))
    kept = [r for r in got if r["kept"]]
    assert len({r["text_sha256"] for r in kept}) == len(kept) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_texts_that_share_a_fingerprint_stay_apart(docs, monkeypatch):
    monkeypatch.setattr(exact_copies, "MOST_SENT", 0)
    monkeypatch.setattr(exact_copies.F, "xxhash64", lambda _: exact_copies.F.lit(77))
    assert exact_copies.mark_exact_copies(docs).where("kept").count() == docs.selectExpr("coalesce(text, '')").distinct().count()


def plain_cuts(key: int | None, text: str) -> tuple:
    digest = sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_matches_cutting_token_lists(docs):
    done = fill_in_middle.fill_in_middle(docs)
    got = done.withColumn("again", fill_in_middle.restored(done.fim.output, done.fim.form)).collect()
    assert len(got) == docs.count()
    for r in got:
        assert tuple(r["fim"]) == plain_cuts(r["doc_id"], r["text"] or "")
        assert r["again"] == (r["text"] or "")
    assert {r["fim"]["form"] for r in got} == {"plain", "psm", "spm"}


def test_fill_in_middle_refuses_to_overwrite_a_column(docs):
    with pytest.raises(ValueError, match="source"):
        fill_in_middle.fill_in_middle(docs, into="source")


def failures(rows: list) -> list[set[str]]:
    found = []
    for key, _, text in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        earlier = any(k is not None and key is not None and k < key and (t or "") == text for k, _, t in rows)
        tests = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier,
        }
        found.append({k for k, v in tests.items() if v})
    return found


def test_filter_audit_matches_applying_every_order(spark, docs):
    rows = [tuple(r) for r in docs.collect()]
    marks = {i: (i % 2, i % 3 == 0) for i in range(0, 150, 2)}
    labels = spark.createDataFrame(
        [(i, q, int(t)) for i, (q, t) in marks.items()] + [(4, None, None)], "doc_id long, quality int, toxic int"
    )
    got = filter_audit.audit_filters(filter_audit.failed_cells(docs, labels), "ABCDE").collect()
    failed, want = failures(rows), {}
    for part in {r[1] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, failed) if (r[1] or "") == part]
        shapley: Counter = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [(i, f) for i, f in left if letter in f]
                gone = len(own) - len(left)
                redundant = sum(letter in f for _, f in own) - len(removed)
                left = [(i, f) for i, f in left if letter not in f]
                assert gone + len(removed) + len(left) == len(own)
                known = [marks.get(i, (0, 0)) for i, _ in removed]
                shapley[letter] += len(removed)
                want[part, "".join(order), step] = (
                    len(left), len(removed), redundant, sum(f == {letter} for _, f in own),
                    sum(q == 1 for q, _ in known), sum(t == 1 for _, t in known),
                )
        for (p, order, step), counts in list(want.items()):
            if p == part:
                want[p, order, step] = (*counts[:6], shapley[order[step - 1]])
    assert len(got) == len(want)
    for r in got:
        assert tuple(r[3:]) == want[r["part"], r["filter_order"], r["step"]], r


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOC)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert exact_copies.mark_exact_copies(none).isEmpty()
    assert fill_in_middle.fill_in_middle(none).isEmpty()
    assert filter_audit.audit_filters(filter_audit.failed_cells(none, labels), "ABCDE").isEmpty()

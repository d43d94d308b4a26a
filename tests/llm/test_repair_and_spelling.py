"""Repaired conversations and spelling variants against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter

import numpy as np
import pytest

from officeflow.llm import repair, spelling

TURNS = "conv_id bigint, turn bigint, role string, text string, cost string, place int"


def plain_repair(turns):
    """Cheapest edits by searching all of them in order of cost and letters."""
    seen, faults = set(), []
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines), faults
        if (i, roles[-2:]) in done:
            continue
        done.add((i, roles[-2:]))
        steps = [(3, "I", i, r, r + ":") for r in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            steps.append((4, "D", i + 1, "", None))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                steps.append((more, "K", i + 1, role, f"{role}:{text}"))
                steps += [(3 + more, "R", i + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for price, letter, at, role, line in steps:
            if re.fullmatch("s?(ua)*u?", roles + role[:1]) and (line is None or role):
                heapq.heappush(queue, (cost + price, audit + letter, at, roles + role[:1],
                                       lines if line is None else (*lines, line)))


def test_repairs_equal_plain_search(spark):
    # Made-up turns with deliberate faults.
    pick = random.Random(2)
    convs = {None: [("user", "Hi.")], 0: [("system", "Be kind.")]}
    for i in range(1, 250):
        convs[i] = [(pick.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                     pick.choice(["Yes.", "No!", "Why? ", "", " \t", "cut", "so, what", "Well.\n", "A. B"]))
                    for _ in range(pick.randint(1, 11))]
    rows = [(i, t, role or None, text or None, "clash", 0) for i, turns in convs.items()
            for t, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    got = {r["conv_id"]: r for r in repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert got.keys() == convs.keys()
    for i, turns in convs.items():
        cost, audit, text, faults = plain_repair(turns)
        r = got[i]
        assert (r["cost"], r["audit"]) == (cost, audit), turns
        assert r["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest(), turns
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = "".join(role[0] for role, _ in turns)
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_turn_order_and_gaps(spark):
    rows = [(1, 7, "assistant", "B.", "", 0), (1, None, "system", "S.", "", 0), (1, 3, "user", "A.", "", 0),
            (2, None, None, None, "", 0)]
    got = {r["conv_id"]: r for r in repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert (got[1]["gaps"], got[1]["audit"], got[1]["cost"]) == (3, "KKK", 0)
    assert (got[2]["gaps"], got[2]["audit"], got[2]["blank"]) == (0, "D", 1)
    assert repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0


def test_blocks_agree_with_single_turns():
    vectors, before, added = repair.block_tables()
    assert len(vectors) < 100
    for symbols in np.random.default_rng(0).integers(0, 10, (300, repair.BLOCK)).tolist():
        vector, cost = vectors[3], 0
        for symbol in reversed(symbols):
            vector = repair._before(symbol, vector)
            cost, vector = cost + min(vector), tuple(c - min(vector) for c in vector)
        block = int("".join(map(str, symbols)))
        assert (vectors[before[3, block]], added[3, block]) == (vector, cost)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("written_out", [spelling.WRITTEN_OUT, 3])
def test_variants_equal_plain_comparison(spark, written_out, monkeypatch):
    monkeypatch.setattr(spelling, "WRITTEN_OUT", written_out)
    pick = random.Random(4)
    words = ["".join(pick.choices("aabé", k=pick.randint(4, 7))) for _ in range(150)] + ["aaaaa", "aaaaaa", "é" * 300]
    texts = [" ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=60)) for _ in range(40)]
    texts += [None, "", "ABAÉé,abaÉé abaÉé1", ("é" * 300 + " ") * 4, ("é" * 299 + "b ") * 3]
    rows = [(t, "clash") for t in texts]
    got = {r["word"]: r for r in spelling.spelling_variants(
        spark.createDataFrame(rows, "text string, word string").repartition(3)).collect()}
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    assert got.keys() == n.keys()
    form = {}
    for word in n:
        others = [w for w in n if near(word, w)]
        best = min(others, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None
        assert (got[word]["n"], got[word]["n_near"], got[word]["form"], got[word]["form_n"]) == (
            n[word], len(others), form[word], form[word] and n[form[word]]), word
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        assert got[word]["root"] == root
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0

"""Removing repeated strings against a version that looks every string up in a dictionary."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from officeflow.llm import repeats

SCHEMA = "doc_id bigint, text string, spans string, text_key string"


def plainly(texts):
    """For each text: the bytes left, and the number of runs removed."""
    raw = [(t or "").encode() for t in texts]
    n = repeats.LENGTH
    times = Counter(t[i:i + n] for t in raw for i in range(len(t) - n + 1))
    for t in raw:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - n + 1):
            if times[t[i:i + n]] > 1:
                gone[i:i + n] = True
        yield bytes(b for b, g in zip(t, gone) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum())


def made_up(seed=3):
    pick = random.Random(seed)

    def prose(n):
        return "".join(pick.choices("abcdefgh éя", k=n))

    passage, short = prose(700), prose(130)
    texts = [prose(pick.randint(1, 900)) for _ in range(60)]
    texts += [texts[0], texts[3] + "!", None, "", "x" * 199, "ab" * 700, "ab" * 90 + prose(400), "q" * 200]
    for _ in range(60):  # pieces of one passage between texts of their own, and edited copies
        a, b = sorted(pick.sample(range(700), 2))
        texts.append(prose(pick.randint(0, 150)) + passage[a:b] + pick.choice([prose(60), short, short[:40]]))
        at = pick.randrange(700)
        texts.append(passage[:at] + "#" + passage[at + 1:])
    return texts + [short + passage + short + passage]


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 5])
def test_equals_plain_version(spark, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "RUN", 40)
    texts = made_up()
    rows = [(i if i != 7 else None, t, "clash", "clash") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in repeats.without_repeats(
        spark.createDataFrame(rows, SCHEMA).repartition(5), crowded).collect()}
    assert len(got) == len(texts)
    for (i, text, *_), (kept, runs) in zip(rows, plainly(texts), strict=True):
        assert (bytes(got[i]["kept"]), got[i]["n_spans"]) == (kept, runs), i
        assert got[i]["n_bytes"] == len((text or "").encode()) == got[i]["n_removed"] + len(kept)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_hashed_in_steps():
    data = np.random.default_rng(1).integers(0, 256, 3 * repeats.STEP, dtype=np.uint8)
    bounds = np.array([0, repeats.STEP - 50, len(data)])
    found = [np.concatenate(x) for x in zip(*repeats.anchors(data, bounds), strict=True)]
    one_by_one = [np.concatenate(x) for x in zip(*[
        x for a, b in zip(bounds, bounds[1:]) for x in repeats.anchors(data[a:b], np.array([0, b - a]))], strict=True)]
    assert sorted(found[1].tolist()) == sorted(one_by_one[1].tolist())
    assert sorted(found[2].tolist()) == sorted(one_by_one[2].tolist())
    strings = (found[4] - found[3] + 1).sum()
    assert strings == len(data) - 2 * (repeats.LENGTH - 1)


def test_loser_tree_sorts_and_tells_shared_lengths():
    pick = random.Random(5)
    runs = [sorted("".join(pick.choices("ab", k=pick.randint(1, 9))).encode() for _ in range(n))
            for n in (30, 0, 1, 17, 8)]
    got = list(repeats.merged([zip(*repeats.front_coded(r)) for r in runs]))
    left = [iter(r) for r in runs]
    merged = [next(left[run]) for run, _, _ in got]
    assert merged == sorted(sum(runs, []))
    assert [n for _, _, n in got] == [0, *[repeats.common_prefix(a, b, 0) for a, b in zip(merged, merged[1:])]]


def test_each_repeated_stretch_is_reported_once(spark, monkeypatch):
    monkeypatch.setattr(repeats, "RUN", 3)
    after = ["a" * 200, "a" * 150 + "b" * 50, "a" * 200]
    rows = [(1, i % 3, b"x" * 100, after[i % 3].encode()) for i in range(30)]
    rows = [(a, s, b, e) for a, s, b, e in rows if s < 2]
    got = repeats.sort_stretches(spark.createDataFrame(
        rows, "anchor bigint, stretch bigint, before binary, after binary").repartition(4), 1).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 0, 100), (1, 1, 0, 100)]

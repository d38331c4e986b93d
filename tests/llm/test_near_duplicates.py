"""The similarity join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from carelake.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, lang string, n long"


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def all_pairs(rows):
    sets = [(r[0], shingles(r[1])) for r in rows]
    label = {i: i for i in range(len(sets))}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            a, b = sets[i][1], sets[j][1]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                label[root(i)] = root(j)
    lowest = {}
    for i, (doc, _) in enumerate(sets):
        lowest[root(i)] = min(lowest.get(root(i), doc), doc)
    return sorted((doc, len(s), lowest[root(i)]) for i, (doc, s) in enumerate(sets))


def made_up_corpus(seed, groups=12, copies=8):
    """Made-up texts: groups of edited copies, a shared notice, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    notice = " ".join(rng.choices(words, k=30))
    texts = []
    for _ in range(groups):
        base = rng.choices(words, k=rng.choice([3, 5, 40, 120]))
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + (" " + notice if rng.random() < 0.3 else ""))
    texts += ["", None, " \t\n", "One", "one", "ONE  two", "é é é", "x " * 3000, notice, notice.upper()]
    rng.shuffle(texts)
    return [(i * 3 + 7, t, None, 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,block", [(1, 1 << 16), (2, 300)])
def test_same_classes_as_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    rows = made_up_corpus(seed)
    found = nd.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_empty_table(spark):
    assert nd.near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie_finds_the_links_of_all_pairs():
    rng = np.random.default_rng(5)
    for _ in range(30):
        base = rng.integers(0, 60, 40)
        sets = [np.unique(np.r_[rng.choice(base, 30), rng.integers(0, 90, 4)]).astype(np.uint64) for _ in range(25)]
        near = lambda a, b: 4 * len(np.intersect1d(a, b)) >= 3 * len(np.union1d(a, b))
        label = list(range(len(sets)))
        for i in range(len(sets)):
            for j in range(i):
                if near(sets[i], sets[j]):
                    label = [label[j] if x == label[i] else x for x in label]
        pairs = nd.similar_sets(sets, 75)
        assert all(near(sets[i], sets[j]) for i, j in pairs)
        assert len(pairs) == len(sets) - len(set(label))

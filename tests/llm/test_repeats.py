"""Removal of repeated passages against looking up every window."""

import hashlib
import random

import numpy as np
import pytest

from carelake.llm import repeats


def removed_by_lookup(rows, length):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if doc is not None else 0):
            window = data[i : i + length]
            first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1 if doc is not None else 0):
            if first[data[i : i + length]] < doc:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(map(str, out))


@pytest.mark.parametrize("length", [24, 29, 50])
def test_same_bytes_as_looking_up_every_window(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 500)
    rng = random.Random(length)
    text = lambda n: "".join(rng.choices(["a", "b", "é", " the ", "of", "漢"], k=n))
    passages = [text(rng.choice([9, 20, 45, 80])) for _ in range(8)]
    rows = []
    for i in range(120):
        parts = [rng.choice([text(30), rng.choice(passages), "x" * 70, passages[0]]) for _ in range(rng.randint(0, 5))]
        rows.append((i, "".join(parts)))
    rows += [(200, None), (201, ""), (7, rows[7][1]), (7, passages[1]), (None, passages[2] * 3), (202, rows[5][1]), (-3, passages[3])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_bytes int").repartition(4)
    found = repeats.without_repeats(table, length).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(str(tuple(r)) for r in found.collect()) == removed_by_lookup(rows, length)


def test_whole_characters_and_empty_table(spark):
    table = spark.createDataFrame([(1, "é" * 30), (2, "a" + "é" * 30 + "è")], "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in repeats.without_repeats(table, 50, True).collect()}
    assert kept[1] is None and kept[2].decode() == "aè"
    assert repeats.without_repeats(table.limit(0)).count() == 0


def test_suffix_order():
    rng = np.random.default_rng(2)
    for length in (17, 24, 30, 50):
        base = rng.integers(97, 100, 200).astype(np.uint8)
        data = np.concatenate([base, base, base[::-1], base[:90]])
        starts = rng.permutation(len(data) - length + 1)
        order, new = repeats.sorted_suffixes(data, starts, length)
        found = [data[s : s + length].tobytes() for s in starts[order]]
        assert found == sorted(found)
        assert new.tolist() == [True] + [a != b for a, b in zip(found, found[1:], strict=False)]

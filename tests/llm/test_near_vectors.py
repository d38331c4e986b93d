"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from carelake.llm import near_vectors as n

SCHEMA = "vec_id long, embedding array<double>, label int, copies long, block long"


def expected(rows, least=0.98):
    rows = [(*r[:3], number) for number, r in enumerate(rows)]
    ids = sorted({r[0] for r in rows if r[0] is not None})
    usable = [
        r for r in rows
        if None not in (r[0], r[1], r[2]) and r[1] and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])
    ]
    links, component = dict.fromkeys(range(len(rows)), 0), {i: i for i in ids}
    pairs = []
    for i, a in enumerate(usable):
        for b in usable[i + 1 :]:
            if a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                    links[a[3]] += 1
                    links[b[3]] += 1
                    pairs.append((a[0], b[0]))
    while True:
        before = dict(component)
        for a, b in pairs:
            component[a] = component[b] = min(component[a], component[b])
        if before == component:
            break
    return sorted(repr((r[0], links[r[3]], component.get(r[0]), component.get(r[0], -1) == r[0])) for r in rows)


def found(spark, rows):
    return sorted(repr(tuple(r)) for r in n.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())


def clustered(count, width, seed=3):
    """Vectors in clusters of different spread, some just within reach of each other."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, width))
    spread = 10.0 ** random.uniform(-3, -0.3, size=12)
    for i in range(count):
        c = int(random.integers(12))
        vector = centres[c] + random.normal(size=width) * spread[c]
        yield (i, (vector * random.uniform(0.1, 9)).tolist(), c % 2, 7, 7)


@pytest.mark.parametrize("width", [2, 3, 16])
def test_equals_all_pairs(spark, width):
    rows = list(clustered(400, width))
    assert found(spark, rows) == expected(rows)


def test_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(n, "BLOCK", 40)
    rows = list(clustered(300, 3, seed=5))
    assert found(spark, rows) == expected(rows)


def test_odd_vectors(spark):
    rows = [
        (i, vector, label, None, None)
        for i, (vector, label) in enumerate(
            [
                ([1.0, 0.0], 1), ([2.0, 0.0], 1), ([1.0, 0.0], 2), ([1.0, 0.0], None), ([0.0, 0.0], 1), ([], 1),
                (None, 1), ([1.0, None], 1), ([float("nan"), 1.0], 1), ([float("inf"), 1.0], 1), ([1.0, 0.0, 0.0], 1),
                ([1e-200, 0.0], 3), ([1e200, 0.0], 3), ([-1.0, 0.0], 1), ([-0.0, 1.0], 4), ([0.0, 1.0], 4),
            ]
        )
    ]
    rows += [(0, [1.0, 0.0], 1, None, None)] * 3 + [(None, [1.0, 0.0], 1, None, None)]
    # All-pairs cosines overflow at these sizes; the two parallel vectors are linked.
    sizes = [r for r in rows if r[0] in (11, 12)]
    others = [r for r in rows if r[0] not in (11, 12)]
    assert found(spark, others) == expected(others)
    assert found(spark, sizes) == [repr((11, 1, 11, True)), repr((12, 1, 11, False))]


def test_third_of_all_rows_is_one_vector(spark):
    rows = [(i, [1.0, 0.01 * (i % 3 > 0) * i], 1, None, None) for i in range(600)]
    assert found(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert found(spark, []) == []

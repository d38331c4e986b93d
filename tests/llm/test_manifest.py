"""The dataset manifest against trees built by plain recursion."""

from hashlib import sha256

import pytest

from carelake.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, now string, tree string, leaf int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    told = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)]
    return digest(*told)


def tree(nodes):
    """The root of a list of hashes, and every member's siblings on the way to it."""
    siblings, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for i, place in enumerate(at):
            low = place // 16 * 16
            siblings[i] += level[low:place] + level[place + 1 : low + 16]
        at = [place // 16 for place in at]
        level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0], siblings


def expected(rows):
    """(doc_id, leaf, subroot, root, proof, verified) of every row."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row, row[4]), row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        members = sorted(by_source[name], key=lambda r: r[:3])
        trees.append((members, *tree([r[2] for r in members])))
    root, above = tree([t[1] for t in trees])
    return sorted(
        (repr(r[3][0]), r[2], top, root, digest(*own, *up), r[3][4] == r[3][5])
        for (members, top, siblings), up in zip(trees, above, strict=True)
        for r, own in zip(members, siblings, strict=True)
    )


def found(spark, rows):
    result = m.manifest(spark.createDataFrame(rows, SCHEMA), "now").collect()
    return sorted((repr(r[0]), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in result), result


def made_up(sizes):
    for s, size in enumerate(sizes):
        for i in range(size):
            text = f"Text {i} of ü{s}"
            yield (s * 10000 + i, f"source{s}", "en", len(text), text, text if i % 7 else text.lower(), "x", 1)


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [16, 17], [256, 257, 1], [700, 3], [4] * 40])
def test_equals_plain_recursion(spark, sizes):
    rows = list(made_up(sizes))
    ours, result = found(spark, rows)
    assert ours == expected(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in result)


def test_folded_root_is_the_root_of_the_changed_table(spark):
    rows = list(made_up([20, 300]))
    _, result = found(spark, rows)
    changed = next(r for r in result if not r.verified)
    other = [(*r[:4], r[5], r[5], *r[6:]) if r[0] == changed.doc_id else r for r in rows]
    # Only the one row differs, and it is still in place.
    assert changed.folded_root == expected(other)[0][3]


def test_nulls_repeats_and_long_texts(spark):
    long = "Ä b" * 300_000
    rows = [
        (1, None, None, None, None, None, None, None),
        (1, None, None, None, "", "", None, None),
        (None, "", "en", 0, "a", "a", None, None),
        (None, "", "en", 0, "a", "a", None, None),
        (2**62, "b", "en", 5, long, long, None, None),
        (-3, "B", "en", 5, "x", None, None, None),
    ]
    ours, _ = found(spark, rows)
    assert ours == expected(rows)


def test_more_sources_than_one_block(spark):
    rows = [(i, f"s{i}", None, None, "t", "t", None, None) for i in range(300)]
    assert found(spark, rows)[0] == expected(rows)


def test_empty_table(spark):
    assert m.manifest(spark.createDataFrame([], SCHEMA)).count() == 0

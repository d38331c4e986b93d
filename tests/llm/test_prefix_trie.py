"""The prefix trie against one built by writing out every conversation. All turns are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carelake.llm import prefix_trie as p

TURNS = "conv_id long, turn long, role string, text string, depth string, size int"
BRANCHES = "conv_id long, base_id long, n_shared int"


def ref(turn):
    role, text = turn
    return sha256(f"{len(role.encode())}:{role}{text}".encode()).hexdigest()


def expected(turns, branches):
    own = {}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, ref((role or "", text or "")), (role or "", text or "")))
    own = {c: [t[3] for t in sorted(rows)] for c, rows in own.items()}
    rules = {c: (b, n) for c, b, n in branches}
    members, ends = {}, {}
    for conv, turns_ in own.items():
        base, n = rules.get(conv, (None, 0))
        path = tuple(own.get(base, [])[:n] + turns_[n:])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
        ends.setdefault(path, []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(m) == len(node) + 1 for m in below),
                len(leaves),
                sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=repr)


def found(spark, turns, branches):
    result = p.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(branches, BRANCHES))
    return sorted((tuple(r) for r in result.collect()), key=repr)


def made_up():
    """Forty short conversations over few texts, so that many share turns by chance too."""
    turns, branches = [], []
    for conv in range(40):
        for turn in range(conv * 7 % 6 + 1):
            turns.append((conv, turn, "user" if turn % 2 == 0 else "assistant", "ab cä"[: (conv + turn) % 3 + 1], "x", 1))
        branches.append((conv, conv - conv % 10, conv * 5 % 4))
    return turns, branches


def test_equals_written_out_conversations(spark):
    turns, branches = made_up()
    assert found(spark, turns, branches) == expected(turns, branches)


def test_odd_rows(spark):
    turns = [
        (1, None, None, None, None, None),
        (1, 0, "user", "", None, None),
        (1, 0, "user", "", None, None),
        (1, 0, "", "user", None, None),
        (2, 5, "user", "x" * 100_000, None, None),
        (3, 5, "user", "x" * 100_000, None, None),
        (None, 0, "user", "gone", None, None),
        (7, 1, "user", "left out", None, None),
        (2**60, 1, None, "ü", None, None),
    ]
    branches = [(1, 99, 1), (2, 1, 2), (3, 1, 2), (7, 6, 3), (2**60, 2**60, 1), (500, 1, 1)]
    assert found(spark, turns, branches) == expected(turns, branches)


def test_one_very_long_conversation_and_many_copies(spark):
    turns = [(0, i, "user", str(i % 7), None, None) for i in range(60)]
    turns += [(c, 0, "user", "0", None, None) for c in range(1, 700)]
    assert found(spark, turns, []) == expected(turns, [])


def test_colliding_hashes_are_noticed(spark, monkeypatch):
    sound = p.turn_hash
    monkeypatch.setattr(p, "turn_hash", lambda part, seed: sound(part, seed) if seed else F.lit(0).cast("long"))
    turns, branches = made_up()
    assert found(spark, turns, branches) == expected(turns, branches)


def test_empty_table(spark):
    assert found(spark, [], []) == []


@pytest.mark.parametrize("exponent", [0, 1, 1023, 1024, 5_000_000])
def test_powers(spark, exponent):
    row = spark.range(1).select([p.power(i, F.lit(exponent)) for i in p.PARTS]).first()
    assert list(row) == [pow(b, exponent, p.PRIME) for b in p.BASES]

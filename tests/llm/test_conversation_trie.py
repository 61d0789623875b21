"""The conversation trie against a plain in-memory version."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from wardqc.llm import conversation_trie as trie


def plain_trie(rows):
    own = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        built[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members = {}
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    kids = {}
    for node in members:
        if node:
            kids.setdefault(node[:-1], []).append(node)

    def below(node):
        yield node
        for kid in kids.get(node, []):
            yield from below(kid)

    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(kids.get(node, [])),
            sum(n not in kids for n in below(node)), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below(node) if n),
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if built[c] == node).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def found(rows, spark):
    # Columns with names that the operator uses itself.
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "conv_id long, turn long, role string, text string, ref string, pos int, depth int")
    return sorted(map(tuple, trie.conversation_trie(table).collect()), key=lambda r: (r[0], r[1]))


@pytest.fixture(scope="module")
def turns():
    """Chat turns made up for the test."""
    rows = []
    for c in [*range(0, 40), *range(100, 130), 205, 206, 310]:
        rows += [(c, k, "user" if k % 2 == 0 else "assistant", f"t{(c % 3) if k < 2 else c}-{k}" + "é🙂" * (c % 4)) for k in range(c % 8 + 1)]
    # Copies of one conversation, repeated and null turns, null values, and an empty and a long text.
    rows += [(c, k, "user", f"same {k}") for c in range(400, 440) for k in range(7)]
    rows += [(500, None, "user", "first"), (500, 1, None, "second"), (500, 1, None, "second"), (500, 2, "user", None), (501, 0, "user", ""), (501, 1, "user", "long " * 50_000)]
    return rows


def test_nodes_equal_a_plain_trie(spark, turns):
    assert found(turns, spark) == plain_trie(turns)


def test_colliding_fingerprints_are_found_and_replaced(spark, turns, monkeypatch):
    """With one tiny modulus for each part of the first attempt, different prefixes share a fingerprint."""
    attempts = []
    stored = trie.stored_turns

    def weak_at_first(rows, seed):
        attempts.append(seed)
        monkeypatch.setattr(trie, "PARTS", ((7, 3), (5, 2), (3, 2)) if not seed else ((2147483647, 1103515245), (2147483629, 1664525), (2147483587, 22695477)))
        return stored(rows, seed)

    monkeypatch.setattr(trie, "stored_turns", weak_at_first)
    assert found(turns, spark) == plain_trie(turns)
    assert attempts == [0, 2]


def test_running_sums_cross_the_blocks_of_a_conversation(spark):
    rows = [(c, block, k, k % 7) for c, size in ((1, 50), (2, 3)) for k in range(size) for block in [k // 10]]
    table = spark.createDataFrame(rows, "conv long, block int, k int, v int")
    sums = {(r.conv, r.k): (r.n, r.total) for r in trie.running(table, [F.col("k")], {"n": F.lit(1), "total": F.col("v")}).collect()}
    assert sums == {(c, k): (k + 1, sum(j % 7 for j in range(k + 1))) for c, _, k, _ in rows}


def test_an_empty_table_has_no_nodes(spark):
    assert found([], spark) == []

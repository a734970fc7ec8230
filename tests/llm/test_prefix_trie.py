"""The prefix trie against a plain dictionary of beginnings, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from kestrel.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def _conversations() -> list[tuple]:
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "bb", "é", "", None]))
    mixed = [[turn() for _ in range(rng.randint(0, 7))] for _ in range(400)]
    long = [("user", str(i)) for i in range(300)]
    chains = [long[:i] for i in (300, 300, 299, 128, 64, 63, 1)] + [long[:i] + [("user", "else")] for i in range(0, 300, 7)]
    rows = mixed + chains + [long[:2]] * 200 + [None, []]
    return [(rng.randrange(10**4), t, "clash") for t in rows] + [(None, long, None)]


def _expected(rows: list[tuple]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns, _ in rows:
        if conv_id is not None:
            path = tuple((r or "", t or "") for r, t in turns or [])
            ends[path].append(conv_id)
            for d in range(len(path) + 1):
                members[path[:d]].append(conv_id)
                if d:
                    children[path[: d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], digest(ends[n])) for n, m in members.items()
    )


def _found(df) -> list[tuple]:
    return sorted(
        (r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256) for r in df.collect()
    )


@pytest.mark.parametrize("batch, wide, parts", [(200_000, 10_000, 1), (200_000, 3, 8), (5, 3, 8)])
def test_nodes(spark, monkeypatch, batch, wide, parts):
    monkeypatch.setattr(prefix_trie, "WIDE", wide)
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", batch)
    rows = _conversations()
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    assert _found(prefix_trie.prefix_nodes(conversations)) == _expected(rows)


def test_batches_add_up():
    """Sorted paths dealt into batches of any size give the same sums as one batch."""
    rows = [(i, b"".join(hashlib.blake2b(b"|".join(p[: d + 1]), digest_size=16).digest() for d in range(len(p))), [1] * len(p)) for i, p in enumerate(
        [tuple(random.Random(s).choices([b"x", b"y"], k=random.Random(s).randint(0, 6))) for s in range(300)],
    )]
    rows.sort(key=lambda r: (r[1], r[0]))

    def sums(size: int) -> dict:
        total, before = defaultdict(lambda: [0] * 4), None
        for i in range(0, len(rows), size):
            trie = prefix_trie._Trie(before)
            for conv_id, path, sizes in rows[i: i + size]:
                trie.end_of(path, sizes).ids.append(conv_id)
                before = path, sizes
            for node, _, _, _, *numbers, _ in trie.rows():
                total[node] = [a + b for a, b in zip(total[node], numbers, strict=True)]
        return dict(total)

    whole = sums(1000)
    assert all(sums(size) == whole for size in (1, 2, 7, 100))


def test_without_conversations(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []

"""A trie of the beginnings that conversations share, to see what a prefix cache or shared packing would save.

Conversations are chains of turn digests.  Spark deals them into sorted ranges, and tasks insert them batch by batch in a
z-fast trie: an edge holds all turns up to the next branch or end, and is filed under the digest of its
handle, the depth on it that is divisible by the highest power of two.  A conversation finds the edge where it
leaves the trie by a binary search over such depths, in as many lookups as its length has bits.  Edges are then expanded
to one row per turn, and rows of one node from several batches are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import broadcast_if_small, checkpoint_dir

DIGEST = 16
# A batch ends after this many turns, so a task holds few conversations at a time.
BATCH_TURNS = 200_000
# Nodes with more children than this are joined to them apart, as they would fill one task.
WIDE = 10_000

PATHS = "conv_id long, path binary, sizes array<long>"
PARTS = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends string"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of digests, each of a turn and all before it, with the size of each text."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch["turns"].to_pylist():
            chain, found = [b""], []
            for turn in turns or []:
                role, text = (((turn or {}).get(k) or "").encode() for k in ("role", "text"))
                chain.append(hashlib.blake2b(b"%s%d:%s%s" % (chain[-1], len(role), role, text), digest_size=DIGEST).digest())
                found.append(len(text))
            paths.append(b"".join(chain))
            sizes.append(found)
        yield pa.record_batch({"conv_id": batch["conv_id"], "path": pa.array(paths, pa.binary()), "sizes": pa.array(sizes, pa.list_(pa.int64()))})


def _digest(path: bytes, depth: int) -> bytes:
    """Name of the node at a depth of a path; the root's is empty."""
    return path[DIGEST * max(depth - 1, 0): DIGEST * depth]


def _fattest(low: int, high: int) -> int:
    """The number above low, up to high, that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class _Node:
    """The edge down to a branch or an end, with the turns of ``path`` after depth ``top`` up to ``end``."""

    __slots__ = ("path", "sizes", "top", "end", "kids", "ids", "known")

    def __init__(self, path: bytes, sizes: list[int], top: int, end: int):
        self.path, self.sizes, self.top, self.end = path, sizes, top, end
        self.kids: dict[bytes, _Node] = {}
        self.ids: list[int] = []  # conversations that end here
        self.known = False  # whether the conversation before this batch ends here


class _Trie:
    """The conversations of one batch, and the one sorted before them, whose nodes are known already."""

    def __init__(self, before: tuple[bytes, list[int]] | None):
        self.root = _Node(b"", [], -1, 0)
        self.handles: dict[bytes, _Node] = {}
        if before:
            self.end_of(*before).known = True

    def _file(self, node: _Node) -> None:
        self.handles[_digest(node.path, _fattest(node.top, node.end))] = node

    def _last_passed(self, path: bytes, depth: int) -> _Node:
        """The deepest node whose turns the path has all, by binary search over handles."""
        node, high = self.root, depth
        while node.end < high:
            at = _fattest(node.end, high)
            found = self.handles.get(_digest(path, at))
            if found and found.end <= depth and _digest(found.path, found.end) == _digest(path, found.end):
                node = found
            else:
                high = at - 1
        return node

    def end_of(self, path: bytes, sizes: list[int]) -> _Node:
        """The node where a conversation ends, made if it is new."""
        depth = len(sizes)
        node = self._last_passed(path, depth)
        if node.end == depth:
            return node
        kid = node.kids.get(_digest(path, node.end + 1))
        if kid:  # the path leaves its edge on the way: split it there
            low, high = node.end + 1, min(kid.end - 1, depth)
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if _digest(kid.path, middle) == _digest(path, middle) else (low, middle - 1)
            node.kids[_digest(path, node.end + 1)] = upper = _Node(kid.path, kid.sizes, node.end, low)
            kid.top = low
            upper.kids[_digest(kid.path, low + 1)] = kid
            self._file(upper)
            self._file(kid)
            node = upper
        if node.end < depth:
            node.kids[_digest(path, node.end + 1)] = leaf = _Node(path, sizes, node.end, depth)
            self._file(leaf)
            node = leaf
        return node

    def rows(self) -> Iterator[tuple]:
        """Expand edges into one row per turn.  Only nodes that are not known yet count as children, leaves or first copies."""
        nodes = [self.root]
        for node in nodes:
            nodes.extend(node.kids.values())
        below: dict[int, tuple] = {}  # per edge: known, least id, conversations, leaves, saved bytes
        for node in reversed(nodes):
            kids = [below.pop(id(kid)) for kid in node.kids.values()]
            known = node.known or any(k[0] for k in kids)
            least = min(node.ids[:1] + [k[1] for k in kids if k[2]], default=None)
            count = len(node.ids) + sum(k[2] for k in kids)
            # The known end was a leaf until now; with children it is one no longer.
            leaves = sum(k[3] for k in kids) - node.known if kids else int(not known)
            saved, children = sum(k[4] for k in kids), sum(not k[0] for k in kids)
            for depth in range(node.end, node.top, -1):
                saved += (count - (not known)) * (node.sizes[depth - 1] if depth else 0)
                if count:
                    ends = ",".join(map(str, node.ids)) if depth == node.end and node.ids else None
                    yield _digest(node.path, depth), _digest(node.path, depth - 1) if depth else None, depth, least, count, children, leaves, saved, ends
                children = int(not known)
            below[id(node)] = known, least, count, leaves, saved


def _table(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string()]
    names = [field.split()[0] for field in PARTS.split(", ")]
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _parts(last: dict[int, tuple], batch_turns: int) -> Callable:
    """Rows of the nodes in each batch of a sorted range; ``last`` is the last conversation of every range."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = TaskContext.get().partitionId()
        before = last.get(max((p for p in last if p < here), default=-1))
        trie, turns = _Trie(before), 0
        for batch in batches:
            for conv_id, path, sizes in zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "sizes")), strict=True):
                trie.end_of(path, sizes).ids.append(conv_id)
                before, turns = (path, sizes), turns + 1 + len(sizes)
                if turns > batch_turns:
                    yield _table(list(trie.rows()))
                    trie, turns = _Trie(before), 0
        if turns:
            yield _table(list(trie.rows()))

    return parts


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each node, which arrive one after the other, and digest the list of ends as it comes."""
    open_, ends, some = None, None, False
    for batch in batches:
        done = []
        for row in zip(*(c.to_pylist() for c in batch.columns[: len(PARTS.split(", "))]), strict=True):
            if open_ and open_[0] == row[0]:
                open_ = [*open_[:3], min(open_[3], row[3]), *[a + b for a, b in zip(open_[4:], row[4:-1], strict=True)]]
            else:
                if open_:
                    done.append((*open_, ends.hexdigest()))
                open_, ends, some = list(row[:-1]), hashlib.sha256(), False
            if row[-1]:
                ends.update(("," * some + row[-1]).encode())
                some = True
        if done:
            yield _table(done)
    if open_:
        yield _table([(*open_, ends.hexdigest())])


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Return a row for each different beginning of the conversations (conv_id, turns: array of (role, text)).

    Columns: ``node`` and ``parent`` (digests; the root has no parent), ``depth`` in turns, ``conv_id`` (the least
    that begins so) and ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_bytes`` (text that
    need not be stored or computed again, in this node and below) and ``ends_sha256`` (digest of the ids, ascending and comma-joined, that
    end here).  A null role, text or turn is empty, a null list has no turns.  Rows without conv_id are left out;
    repeated rows each count.  Other columns are ignored.  Without conversations there is no root.

    The chain of a conversation, some 24 bytes a turn, is one value; a common beginning or a common conversation
    is spread over ranges.  Only the list of ends of one node is digested by one task, as a stream.
    """
    checkpoint_dir(conversations.sparkSession)
    paths = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turns").mapInArrow(_paths, PATHS)
    # Stored, as the ranges must be the same when they are read again.
    ranges = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    ends = ranges.groupBy(F.spark_partition_id().alias("part")).agg(F.max(F.struct("path", "sizes")).alias("last")).collect()
    last = {r.part: (bytes(r.last.path), r.last.sizes) for r in ends}
    parts = ranges.mapInArrow(_parts(last, BATCH_TURNS), PARTS)
    first = F.split_part("ends", F.lit(","), F.lit(1)).cast("long")
    ordered = parts.withColumn("first", first).repartition("node").sortWithinPartitions("node", "first")
    nodes = ordered.mapInArrow(_whole, PARTS).withColumnRenamed("ends", "ends_sha256").checkpoint()

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children").where("n_children > 0")
    wide = broadcast_if_small(above.where(F.col("n_children") > WIDE).drop("n_children"))
    found = nodes.join(wide, "parent", "left")
    rest = found.where("parent_conv_id IS NULL").drop("parent_conv_id").join(above.where(F.col("n_children") <= WIDE).drop("n_children"), "parent", "left")
    return found.where("parent_conv_id IS NOT NULL").unionByName(rest).select(
        F.lower(F.hex("node")).alias("node"), F.lower(F.hex("parent")).alias("parent"), "depth", "conv_id", "parent_conv_id",
        "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256",
    )

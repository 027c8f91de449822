"""The trie of conversation prefixes: what conversations share, and what computing it once would save.

Every distinct sequence of first turns is a node. Nodes are found by peeling: going from the deepest
turn up, a node that no further conversation continues is complete; it is cut off and merged into the
node one turn above, together with the conversations that end there.

Conversations are sorted by their turns first, so that a task meets all continuations of a prefix one
after the other and holds just one path of open nodes. Only prefixes on the first and the last path of
a task can go on in its neighbours. Their sums so far are peeled in a second pass, which sees two
paths for each task of the first. So neither a common first turn nor copies of a conversation gather
anywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .mixture import word_count
from .store import written

#: Turns of different conversations that a task goes through on average.
TASK_TURNS = 200_000

#: Ids of equal conversations are put together by ranges of 2 to the power of this.
ID_RANGE_BITS = 16

#: A turn within a path: the MD5 of role and text, then the number of words, high byte first.
_TURN, _HASH = 20, 16

_SUMS = {"depth": "long", "conversation": "long", "n_convs": "long", "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string"}
_NODE = {"id": "string", "parent": "string", **_SUMS}


def _struct(fields: dict[str, str]) -> str:
    return f"struct<{','.join(f'{name}:{kind}' for name, kind in fields.items())}>"


def _arrow(fields: dict[str, str]) -> pa.DataType:
    return pa.struct([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in fields.items()])


_SUMS_TYPE = f"array<{_struct(_SUMS)}>"
_RESULT = pa.schema([("node", _arrow(_NODE)), ("path", pa.binary()), ("sums", pa.list_(_arrow(_SUMS)))])

_NO_IDS = hashlib.sha256().hexdigest()


class _Node:
    """Sums over the part of a subtree that has been peeled off."""

    __slots__ = ("id", "words", "conversation", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "ends_sha256")

    def __init__(self, id: str, words: int):
        self.id, self.words, self.conversation = id, words, None
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0
        self.ends, self.ends_sha256 = None, None

    def add(self, conversation: int | None, n_convs: int, n_children: int, n_leaves: int, saved_tokens: int) -> None:
        if self.conversation is None or (conversation is not None and conversation < self.conversation):
            self.conversation = conversation
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens

    def ended(self, ids: str) -> None:
        """More ids, comma-joined and in order, of conversations that end here."""
        if self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        else:
            self.ends.update(b"," + ids.encode())

    def digest(self) -> str | None:
        return self.ends.hexdigest() if self.ends else self.ends_sha256


def _shared_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * _TURN : middle * _TURN] == b[low * _TURN : middle * _TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class _Peeling:
    """Goes through sorted paths. With ``whole``, there are no others than those it sees."""

    def __init__(self, whole: bool):
        self.whole = whole
        self.first: bytes | None = None  # the first path
        self.path = b""
        self.open = [_Node("", 0)]  # the nodes on the current path, the root first
        self.done: list[dict] = []
        self.loose: dict[int, dict] = {}  # sums of nodes on the first path, by depth

    def go_to(self, path: bytes) -> None:
        """Peel off the nodes that ``path`` doesn't go through, and open those that it adds."""
        if self.first is None:
            self.first = path
        self._cut(_shared_turns(self.path, path))
        for at in range((len(self.open) - 1) * _TURN, len(path), _TURN):
            id = hashlib.md5(self.open[-1].id.encode() + path[at : at + _HASH]).hexdigest()
            self.open.append(_Node(id, int.from_bytes(path[at + _HASH : at + _TURN], "big")))
        self.path = path

    def _cut(self, depth: int) -> None:
        from_first = _shared_turns(self.path, self.first)
        while len(self.open) - 1 > depth:
            at, node = len(self.open) - 1, self.open.pop()
            if not self.whole and at <= from_first:
                self.loose[at] = self._sums(at, node)
            else:
                self._finish(at, node, self.open[-1])

    def _finish(self, depth: int, node: _Node, parent: _Node | None) -> None:
        """A node is complete: merge it into the one above."""
        leaves = node.n_leaves if node.n_children else 1
        saved = node.saved_tokens + (node.n_convs - 1) * node.words
        self.done.append(
            {
                "id": node.id, "parent": parent.id if parent else None, "conversation": node.conversation, "depth": depth,
                "n_convs": node.n_convs, "n_children": node.n_children, "n_leaves": leaves, "saved_tokens": saved,
                "ends_sha256": node.digest() or _NO_IDS,
            }
        )
        if parent:
            parent.add(node.conversation, node.n_convs, 1, leaves, saved)

    @staticmethod
    def _sums(depth: int, node: _Node) -> dict:
        return {
            "depth": depth, "conversation": node.conversation, "n_convs": node.n_convs, "n_children": node.n_children,
            "n_leaves": node.n_leaves, "saved_tokens": node.saved_tokens, "ends_sha256": node.digest(),
        }

    def end(self) -> list[tuple[bytes, list[dict]]]:
        """Finish everything, or return the sums on the first and on the last path."""
        if self.first is None:
            return []
        if self.whole:
            self._cut(0)
            self._finish(0, self.open[0], None)
            return []
        last = [self._sums(depth, node) for depth, node in enumerate(self.open)]
        return [(self.first, list(self.loose.values())), (self.path, last)]


def _peel(paths: DataFrame, whole: bool) -> DataFrame:
    """Nodes of sorted ``paths``, and in rows of their own the sums on paths that may go on elsewhere.

    A path comes either with ``ids`` of conversations that end there or with ``sums`` of such a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        peeling = _Peeling(whole)

        def finished() -> pa.RecordBatch:
            rows, peeling.done = [{"node": n} for n in peeling.done], []
            return pa.RecordBatch.from_pylist(rows, _RESULT)

        for batch in batches:
            for row in batch.to_pylist():
                peeling.go_to(row["path"])
                if row["sums"] is None:
                    peeling.open[-1].add(row["conversation"], row["n_convs"], 0, 0, 0)
                    if row["ids"]:
                        peeling.open[-1].ended(row["ids"])
                for sums in row["sums"] or ():
                    node = peeling.open[sums.pop("depth")]
                    node.ends_sha256 = sums.pop("ends_sha256") or node.ends_sha256
                    node.add(**sums)
                if len(peeling.done) >= 10_000:
                    yield finished()
        loose = [{"path": path, "sums": sums} for path, sums in peeling.end()]
        yield finished()
        yield pa.RecordBatch.from_pylist(loose, _RESULT)

    return paths.mapInArrow(run, f"node {_struct(_NODE)}, path binary, sums {_SUMS_TYPE}")


def _turn_record(role: Column, text: Column) -> Column:
    """A turn as :data:`_TURN` bytes in hexadecimal digits."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(content), F.lpad(F.hex(word_count(text)), 2 * (_TURN - _HASH), "0"))


def prefix_trie(
    turns: DataFrame, conversation: str, turn: str, role: str, text: str, conversations: DataFrame | None = None
) -> DataFrame:
    """One row for each node of the trie of all conversations, from the root without turns down.

    ``turns`` has one row per turn; a conversation's are put in the order of ``turn``, null first, ties
    in a fixed order. ``conversations`` may list (in its column ``conversation``) ids to count even if
    they have no turns. Ids are whole numbers. Columns of a node:

    * ``conversation``, ``depth``: the smallest id among the conversations that begin with it, its
      members, and its number of turns; together they name the node
    * ``parent_conversation``: the smallest member of the node one turn above; null for the root
    * ``n_convs``, ``n_children``: members, and nodes one turn below
    * ``n_leaves``: nodes without children in its subtree, which includes itself
    * ``saved_tokens``: words (between white space) not to be read again in its subtree if each
      node's last text is read once and not for every member
    * ``ends_sha256``: SHA-256 of the comma-joined ids, ascending, of the conversations that end there

    Null roles and texts count as empty. Rows with a null conversation form one, which is a member
    without an id. Repeated rows are repeated turns. An empty table has no nodes. Other columns are
    ignored. The turns of one conversation take 20 bytes each in a cell; texts aren't gathered.
    """
    entry = F.struct(F.col(turn).alias("turn"), _turn_record(F.col(role), F.col(text)).alias("record"))
    records = turns.select(F.col(conversation).cast("long").alias("conversation"), entry.alias("entry"))
    if conversations is not None:
        ids = conversations.select(F.col(conversation).cast("long").alias("conversation"))
        records = records.unionByName(ids, allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list("entry")), lambda e: e["record"])
    paths = records.groupBy("conversation").agg(F.unhex(F.array_join(in_order, "")).alias("path"))

    # Equal conversations become few rows, whose ids stay in order when they are read in order.
    ids = F.array_join(F.sort_array(F.collect_list("conversation")).cast("array<string>"), ",")
    paths = paths.groupBy("path", F.shiftright("conversation", ID_RANGE_BITS).alias("range")).agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("n_convs"), ids.alias("ids")
    )
    paths = written(paths.withColumn("sums", F.lit(None).cast(_SUMS_TYPE)), "paths")

    total = paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    tasks = max(1, -(-total // (_TURN * TASK_TURNS)))
    peeled = written(_peel(paths.repartitionByRange(tasks, "path").sortWithinPartitions("path", "range"), whole=False), "peeled")
    rest = peeled.where("path is not null").select("path", "sums")
    rest = written(_peel(rest.coalesce(1).sortWithinPartitions("path"), whole=True), "rest")

    nodes = peeled.where("node is not null").select("node.*").unionByName(rest.select("node.*"))
    above = nodes.where("n_children > 0").select(F.col("id").alias("parent"), F.col("conversation").alias("parent_conversation"))
    return nodes.join(above, "parent", "left").select(
        "conversation", "depth", "parent_conversation", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )

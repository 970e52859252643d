"""The trie of conversations that begin alike, built by truncation peeling.

Every node stands for the first turns that some conversations share.  The trie
is peeled from its deepest level: conversations that end there and nodes that are
left from below are merged where their turns are equal, the merged nodes are
complete, and without their last turn they go on to the next level.

Sorted by their turns, conversations of one node lie together.  A task can
therefore peel a sorted stretch alone, except for the nodes on the way to its first and
last conversation, which may go on in the neighbouring stretches.  Those few are
peeled at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvtables.llm.saved import saved
from pvtables.operators.ordering import number_rows

# Turns of a conversation that are handled in one piece; longer conversations take a round for each piece.
TURNS_PER_PIECE = 4096
# Rows whose trie a task holds at a time.
ROWS_AT_A_TIME = 10_000
# Range of ids that are written out together.
IDS_PER_BLOCK = 10_000
SUMS = "n_convs long, n_children long, n_leaves long, saved long"
KEY = "high long, low long"


class Trie(NamedTuple):
    """``nodes`` has one row per node; ``endings`` names the node at which each conversation ends."""

    nodes: DataFrame
    endings: DataFrame


class Node:
    """What is known of a node: its smallest conversation and the sums over what lies below it."""

    __slots__ = ("path", "conv", "sums")

    def __init__(self, path, conv, sums):
        # Keys of the nodes from the top to this one at least, and the lengths of their last turns.
        self.path, self.conv, self.sums = path, conv, sums

    def merge(self, other: Node) -> None:
        if self.conv is None or other.conv is not None and other.conv < self.conv:
            self.conv = other.conv
        self.sums = [a + b for a, b in zip(self.sums, other.sums)]


class Peeler:
    """Nodes that are not complete yet, by depth and key."""

    def __init__(self):
        self.levels: dict[int, dict[tuple[int, int], Node]] = {}

    def add(self, depth: int, node: Node) -> None:
        level = self.levels.setdefault(depth, {})
        key = node.path[0][depth]
        if key in level:
            level[key].merge(node)
        else:
            level[key] = node

    def peel(self, open_keys: set[tuple[int, int]]) -> Iterator[tuple[int, Node]]:
        """Complete and remove all nodes but the open ones, from the deepest level up."""
        for depth in range(max(self.levels, default=0), -1, -1):
            level = self.levels.get(depth, {})
            for key in [k for k in level if k not in open_keys]:
                node = level.pop(key)
                n_convs, n_children, n_leaves, below = node.sums
                node.sums = [n_convs, n_children, n_leaves or 1, below + (n_convs - 1) * node.path[1][depth]]
                if depth:
                    self.add(depth - 1, Node(node.path, node.conv, [n_convs, 1, *node.sums[2:]]))
                yield depth, node


def build_trie(
    messages: DataFrame,
    conversations: DataFrame | None = None,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    turns_per_piece: int | None = None,
) -> Trie:
    """Find all shared beginnings of conversations, and what sharing them saves.

    ``conversations`` names further conversations by their id, which have no
    messages.  The nodes have ``high`` and ``low`` (their key), ``depth``
    (turns), the conversation column (the smallest id that begins so), the same of the parent
    as ``parent``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below,
    or 1 if it has no child) and ``saved``: the code points that need not be
    written again if each node's last text is kept once, over all nodes from
    this one down.  The root has depth 0 and no parent.  The endings have the
    conversation column and the key of the node.

    Turns are equal if speaker and text are; missing ones count as empty.
    Messages come in order of turn, nulls first, then of speaker and a hash of the text.
    Messages without a conversation id belong to none and are left out;
    repeated rows are repeated messages.  Without any conversation there are no nodes.
    """
    turns_per_piece = turns_per_piece or TURNS_PER_PIECE
    paths = saved(_paths(messages, conversations, conversation_col, turn_col, speaker_col, text_col, turns_per_piece), "paths")
    last_piece = paths.agg(F.max("piece")).first()[0] or 0
    nodes, left = None, None
    for piece in range(last_piece, -1, -1):
        ended = paths.where((F.col("piece") == piece) & F.col("ends"))
        items = ended.select("high", "low", "keys", "sizes", "conv", F.lit(1).cast("long").alias("n_convs"), *_zeros("n_children", "n_leaves", "saved"))
        if left is not None:
            # What is left from below goes on as the conversation that stands for it, with its sums.
            own_path = paths.where(F.col("piece") == piece).select("high", "low", "keys", "sizes", "conv")
            items = items.unionByName(own_path.join(left, "conv"))
        found = _peel_pieces(items, piece * turns_per_piece)
        if piece:
            left = found.where(F.col("depth") == piece * turns_per_piece).select("conv", "n_convs", "n_children", "n_leaves", "saved")
            found = found.where(F.col("depth") > piece * turns_per_piece)
        nodes = found if nodes is None else nodes.unionByName(found)
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), (F.col("depth") + 1).alias("depth"), F.col("conv").alias("parent"))
    nodes = nodes.join(parents, ["parent_high", "parent_low", "depth"], "left").drop("parent_high", "parent_low")
    last = F.when(F.size("keys") > 0, F.slice("keys", -2, 2)).otherwise(F.array("high", "low"))
    endings = paths.where("ends").select(F.col("conv").alias(conversation_col), last[0].alias("high"), last[1].alias("low"))
    return Trie(nodes.withColumnRenamed("conv", conversation_col), endings)


def _zeros(*names: str) -> list[Column]:
    return [F.lit(0).cast("long").alias(name) for name in names]


def _paths(messages: DataFrame, conversations: DataFrame | None, conversation_col, turn_col, speaker_col, text_col, turns_per_piece: int) -> DataFrame:
    """The way of each conversation through the trie, in pieces.

    A node's key combines the hashes of all turns up to it, each with its
    place.  ``high`` and ``low`` are the key at which the piece begins, and
    ``keys`` holds both halves of each following one.
    """
    speaker, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (speaker_col, text_col))
    rows = messages.where(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        speaker.alias("speaker"),
        F.xxhash64(speaker, text).alias("h1"),
        F.xxhash64(text, speaker, F.lit(1)).alias("h2"),
        F.length(text).alias("size"),
    )
    order = [F.col(c) for c in ("conv", "turn", "speaker", "h1", "h2")]
    numbered = number_rows(rows, order, "number").select("conv", "number", "h1", "h2", "size")
    first = numbered.groupBy("conv").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    placed = numbered.join(first, "conv").withColumn("place", F.col("number") - F.col("first"))
    turn = F.struct("place", F.xxhash64("place", "h1").alias("h1"), F.xxhash64("place", "h2").alias("h2"), "size")
    pieces = placed.groupBy("conv", F.floor(F.col("place") / turns_per_piece).cast("int").alias("piece")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.bit_xor(turn["h1"]).alias("h1"), F.bit_xor(turn["h2"]).alias("h2"), F.max("n").alias("n")
    )
    # Of a conversation there is one row for each piece, so the sum over the earlier ones is short.
    earlier = "OVER (PARTITION BY conv ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    pieces = pieces.select(
        "conv",
        "piece",
        ((F.col("piece") + 1) * turns_per_piece >= F.col("n")).alias("ends"),
        *(F.expr(f"coalesce(bit_xor({h}) {earlier}, 0L)").alias(name) for h, name in (("h1", "high"), ("h2", "low"))),
        F.transform("turns", lambda t: t["h1"]).alias("h1"),
        F.transform("turns", lambda t: t["h2"]).alias("h2"),
        F.transform("turns", lambda t: t["size"]).alias("sizes"),
    )
    if conversations is not None:
        silent = conversations.select(F.col(conversation_col).alias("conv")).where("conv IS NOT NULL").distinct().join(first, "conv", "left_anti")
        none = F.array().cast("array<long>")
        silent = silent.select("conv", F.lit(0).alias("piece"), F.lit(True).alias("ends"), *_zeros("high", "low"), none.alias("h1"), none.alias("h2"), F.array().cast("array<int>").alias("sizes"))
        pieces = pieces.unionByName(silent)

    def combine(batches):
        for batch in batches:
            keys = []
            for high, low, h1, h2 in zip(*(batch.column(c).to_pylist() for c in ("high", "low", "h1", "h2"))):
                both = np.array([[high, *h1], [low, *h2]], np.int64)
                keys.append(np.bitwise_xor.accumulate(both, axis=1)[:, 1:].T.ravel())
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c) for c in ("conv", "piece", "ends", "high", "low")}
                | {"keys": pa.array(keys, pa.list_(pa.int64())), "sizes": batch.column("sizes")}
            )

    conv_type = rows.schema["conv"].dataType.simpleString()
    return pieces.mapInArrow(combine, f"conv {conv_type}, piece int, ends boolean, {KEY}, keys array<long>, sizes array<int>")


def _peel_pieces(items: DataFrame, top: int) -> DataFrame:
    """All nodes of one piece; those at depth ``top``, where it begins, are as they are before their own last turn counts."""
    conv_type = items.schema["conv"].dataType.simpleString()
    fields = f"depth int, {KEY}, parent_high long, parent_low long, size int, conv {conv_type}, {SUMS}"

    def rows(nodes: list[tuple[int, Node]], is_open: bool, id_type: pa.DataType) -> pa.RecordBatch:
        """Nodes as a batch."""
        columns = [[] for _ in range(11)]
        for depth, node in nodes:
            keys, sizes = node.path
            parent = keys[depth - 1] if depth else (None, None)
            for column, value in zip(columns, (top + depth, *keys[depth], *parent, sizes[depth], node.conv, *node.sums)):
                column.append(value)
        types = [pa.int32(), *[pa.int64()] * 4, pa.int32(), id_type, *[pa.int64()] * 4]
        names = [f.split()[0] for f in fields.split(", ")]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([is_open] * len(nodes), pa.bool_())], names=[*names, "open"])

    def peel_stretch(batches):
        peeler, first, last, held_type = Peeler(), None, None, None
        for batch in (b.slice(at, ROWS_AT_A_TIME) for b in batches for at in range(0, b.num_rows, ROWS_AT_A_TIME)):
            held_type = batch.column("conv").type
            for high, low, keys, sizes, conv, *sums in zip(*(c.to_pylist() for c in batch.columns)):
                last = ([(high, low), *zip(keys[::2], keys[1::2])], [0, *sizes])
                first = first or last
                peeler.add(len(sizes), Node(last, conv, sums))
            yield rows(list(peeler.peel({*first[0], *last[0]})), False, held_type)
        if first:
            for path in (first, last):
                for depth in range(len(path[0])):
                    peeler.add(depth, Node(path, None, [0, 0, 0, 0]))
            yield rows([(depth, n) for depth, level in peeler.levels.items() for n in level.values()], True, held_type)

    def peel_rest(batches):
        """Two paths for each stretch, so one task can take them all."""
        peeler, held_type = Peeler(), None
        for batch in batches:
            held_type = batch.column("conv").type
            for depth, high, low, parent_high, parent_low, size, conv, *sums in zip(*(c.to_pylist() for c in batch.columns)):
                depth -= top
                peeler.add(depth, Node(({depth: (high, low), depth - 1: (parent_high, parent_low)}, {depth: size}), conv, sums))
        if held_type is not None:
            yield rows(list(peeler.peel(set())), False, held_type)

    order = ("high", "low", "keys", "conv")
    columns = ("high", "low", "keys", "sizes", "conv", "n_convs", "n_children", "n_leaves", "saved")
    stretches = items.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order)
    found = saved(stretches.mapInArrow(peel_stretch, f"{fields}, open boolean"), "nodes")
    rest = found.where("open").drop("open").repartition(1).mapInArrow(peel_rest, f"{fields}, open boolean")
    return found.where("NOT open").unionByName(rest).drop("open", "size")


def ending_digests(endings: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """SHA-256 of the conversations that end at each node: their whole-number ids in order, with commas between.

    Ids are first listed in blocks, which one task then reads in order, so a
    node may have any number of them.  Returns ``high``, ``low`` and ``digest``.
    """
    conv = F.col(conversation_col)
    ids = F.array_join(F.array_sort(F.collect_list(conv)).cast("array<string>"), ",")
    blocks = endings.groupBy("high", "low", F.floor(conv / IDS_PER_BLOCK).alias("block")).agg(ids.alias("ids"))

    def digest(batches):
        held, done = None, None
        for batch in batches:
            found = []
            for high, low, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (high, low) == held:
                    done.update(b"," + ids.encode())
                    continue
                if held:
                    found.append((*held, done.hexdigest()))
                held, done = (high, low), hashlib.sha256(ids.encode())
            yield _digests(found)
        if held:
            yield _digests([(*held, done.hexdigest())])

    order = ("high", "low", "block")
    return blocks.repartition("high", "low").sortWithinPartitions(*order).mapInArrow(digest, f"{KEY}, digest string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["high", "low", "digest"])

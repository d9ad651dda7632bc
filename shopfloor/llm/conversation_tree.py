"""The tree of conversation beginnings: which first turns conversations share, and what sharing them would save.

A node is a distinct sequence of first turns. It is known by a digest of 128 bits that grows turn by turn, so the
turns of one very long conversation can be spread over tasks. Nodes that only one conversation reaches need no
further work. The others are summed up over their subtrees in shards: a shard is a subtree of at most
``SHARD_MEMBERS`` conversations, held in flat arrays. A node's slot in them is the rank of its hashed digest, under
a hash chosen so that no two nodes of the shard collide. Counts are scattered to the slots and added up through an array of the parents'
slots, deepest nodes first. What lies above the shards is at most one node in ``SHARD_MEMBERS`` rows and forms a
last shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text_arrays import HASH_BASE, mixed

SHARD_MEMBERS = 1 << 13
SHARD_ROWS = 1 << 20
SEEDS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))


def _turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, a, b, words), a and b being hashes of role and text, spread and sorted in the order of turns."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    hashed = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    # Equal turns are told apart by their place in the input, so that many repeats need not meet in one task.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "a", "place"]
    placed = hashed.withColumn("place", F.monotonically_increasing_id())
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order)
            .select(F.col("conv_id").cast("long"), "a", "b", "words"))


def _steps(a: np.ndarray, b: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """What each turn adds to the two halves of the digest, by its depth."""
    at = mixed(depth.astype(np.uint64) * HASH_BASE)
    return np.stack([mixed(x.view(np.uint64) + at + seed) for x, seed in zip((a, b), SEEDS, strict=True)])


def prefix_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, parent_a, parent_b, words) for every turn: the digest of the turns up to it.

    Turns follow each other by ``turn``, null first; equal ones by role, then by a hash of their text.
    """
    turns = _turns(conversations).checkpoint()
    schema = "conv_id bigint, depth bigint, a bigint, b bigint, parent_a bigint, parent_b bigint, words bigint"

    def lengths(batches):
        conv = np.concatenate([np.zeros(0, np.int64), *(x.column(0).to_numpy() for x in batches)])
        if conv.size:
            row = [TaskContext.get().partitionId(), conv[0], conv[-1], (conv == conv[-1]).sum(), conv.size]
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in row], names=ends)

    def run(batches):
        part = TaskContext.get().partitionId()
        conv, depth, digest = carried.get(part, (None, 0, np.zeros(2, np.uint64)))
        for batch in batches:
            ids, a, b, words = (x.to_numpy() for x in batch.columns)
            if not ids.size:
                continue
            heads = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
            sizes = np.diff(np.append(heads, ids.size))
            goes_on = ids[0] == conv
            depths = np.arange(ids.size) - np.repeat(heads, sizes) + 1
            depths[:sizes[0]] += depth if goes_on else 0
            steps = _steps(a, b, depths)
            sums = np.cumsum(steps, axis=1, dtype=np.uint64)
            before = (sums - steps)[:, heads]
            if goes_on:
                before[:, 0] -= digest
            sums -= np.repeat(before, sizes, axis=1)
            conv, depth, digest = ids[-1], depths[-1], sums[:, -1].copy()
            columns = [ids, depths, *sums.view(np.int64), *(sums - steps).view(np.int64), words]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names)

    def last_digest(batches):
        """The digest's growth over the last conversation of a partition that the next one goes on with."""
        part = TaskContext.get().partitionId()
        if part in open_parts:
            last, depth = open_parts[part]
            total = np.zeros(2, np.uint64)
            for batch in batches:
                ids, a, b, _ = (x.to_numpy() for x in batch.columns)
                own = ids == last
                steps = _steps(a[own], b[own], depth + 1 + np.arange(own.sum()))
                total, depth = total + steps.sum(axis=1, dtype=np.uint64), depth + own.sum()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (part, *total.view(np.int64).tolist())],
                                             names=["part", "a", "b"])

    ends, names = ["part", "first", "last", "n_last", "n"], [x.split()[0] for x in schema.split(", ")]
    # A few numbers for each partition tell where conversations go on from one to the next.
    found = sorted(tuple(x) for x in turns.mapInArrow(lengths, ", ".join(f"{x} bigint" for x in ends)).collect())
    open_parts, starts, depth = {}, {}, 0
    for (part, first, last, n_last, n), after in zip(found, [*found[1:], None]):
        goes_on = n == n_last and part in starts
        depth = starts[part][1] if goes_on else 0
        if after and after[1] == last:
            open_parts[part] = (last, depth)
            starts[after[0]] = (last, depth + n_last, part, goes_on)
    carried = {}
    if starts:
        grown = {x[0]: np.array(x[1:], np.int64).view(np.uint64)
                 for x in turns.mapInArrow(last_digest, "part bigint, a bigint, b bigint").collect()}
        for part, (conv, depth, before, goes_on) in starts.items():
            digest = grown[before] + (carried[before][2] if goes_on else np.uint64(0))
            carried[part] = (conv, depth, digest)
    return turns.mapInArrow(run, schema)


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, n_leaves, saved_tokens) summed over subtrees, from whole shards sorted by ``shard``."""

    def add_up(table: pa.Table) -> pa.RecordBatch:
        a, b, above_a, above_b, depth, leaves, saved = (
            table.column(x).to_numpy().copy() for x in
            ("a", "b", "parent_a", "parent_b", "depth", "n_leaves", "saved_tokens"))
        keys, seed = np.zeros(a.size, np.uint64), 0
        while np.unique(keys).size < a.size:  # another seed until every node has a slot of its own
            seed += 1
            keys = mixed(a.view(np.uint64) + mixed(b.view(np.uint64) * np.uint64(2 * seed + 1)))
        rank = np.argsort(keys)
        above = mixed(above_a.view(np.uint64) + mixed(above_b.view(np.uint64) * np.uint64(2 * seed + 1)))
        slot = rank[np.minimum(np.searchsorted(keys[rank], above), a.size - 1)]
        inside = (a[slot] == above_a) & (b[slot] == above_b) & (depth > 0)
        levels = np.argsort(-depth, kind="stable")
        for level in np.split(levels, np.flatnonzero(np.diff(depth[levels])) + 1):
            level = level[inside[level]]
            np.add.at(leaves, slot[level], leaves[level])
            np.add.at(saved, slot[level], saved[level])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, leaves, saved)],
                                          names=["a", "b", "n_leaves", "saved_tokens"])

    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        if held.num_rows >= SHARD_ROWS:
            shard = held.column("shard").to_numpy()
            cut = int(np.searchsorted(shard, shard[-1]))
            if cut:
                yield add_up(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None and held.num_rows:
        yield add_up(held)


def conversation_tree(conversations: DataFrame, members: DataFrame | None = None,
                      shard_members: int = SHARD_MEMBERS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of ``conversations`` (conv_id, turn, role, text), and where each conversation ends.

    ``members`` (conv_id) may name further conversations, which have no turns. Null roles and texts count as empty,
    rows without conv_id are left out, and repeated rows are turns of their own. Other columns play no part.

    Nodes: conv_id, the smallest that begins so; depth, the number of turns; parent_conv_id; n_convs, n_children;
    n_leaves, the childless nodes in the subtree, the node's own top included; saved_tokens, what could be saved in
    the subtree by handling each node once: its last turn's words times all conversations but one. Without any
    conversation there is no node. Ends: conv_id, and a and b, which name the node in both tables.
    """
    rows = prefix_digests(conversations).checkpoint()
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    ends = last.select("conv_id", "last.a", "last.b")
    if members is not None:
        every = members.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ends = every.join(ends, "conv_id", "full").select("conv_id", *(F.coalesce(x, F.lit(0)).alias(x) for x in "ab"))
    ends = ends.checkpoint()
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", *(F.lit(0).cast("long").alias(x) for x in ("parent_a", "parent_b", "words")))
    nodes = rows.groupBy("a", "b").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.min(x).alias(x) for x in ("parent_a", "parent_b", "words"))).unionByName(root).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    nodes = nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children", "n_single"]).checkpoint()

    # Below a node that one conversation reaches, there is one leaf and nothing to save.
    shared = nodes.where("n_convs > 1").select(
        "a", "b", "parent_a", "parent_b", "depth", "conv_id", "n_convs",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_single")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    is_above = (F.col("n_convs") > shard_members) | (F.col("depth") == 0)
    above = shared.where(is_above)
    tops = rows.join(above.select("a", "b"), ["a", "b"], "left_anti").groupBy("conv_id").agg(
        F.min(F.struct("depth", "a", "b")).alias("top")).select("conv_id", F.xxhash64("top").alias("shard"))
    columns = ["shard", "a", "b", "parent_a", "parent_b", "depth", "n_leaves", "saved_tokens"]
    sums = "a bigint, b bigint, n_leaves bigint, saved_tokens bigint"
    below = (shared.where(~is_above).join(tops, "conv_id").select(columns)
             .repartition("shard").sortWithinPartitions("shard").mapInArrow(_subtree_sums, sums).checkpoint())
    handed_up = (below.join(shared.select("a", "b", "parent_a", "parent_b"), ["a", "b"])
                 .groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
                 .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")))
    upper = (above.join(handed_up, ["a", "b"], "left").fillna(0, ["more_leaves", "more_saved"])
             .withColumn("n_leaves", F.col("n_leaves") + F.col("more_leaves"))
             .withColumn("saved_tokens", F.col("saved_tokens") + F.col("more_saved"))
             .withColumn("shard", F.lit(0).cast("long")).select(columns).coalesce(1).mapInArrow(_subtree_sums, sums))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    tree = (nodes.join(below.unionByName(upper), ["a", "b"], "left")
            .join(parents, ["parent_a", "parent_b"], "left")
            .select("a", "b", "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens")))
    return tree, ends


def joined_id_hashes(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): the SHA-256 of the ascending conv_ids that end at each node, joined by commas.

    The ids of a node stream through one task, as a single hash over them demands; none are held.
    """

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, conv in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if (a, b) == node:
                    digest.update(b",%d" % conv)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(b"%d" % conv)
            yield rows_of(done)
        if node:
            yield rows_of([(*node, digest.hexdigest())])

    def rows_of(done):
        types = [pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in enumerate(types)],
                                          names=["a", "b", "ends_sha256"])

    ordered = ends.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ordered.mapInArrow(run, "a bigint, b bigint, ends_sha256 string")

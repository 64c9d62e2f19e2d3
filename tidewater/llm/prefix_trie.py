"""A trie of conversations that share their first turns, to prompt or train on each only once.

Conversations are compared in blocks of several turns first: a digest chained over whole blocks
tells which conversations agree up to there. Turns inside a block are only looked at one by one
where conversations with the same past go on differently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import stored

ROOT = b""
KEY_BYTES = 16
IDS_A_RUN = 1 << 16


def turn_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Blocks of up to ``block_turns`` turns of each conversation of ``turns (conv_id, turn, role,
    text)``: ``before`` is the digest of the ``depth`` earlier turns, each turn's ``node`` that up
    to and with it.

    Conversations pass through their task turn by turn, so none has to fit in memory.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = said.select("conv_id", "turn", "role", "text", F.octet_length("text").cast("long").alias("bytes"),
                       F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("digest"))
    rows = said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "bytes", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, depth, before, node, block = None, 0, ROOT, ROOT, []
        for batch in batches:
            done = []
            for conv, size, digest in zip(*(c.to_pylist() for c in batch.columns)):
                if block and (conv != current or len(block) == block_turns):
                    done.append((current, depth, before, block, conv != current))
                    depth, before, block = depth + len(block), node, []
                if conv != current:
                    current, depth, before, node = conv, 0, ROOT, ROOT
                node = hashlib.sha256(node + digest).digest()[:KEY_BYTES]
                block.append({"node": node, "bytes": size})
            yield _batch(done)
        if block:
            yield _batch([(current, depth, before, block, True)])

    return rows.mapInArrow(run, "conv_id long, depth long, before binary, turns array<struct<node: binary, bytes: long>>, ends boolean")


def _batch(blocks: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("before", pa.binary()),
                        ("turns", pa.list_(pa.struct([("node", pa.binary()), ("bytes", pa.int64())]))), ("ends", pa.bool_())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, b)) for b in blocks], schema=schema)


def _steps(blocks: DataFrame, *columns: str) -> DataFrame:
    """One row for each turn of each block, with the node before it."""
    earlier = F.concat(F.array("before"), F.transform("turns", lambda t: t["node"]))
    steps = F.transform("turns", lambda t, i: F.struct(
        t["node"].alias("node"), earlier[i].alias("parent"), (F.col("depth") + i + 1).alias("depth"), t["bytes"].alias("bytes")))
    return blocks.select(*columns, F.explode(steps).alias("step")).select(*columns, "step.*")


def _members(blocks: DataFrame) -> DataFrame:
    """Every node below the root with its smallest conversation and their number."""
    alike = blocks.groupBy(F.element_at("turns", -1)["node"].alias("last")).agg(
        *(F.any_value(c).alias(c) for c in ("depth", "before", "turns")), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    alike = stored(alike, "distinct-blocks")
    only = alike.groupBy("before").agg(F.min("last").alias("last"), F.count("*").alias("n_ways")).filter("n_ways = 1").select("last")
    alone = _steps(alike.join(only, "last", "left_semi"), "conv_id", "n_convs")
    split = _steps(alike.join(only, "last", "left_anti"), "conv_id", "n_convs").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *(F.any_value(c).alias(c) for c in ("parent", "depth", "bytes")))
    return split.unionByName(alone)


def _digests_of_ids(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from ``ends (node, conv_id)``: SHA-256 of the ids, ascending and joined
    by commas. Ids are joined in runs first; a node's runs then pass one after the other."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    runs = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_A_RUN).alias("run")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            nodes, digests = [], []
            for node, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == current:
                    state.update(b"," + text.encode())
                    continue
                if current is not None:
                    nodes.append(current)
                    digests.append(state.hexdigest())
                current, state = node, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def _subtree_sums(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``node, n_leaves, saved_tokens`` summed over each node's subtree.

    The nodes that a conversation is the smallest member of are the last ones on its path, if any.
    Walking each such conversation's path from its end gives what it adds to every node above.
    """
    own = nodes.select("conv_id", "node", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    first = own.select("conv_id").distinct()
    path = _steps(blocks.join(first, "conv_id", "left_semi"), "conv_id").select("conv_id", "depth", "node")
    path = path.unionByName(first.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node")))
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    added = path.join(own, ["conv_id", "node"], "left").select(
        "node", F.sum(F.coalesce("leaves", F.lit(0))).over(from_end).alias("leaves"), F.sum(F.coalesce("saved", F.lit(0))).over(from_end).alias("saved"))
    return added.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 8) -> DataFrame:
    """The trie of ``turns (conv_id, turn, role, text)``: one row for each distinct sequence of
    first turns (by role and text), the empty one included.

    - ``conv_id``: smallest conversation that starts so; ``depth``: number of turns;
      ``parent_conv_id``: the parent's ``conv_id``, null for the root
    - ``n_convs``: conversations that start so; ``n_children``; ``n_leaves``: nodes without
      children in the subtree
    - ``saved_tokens``: UTF-8 bytes that needn't be processed again in the subtree if each node is
      processed once
    - ``ends_sha256``: digest of the ids of conversations that end here

    Rows go by turn (null first), then role and text; repeated rows are repeated turns, null roles
    and texts are empty. ``conversations (conv_id)`` may name further ones without any turn. Rows
    without a ``conv_id`` are left out. No conversation at all gives no row.
    """
    turns = turns.filter("conv_id is not null")
    blocks = stored(turn_blocks(turns, block_turns), "turn-blocks")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").filter("conv_id is not null"))
    ids = ids.distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs")
    nodes = stored(_members(blocks).unionByName(root), "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    ending = blocks.filter("ends").select("conv_id", F.element_at("turns", -1)["node"].alias("node"))
    turnless = ids.join(ending, "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("node"))
    return (nodes.join(_subtree_sums(nodes, blocks), "node").join(_digests_of_ids(ending.unionByName(turnless)), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

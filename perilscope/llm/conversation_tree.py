"""Shared beginnings of conversations, as a tree of turns.

Each node is a sequence of first turns that at least one conversation begins with.  The ids of
a conversation's turns stand side by side in columns by position, so one ROLLUP over them
aggregates all prefixes at once.  Longer conversations go on in further rows of columns, keyed
by the node at which the row before ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.llm.hot_keys import look_up

#: Turns that stand side by side in one row.
BLOCK = 8
COLUMNS = [f"t{i}" for i in range(1, BLOCK + 1)]
#: Width of the range of conversation ids that are joined to one piece of text before hashing.
IDS_TOGETHER = 256
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "a", "b"]
ENDS = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every ``BLOCK`` turns of a conversation, and one for a conversation without turns.

    A turn's id is a 128-bit digest (``a, b``) of its place, role and text, with its number of
    words.  The exclusive or of such digests is that of a sequence: ``base`` has it for the
    ``skipped`` turns before the row, ``whole`` for all ``n_turns`` of the conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("x"), F.xxhash64(text, role).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.lit(1).alias("one"),
    )
    marks = conversations.select("conv_id", F.lit(0).cast("long").alias("words"), F.lit(0).alias("one"))
    conversation = Window.partitionBy("conv_id")
    so_far = conversation.orderBy("one", F.asc_nulls_first("turn"), "role", "x", "y").rowsBetween(Window.unboundedPreceding, 0)
    placed = said.unionByName(marks, True).withColumn("place", F.sum("one").over(so_far))
    digests = {name: F.when(F.col("one") == 1, F.xxhash64(*parts)).otherwise(0)
               for name, parts in (("a", ("place", "x", "y")), ("b", ("y", "place", "x")))}
    placed = placed.withColumns(digests)

    def path(over) -> Column:
        parts = (F.bit_xor("a").over(over), F.bit_xor("b").over(over), F.sum("words").over(over))
        return F.struct(*[part.alias(name) for part, name in zip(parts, ("a", "b", "words"))])

    rows = placed.withColumns({"path": path(so_far), "whole": path(conversation), "n_turns": F.sum("one").over(conversation)})
    before = F.expr("struct(place, path.a ^ a as a, path.b ^ b as b, path.words - words as words)")
    skipped = F.expr(f"cast(greatest(place - 1, 0) div {BLOCK} * {BLOCK} as int)").alias("skipped")
    ids = F.sort_array(F.collect_list(F.when(F.col("one") == 1, F.struct("place", "a", "b", "words"))))
    grouped = rows.groupBy("conv_id", "n_turns", "whole", skipped).agg(F.min(before).alias("base"), ids.alias("ids"))
    return grouped.select(
        "conv_id", "n_turns", "whole", "skipped", F.expr("struct(base.a, base.b, base.words)").alias("base"),
        *[F.expr(f"get(ids, {i})").alias(c) for i, c in enumerate(COLUMNS)],
    )


def _by_prefix(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` over the conversations of every node, with the node's key and its last turns.

    A group is a node if its last column holds a turn: shorter conversations have none there.
    """
    columns = ", ".join(COLUMNS)
    groups = blocks.sparkSession.sql(
        f"SELECT skipped, base, array({columns}) AS ids, {BLOCK} - bit_count(grouping_id()) AS held, {aggregates} "
        f"FROM {{blocks}} GROUP BY skipped, base, ROLLUP({columns})", blocks=blocks,
    )
    nodes = groups.withColumn("last", F.expr("get(ids, held - 1)")).where("last is not null or skipped + held = 0")
    keys = [F.expr(f"aggregate(slice(ids, 1, held), base.{k}, (x, t) -> x ^ t.{k})").alias(k) for k in ("a", "b")]
    return nodes.select("*", F.expr("skipped + held").alias("depth"), *keys)


def hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces of text, joined by commas; a node's pieces come one after another."""
    node, digest = None, None
    done: list[tuple] = []

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(ENDS.names, row)) for row in done], ENDS)

    for batch in batches:
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield finished()
        done.clear()
    if node is not None:
        done.append((*node, digest.hexdigest()))
        yield finished()


def conversation_tree(turns: DataFrame, conversations: DataFrame, lake: Lake) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one (depth 0) included.

    ``turns`` has ``conv_id, turn, role, text``; nulls in the last two count as ''.  Turns are
    ordered by number, a missing one first, and equal numbers by role and content; repeated rows
    are turns of their own.  ``conversations`` has the ``conv_id`` of every conversation, those
    without turns included; repeated ids don't matter.  Returns long columns ``conv_id`` (the
    smallest in the node), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes below without children, or itself), ``saved_tokens`` (words that needn't
    be processed again if each node of the subtree is processed once), and ``ends_sha256``, the
    hash of the ids of conversations that end here.  An empty table gives no rows.

    A node is named by the smallest of its conversations.  Below the topmost node that it names,
    a conversation names all nodes on its path, so the nodes of a subtree are summed up by the
    conversations that name them.  Ids of the conversations that end at one node are hashed in
    order by one task, in pieces; all else about a very common beginning is aggregated in parts.
    """
    blocks = lake.replace(_blocks(turns, conversations), "tree", "blocks")
    nodes = _by_prefix(
        blocks, "count(*) AS n_convs, min(conv_id) AS conv_id, max(n_turns) AS longest, sum(whole.words) AS all_words"
    ).select(
        *NODE, F.expr("a ^ coalesce(last.a, 0)").alias("above_a"), F.expr("b ^ coalesce(last.b, 0)").alias("above_b"),
        "conv_id", "n_convs", "longest", "all_words",
        F.expr("aggregate(slice(ids, 1, greatest(held - 1, 0)), base.words, (n, t) -> n + t.words)").alias("before"),
    )
    nodes = lake.replace(nodes, "tree", "nodes")
    named = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.min("before").alias("before"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf")
    )
    at_depth = ", ".join(f"count_if(top <= skipped + {i} and n_turns >= skipped + {i})" for i in range(1, BLOCK + 2))
    below = _by_prefix(
        blocks.join(named, "conv_id"),
        f"min(top) AS top, min(before) AS least, sum(leaf) AS n_leaves, sum(whole.words - before) AS own_words, array({at_depth}) AS below",
    ).select(*NODE, "top", "least", "n_leaves", "own_words", F.expr("below[held]").alias("n_children"))

    ids = blocks.where("skipped = 0").groupBy(
        F.col("n_turns").cast("int").alias("depth"), "whole.a", "whole.b", F.expr(f"conv_id div {IDS_TOGETHER}").alias("piece")
    ).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    in_order = ids.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    ends = in_order.mapInArrow(hash_ids, "depth int, a long, b long, ends_sha256 string")

    whole = nodes.join(below, NODE).join(ends, NODE, "left").withColumn(
        "saved_tokens", F.expr("all_words - n_convs * before - (own_words + least - before)")
    )
    whole = lake.replace(whole.fillna({"ends_sha256": hashlib.sha256().hexdigest()}), "tree", "whole")
    inner = whole.where("depth > top or depth = 0").withColumn("parent_conv_id", F.expr("if(depth > 0, conv_id, null)"))
    parents = whole.where("n_children > 0").selectExpr(
        "depth + 1 as depth", "a as above_a", "b as above_b", "conv_id as parent_conv_id", "n_children"
    )
    topmost = look_up(whole.where("depth = top and depth > 0"), parents, ["depth", "above_a", "above_b"], "n_children")
    longs = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return inner.unionByName(topmost).select(*[F.col(c).cast("long").alias(c) for c in longs], "ends_sha256")

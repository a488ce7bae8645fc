"""Build a prefix trie of conversations to measure the savings from caching or packing each shared prefix once.

The trie is never traversed. Each node is keyed by a SHA-256 digest of the turns on its path, so text is never shuffled.
Identical conversations are deduplicated into one weighted sequence with a list of their ids. Leaves are the sequences
that are not a proper prefix of another, and node metrics are aggregated over the sequences that pass through the node.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.sql import (
    ROWS_THROUGH_CURRENT,
    ROWS_UNBOUNDED,
    named_columns,
    over,
)
from batchgauge.llm.joins import skew_join
from batchgauge.llm.suffixes.scratch import ScratchSpace
from batchgauge.operators.ordered import (
    Series,
    running_sum,
    scan,
    series_sum,
    sorted_blocks,
)
from batchgauge.session import prepare_lookup_table

# Conversations with more turns than this are split across multiple tasks.
TURNS_AT_ONCE = 2**14

# Turns are hashed in chunks, and the chunk digests are hashed recursively, to avoid quadratic cost on long conversations.
CHUNK_TURNS = 32

# Each row of `Trie.ends` holds ids that differ only in this many low-order bits.
END_LIST_BITS = 16


class Trie(NamedTuple):
    """A prefix trie represented as two DataFrames.

    Attributes:
        nodes: One row per `node`, with its `parent` (null for the root), `depth`, `n_children` and the `bytes` of its
            last turn's text. `n_convs` counts the conversations with this prefix, `conv_id` is their minimum id, and
            `parent_conv_id` is the parent's `conv_id`. `n_leaves` and `saved_bytes` (duplicate text beyond the first
            occurrence) cover the node's subtree, including the node itself.
        ends: The sorted `conv_ids` that end at each `node`. Long lists are split across rows, ordered by `part`.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the prefix trie of `turns` (`conv_id`, `turn`, `role`, `text`), comparing turns by role and text.

    Null roles and texts are treated as empty, and texts are never truncated. Turns with a null `conv_id` are ignored.
    Null turn numbers sort first, and ties are broken by a digest of role and text. Duplicate rows count as separate
    turns. Extra columns are ignored. If there are no conversations, the trie has no nodes, not even a root.

    Args:
        conversations: Additional `conv_id`s. Those without turns end at the root.
    """
    with ScratchSpace(turns.sparkSession) as scratch:
        paths = _paths(scratch, turns, conversations)
        ends = scratch.store(
            paths.filter("is_end")
            .groupBy(
                "node",
                "depth",
                *named_columns(part=f"shiftright(conv_id, {END_LIST_BITS})"),
            )
            .agg(*named_columns(conv_ids="sort_array(collect_list(conv_id))"))
        )
        nodes = scratch.keep(_aggregate_prefixes(scratch, paths, ends))
        return Trie(_join_parents(nodes), scratch.keep(ends.drop("depth")))


def count_max_turns(turns: DataFrame) -> int:
    """Return the row count of the longest conversation."""
    return (
        turns.groupBy("conv_id")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )


def number_turns(
    turns: DataFrame, order_by: Sequence[str], max_turns: int, size: str = "0L"
) -> DataFrame:
    """Add each turn's row number (`place`), the turn count (`places`), and sums of `size` (`so_far` and `total`).

    Short conversations use a single window partition. Long ones are range-partitioned, even across tied or duplicate
    turns, and running sums are carried over between partitions.

    Args:
        max_turns: Upper bound on conversation length. Must be at least `count_max_turns(turns)`.
    """
    running_window, full_window = (
        over(["conv_id"], order_by, frame)
        for frame in (ROWS_THROUGH_CURRENT, ROWS_UNBOUNDED)
    )
    window_columns = named_columns(
        place=f"count(1) {running_window}",
        places=f"count(1) {full_window}",
        so_far=f"sum({size}) {running_window}",
        total=f"sum({size}) {full_window}",
    )
    if max_turns <= TURNS_AT_ONCE:
        return turns.select("*", *window_columns)
    long_conv_ids = prepare_lookup_table(
        turns.groupBy("conv_id")
        .count()
        .filter(f"count > {TURNS_AT_ONCE}")
        .select("conv_id")
    )
    # Break ties between identical rows by source partition id, which is stable across task retries.
    long_convs = turns.withColumn("origin", F.spark_partition_id()).join(
        long_conv_ids, "conv_id", "semi"
    )
    numbered_long = scan(
        sorted_blocks(long_convs, ["conv_id", *order_by, "origin"]),
        Series(["conv_id"], ["range_offset"], "range_no"),
        place=running_sum("1"),
        places=series_sum("1"),
        so_far=running_sum(size),
        total=series_sum(size),
    )
    numbered_short = turns.join(long_conv_ids, "conv_id", "anti").select(
        "*", *window_columns
    )
    return numbered_short.union(numbered_long.select(*numbered_short.columns))


def _paths(
    scratch: ScratchSpace, turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one row per conversation and node on its path, including the root.

    `tail` is the number of bytes from that node (inclusive) to the end of the conversation.
    """
    turn_digest = _digest_expr(f"concat({_digest_expr('role')}, binary(text))")
    items = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    ).select(
        "conv_id",
        *named_columns(
            turn="bigint(turn)", item=turn_digest, bytes="bigint(octet_length(text))"
        ),
    )
    if conversations is not None:
        items = items.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    items = scratch.store(
        items.withColumn("conv_id", F.col("conv_id").cast("long")).dropna(
            subset="conv_id"
        )
    )
    max_turns = count_max_turns(items)

    # Prepend the same empty root sentinel to every conversation. It sorts before all real turns.
    roots = (
        items.select("conv_id")
        .distinct()
        .select("*", *named_columns(turn="NULL", item="X'00'", bytes="0L"))
    )
    numbered = number_turns(
        items.dropna(subset="item").unionByName(roots),
        ["turn", "item"],
        max_turns + 1,
        "bytes",
    )
    path_columns = named_columns(
        depth="place - 1", is_end="place = places", tail="total - so_far + bytes"
    )
    paths = scratch.store(
        _hash_prefixes(
            numbered.select("conv_id", "item", "bytes", *path_columns), max_turns
        ).drop("item")
    )
    scratch.release(items)
    return paths


def _hash_prefixes(items: DataFrame, max_depth: int) -> DataFrame:
    """Add `node`, the digest of a conversation's items through this `depth`, and `parent`, the previous prefix's digest."""
    chunk_window = (["conv_id", "chunk"], ["depth"])
    prefix = f"aggregate(collect_list(item) {over(*chunk_window, ROWS_THROUGH_CURRENT)}, X'', (head, more) -> concat(head, more))"
    hashed = items.withColumn("chunk", F.expr(f"depth DIV {CHUNK_TURNS}")).withColumn(
        "own", F.expr(_digest_expr(prefix))
    )
    hashed = hashed.withColumn("previous", F.expr(f"lag(own) {over(*chunk_window)}"))
    if max_depth < CHUNK_TURNS:
        hashed = hashed.select(
            "*", *named_columns(before="binary(NULL)", entry="binary(NULL)")
        )
    else:
        full_chunks = hashed.filter(f"(depth + 1) % {CHUNK_TURNS} = 0").selectExpr(
            "conv_id", "chunk AS depth", "own AS item"
        )
        carry_columns = named_columns(
            chunk="depth + 1",
            before="node",
            entry=_chained_digest_expr("parent", "item"),
        )
        chunk_prefixes = _hash_prefixes(full_chunks, max_depth // CHUNK_TURNS).select(
            "conv_id", *carry_columns
        )
        hashed = hashed.join(chunk_prefixes, ["conv_id", "chunk"], "left")
    parent = f"coalesce({_chained_digest_expr('before', 'previous')}, entry)"
    return hashed.select(
        *items.columns,
        *named_columns(node=_chained_digest_expr("before", "own"), parent=parent),
    )


def _aggregate_prefixes(
    scratch: ScratchSpace, paths: DataFrame, ends: DataFrame
) -> DataFrame:
    """Aggregate the weighted sequences at each of their prefixes.

    Each node's bytes are attributed to the sequence with its minimum `conv_id`. A sequence saves all the bytes of its
    conversations except those attributed to it (`paid`). The attributed nodes form a suffix of the sequence, so `paid`
    is enough to compute its contribution to every subtree.
    """
    sequences = ends.groupBy("node", "depth").agg(
        *named_columns(conv_id="min(conv_ids[0])", weight="sum(size(conv_ids))")
    )
    prefixes = scratch.store(
        paths.groupBy("node", "parent", "bytes").agg(
            *named_columns(conv_id="min(conv_id)")
        )
    )
    proper_prefixes = prefixes.groupBy(*named_columns(node="parent")).agg(
        *named_columns(n_children="count(*)")
    )
    leaves = sequences.join(proper_prefixes, "node", "anti").selectExpr(
        "conv_id", "true AS is_leaf"
    )
    attributed_bytes = prefixes.groupBy("conv_id").agg(
        *named_columns(paid="sum(bytes)")
    )
    weighted = (
        sequences.join(leaves, "conv_id", "left")
        .join(attributed_bytes, "conv_id", "left")
        .selectExpr(
            "* EXCEPT (node, depth)",
            f"explode(sequence(0, depth DIV {CHUNK_TURNS**2})) AS stretch",
        )
    )
    metrics = named_columns(
        depth="min(depth)",
        n_convs="sum(weight)",
        n_leaves="count(is_leaf)",
        saved_bytes="sum(weight * tail - least(tail, coalesce(paid, 0)))",
    )
    weighted_paths = paths.selectExpr(
        "*", f"depth DIV {CHUNK_TURNS**2} AS stretch"
    ).join(weighted, ["conv_id", "stretch"])
    nodes = prefixes.join(weighted_paths.groupBy("node").agg(*metrics), "node")
    return nodes.join(proper_prefixes, "node", "left").fillna(0, "n_children")


def _join_parents(nodes: DataFrame) -> DataFrame:
    parents = nodes.filter("n_children > 0").select(
        *named_columns(parent="node", parent_conv_id="conv_id", fan="n_children")
    )
    return skew_join(nodes, parents, "parent", "fan").select(
        *nodes.columns, "parent_conv_id"
    )


def _digest_expr(data: str) -> str:
    return f"unhex(sha2({data}, 256))"


def _chained_digest_expr(earlier: str, last: str) -> str:
    return _digest_expr(f"concat(coalesce({earlier}, X''), {last})")

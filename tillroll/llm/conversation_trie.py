"""The tree of shared conversation beginnings: which turns conversations have in common.

Every sequence of first turns is a node; its members are the conversations that
start with it.  A conversation becomes a path of codes, one per turn, each of them
a hash of all turns so far, so that equal codes mean equal beginnings.  Sorted by
path, the members of a node are neighbours, and a node of depth d reaches as far as
neighbours have d codes in common.  That extent is found to the left and to the right
by binary search on a table of range minima; sums over the extent give everything else.

The sorted paths are handled in blocks on all executors.  Nodes that reach past a
block give one partial row per block, and these are added up by code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.llm.textbytes import slices, utf8

_CODE = 16
_SLICE = 1 << 23
_PARTIAL = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
            "saved_bytes long, open boolean, parent_open boolean, parent_conv_id long")


def code_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's path of codes and its running sum of text bytes: conv_id, path, sums."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    coded = turns.select("conv_id", F.struct("turn", code.alias("code"), F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select("conv_id", F.lit(None).cast(coded.schema["t"].dataType).alias("t")))
    whole = (coded.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("t")).alias("t"))
             .select("conv_id", F.col("t.code").alias("codes"), F.col("t.size").alias("sizes")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sums = [], []
            for codes, sizes in zip(batch.column("codes").to_pylist(), batch.column("sizes").to_pylist(), strict=True):
                path = [b""]
                for code in codes:
                    path.append(hashlib.md5(path[-1] + code, usedforsecurity=False).digest())
                paths.append(b"".join(path))
                sums.append(np.cumsum([0, *sizes], dtype="<i8").tobytes())
            yield pa.record_batch([batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(sums, pa.binary())],
                                  ["conv_id", "path", "sums"])

    return whole.mapInArrow(run, "conv_id long, path binary, sums binary")


def common_codes(a: bytes, b: bytes) -> int:
    """How many codes two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // _CODE
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[_CODE * (mid - 1):_CODE * mid] == b[_CODE * (mid - 1):_CODE * mid] else (low, mid - 1)
    return low


class RangeMinima:
    """Minima of all stretches of 1, 2, 4, 8 ... neighbouring values."""

    def __init__(self, values: np.ndarray) -> None:
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            last, half = self.rows[-1], 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level, found = np.frexp(last - first + 1)[1] - 1, np.zeros(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] + 1 - (1 << k)])
        return found

    def reach(self, start: np.ndarray, floor: np.ndarray, step: int) -> np.ndarray:
        """How many values next to ``start`` in a direction are all at least ``floor``.

        With step 1 they begin at ``start``, with step -1 they end before it.
        """
        count = np.zeros(len(start), np.int64)
        for k in range(len(self.rows) - 1, -1, -1):
            row, size = self.rows[k], 1 << k
            at = start + count if step > 0 else start - count - size
            inside = (at >= 0) & (at < len(row))
            count += size * (inside & (row[np.clip(at, 0, len(row) - 1)] >= floor))
        return count


def block_nodes(paths: list[bytes], sums: list[bytes], convs: np.ndarray, first_ids: np.ndarray,
                before: int, after: int) -> pa.RecordBatch:
    """The nodes of a block of sorted distinct paths; those that reach past it are partial.

    ``before`` and ``after`` are the numbers of codes shared with the paths next to
    the block, -1 where there is none.
    """
    many = len(paths)
    length = np.fromiter(map(len, paths), np.int64, many) // _CODE
    shared = np.array([before, *map(common_codes, paths[:-1], paths[1:]), after], np.int64)
    place = np.concatenate([[0], np.cumsum(length + 1)])
    running = np.frombuffer(b"".join(sums), "<i8")
    total = running[place[1:] - 1]
    # Every node is taken up at its first path in the block.
    known = np.concatenate([[-1], shared[1:-1]])
    new = length - known
    at = np.repeat(np.arange(many), new)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(new) - new - known - 1, new)

    lows, ids = RangeMinima(shared[1:-1]) if many > 1 else None, RangeMinima(first_ids)

    def extent(floor: np.ndarray) -> tuple[np.ndarray, ...]:
        """First and last path that share ``floor`` codes with ``at``, and whether there are more outside."""
        left = at - lows.reach(at, floor, -1) if lows else at
        right = at + lows.reach(at, floor, 1) if lows else at
        return left, right, (left == 0) & (before >= floor), (right == many - 1) & (after >= floor)

    left, right, more_left, more_right = extent(depth)
    up_left, up_right, up_more_left, up_more_right = extent(depth - 1)

    def summed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[right + 1] - sums[first]

    members = summed(convs, left)
    above = running[place[at] + np.maximum(depth - 1, 0)]  # bytes of the turns before the node's last
    added = total - running[place[:-1] + np.maximum(shared[:-1], 0)]  # bytes of nodes that a path adds
    nodes_bytes = summed(added, left + 1) + np.where(more_left, added[left], total[left] - above)
    # Children begin at the first path, if that goes on, and wherever neighbours part right after the node.
    keys = np.sort((shared[:-1] + 1) * (many + 1) + np.arange(many))
    base = (depth + 1) * (many + 1)
    children = np.searchsorted(keys, base + right + 1) - np.searchsorted(keys, base + left + ~more_left)
    children += ~more_left & (length[left] > depth)

    codes = [paths[i][_CODE * (d - 1):_CODE * d] if d else b"" for i, d in zip(at.tolist(), depth.tolist(), strict=True)]
    parents = [None if d == 0 else paths[i][_CODE * (d - 2):_CODE * (d - 1)] if d > 1 else b""
               for i, d in zip(at.tolist(), depth.tolist(), strict=True)]
    columns = {"node": pa.array(codes, pa.binary()), "parent": pa.array(parents, pa.binary()), "depth": depth,
               "conv_id": ids.least(left, right), "n_convs": members, "n_children": children,
               "n_leaves": summed(shared[1:] < length, left),
               "saved_bytes": summed(convs * total, left) - members * above - nodes_bytes,
               "open": more_left | more_right, "parent_open": (up_more_left | up_more_right) & (depth > 0),
               "parent_conv_id": pa.array(ids.least(up_left, up_right), mask=depth == 0)}
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def prefix_nodes(coded: DataFrame) -> DataFrame:
    """The tree's nodes from the result of ``code_paths``.

    node and parent are codes (the root's is empty, its parent null), conv_id and
    parent_conv_id the smallest members of each; n_convs counts members, n_children the
    nodes one turn longer, n_leaves the nodes without children in the node's subtree,
    itself included, and saved_bytes the text bytes that storing each node of the subtree
    once saves over storing it for every member.
    """
    distinct = coded.groupBy("path").agg(F.min("sums").alias("sums"), F.count(F.lit(1)).alias("convs"),
                                         F.min("conv_id").alias("first_id"))
    ordered = (distinct.repartitionByRange("path").sortWithinPartitions("path")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    ends = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part")
    shared, last = {}, None  # one number for each end of a partition
    for row in ends.toLocalIterator():
        shared[row.part] = [-1, -1]
        if last:
            shared[row.part][0] = shared[last.part][1] = common_codes(bytes(last.last), bytes(row.first))
        last = row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, part = None, -1, None
        for batch in batches:
            _, ends = utf8(batch.column("path"))
            for first, stop in slices(ends, _SLICE):
                rows = batch.slice(first, stop - first)
                block = (rows.column("path").to_pylist(), rows.column("sums").to_pylist(),
                         rows.column("convs").to_numpy(), rows.column("first_id").to_numpy())
                if held is None:
                    part = rows.column("part")[0].as_py()
                    before = shared[part][0]
                else:
                    after = common_codes(held[0][-1], block[0][0])
                    yield block_nodes(*held, before, after)
                    before = after
                held = block
        if held is not None:
            yield block_nodes(*held, before, shared[part][1])

    found = stored(ordered.mapInArrow(run, _PARTIAL), "trie")
    numbers = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    wide = stored(found.where("open").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in numbers]), "trie")
    above = wide.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv_id"))
    columns = ["node", "parent", "depth", "conv_id", *numbers]
    inner = found.where("not open and not parent_open").select(*columns, "parent_conv_id")
    outer = found.where("not open and parent_open").select(*columns).unionByName(wide.select(*columns))
    return inner.unionByName(outer.join(above, F.col("parent") == F.col("_node"), "left").select(
        *columns, F.col("_conv_id").alias("parent_conv_id")))


def list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's sorted conv_ids, joined by commas, for rows of node and conv_id.

    Ids pass through in order and are never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for code, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if code != node:
                    done.append((node, digest))
                    node, digest = code, hashlib.sha256(b"%d" % conv_id)
                else:
                    digest.update(b",%d" % conv_id)
            yield result(done)
        yield result([(node, digest)])

    def result(done: list) -> pa.RecordBatch:
        done = [(node, digest.hexdigest()) for node, digest in done if digest]
        return pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                               ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        run, "node binary, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree, as ``prefix_nodes`` gives them, with ``ends_sha256``.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are ordered by turn,
    null first, repeated turns by a hash of role and text.  Null roles and texts are
    empty.  Long texts count whole.  ``conversations`` may name more ids, of
    conversations without turns.  Rows without conv_id are left out, other columns are
    ignored, and an empty table gives no rows.  ``ends_sha256`` is the digest of the ids
    of conversations that end at the node.

    A conversation's codes, 24 bytes a turn, are held in one row.
    """
    coded = stored(code_paths(turns, conversations), "trie")
    ends = coded.select(F.substring("path", -_CODE, _CODE).alias("node"), "conv_id")
    digests = list_digests(ends).withColumnRenamed("node", "_node")
    none = hashlib.sha256().hexdigest()
    return (prefix_nodes(coded).join(digests, F.col("node") == F.col("_node"), "left").drop("_node")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none))))

"""Documents linked by the Jaccard similarity of their word n-grams.

Two sets that are similar enough must share a token among the first few of
each, in any order common to all sets.  Rare tokens come first, so most
documents have only tokens there that no other document has, and drop out
before anything else is counted or stored of them.
The others are indexed by their rare tokens alone and by pairs of their
frequent tokens, for which these prefixes are one token longer.  A document
whose prefix is mostly frequent tokens would have too many pairs; it is
indexed by single frequent tokens, which match only where such a document
takes part.

Documents that share a key are first compared with one of them, which joins
groups of near copies without listing their pairs.  Only keys whose documents
are then still apart have their pairs compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.repeats import are_repeated, find_repeated, group_bits
from tillroll.llm.size_classes import class_of, count_classes
from tillroll.llm.tables import stored
from tillroll.llm.textbytes import hash_runs, hash_words, mix, slices, utf8
from tillroll.operators.graph import connected_components

_FREQUENT = 7  # from this power of two documents on, a token is frequent
_MOST_PAIRED = 8  # frequent tokens in a prefix, up to which their pairs are indexed
PERCENT = 75


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and its n-gram set as sorted hashes."""
    data, ends = utf8(batch.column("text"))
    for first, last in slices(ends):
        words, bounds = hash_words(data, ends[first:last + 1])
        yield from enumerate(hash_runs(words, bounds, size), first)


def _reach(n: int) -> int:
    """How many tokens of a set of ``n`` have to be indexed, one to spare."""
    return n - -(-PERCENT * n // 100) + 2


def index_keys(tokens: np.ndarray, classes: np.ndarray) -> list[tuple[int, int, bool, bool]]:
    """Keys of a set: hash, place in the set's order, whether it may meet any
    document, and whether it may meet a larger set.

    ``classes`` holds the tokens' size classes.
    """
    n = len(tokens)
    reach = _reach(n)
    alone = int((classes == 0).sum())
    if alone >= reach or n < 3:
        return []
    order = np.lexsort((tokens, classes))[alone:reach]
    own, common = tokens[order], classes[order] >= _FREQUENT
    near = n - -(-2 * PERCENT * n // (100 + PERCENT)) + 2
    keys = [(t, alone + i, True, alone + i < near) for i, t in enumerate(own.tolist()) if not common[i]]
    frequent = [(alone + int(i), own[i]) for i in np.flatnonzero(common)]
    dense = len(frequent) > _MOST_PAIRED
    keys += [(int(mix(np.array([t], np.uint64))[0]), i, dense, i < near) for i, t in frequent]
    if not dense:
        for b, (i, t) in enumerate(frequent):
            pairs = mix(np.array([s for _, s in frequent[:b]], np.uint64) * np.uint64(3) + t)
            keys += [(k, i, True, i < near) for k in pairs.tolist()]
    return keys


_KEYS = pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32()), ("any", pa.bool_()), ("near", pa.bool_())]))


def _candidates(docs: DataFrame, size: int) -> DataFrame:
    """Every document with its set's hash (node) and size; its text only if it may have a partner.

    A set with enough tokens that no other set has is too different from all others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(find_repeated(
        docs.select("text"), lambda batch: (own for _, own in _sets(batch, size)), group_bits(docs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, chosen = [], [], []
            for _, own in _sets(batch, size):
                n = len(own)
                nodes.append(int(mix(mix(own).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0]) if n else None)
                sizes.append(n)
                chosen.append(n >= 3 and int((~are_repeated(own, shared.value)).sum()) < _reach(n))
            texts = pc.if_else(pa.array(chosen, pa.bool_()), batch.column("text"), pa.scalar(None, pa.string()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "node": pa.array(nodes, pa.int64()),
                                   "n": pa.array(sizes, pa.int64()), "text": texts})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, node long, n long, text string")


def _index(sets: DataFrame, size: int) -> DataFrame:
    """The keys of distinct sets: node, n and those that ``index_keys`` gives."""
    shared = sets.sparkSession.sparkContext.broadcast(count_classes(
        sets.select("text"), lambda batch: (own for _, own in _sets(batch, size))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [[{"key": k - (1 << 64) if k >> 63 else k, "at": at, "any": any_, "near": near}
                     for k, at, any_, near in index_keys(own, class_of(own, shared.value))]
                    for _, own in _sets(batch, size)]
            yield pa.record_batch({"node": batch.column("node"), "n": batch.column("n"), "keys": pa.array(keys, _KEYS)})

    return sets.mapInArrow(run, "node long, n long, keys array<struct<key: long, at: int, any: boolean, near: boolean>>")


def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def _links(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The pairs (u, v) of nodes whose whole sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[own for _, own in _sets(batch.select([c]).rename_columns(["text"]), size)] for c in ("a", "b")]
            alike = pa.array([are_similar(a, b) for a, b in zip(*sides, strict=True)], pa.bool_())
            yield batch.select(["u", "v"]).filter(alike)

    both = (pairs.join(texts.select(F.col("node").alias("u"), F.col("text").alias("a")), "u")
            .join(texts.select(F.col("node").alias("v"), F.col("text").alias("b")), "v"))
    return both.select("u", "v", "a", "b").mapInArrow(run, "u long, v long").checkpoint()


def _may_link(a: str, b: str):
    """Whether the sizes of two sets and the places of their common key allow a link."""
    na, nb, near_a, near_b = (F.col(c) for c in (f"{a}.n", f"{b}.n", f"{a}.near", f"{b}.near"))
    return ((100 * F.least(na, nb) >= PERCENT * F.greatest(na, nb)) & (F.col(f"{a}.any") | F.col(f"{b}.any"))
            & F.when(na < nb, near_a).when(na > nb, near_b).otherwise(near_a & near_b))


def link_similar(docs: DataFrame, size: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    ``docs`` has doc_id and text.  Documents link if their sets of runs of
    ``size`` words have a Jaccard similarity of 0.75 or more; a text with fewer
    words is one run.  component_id is the smallest doc_id that links reach.
    Texts without words, null ones included, link with nothing.  Repeated rows
    are equal sets and so share a component.
    """
    table = stored(_candidates(docs, size), "ngrams")
    sets = stored(table.where("text is not null").select("node", "n", "text").dropDuplicates(["node"]), "distinct-ngrams")
    texts = sets.select("node", "text")
    post = stored(_index(sets, size), "ngram-keys").select("node", "n", F.inline("keys"))
    # The hub of a key is the document with the fewest tokens of its own.
    entry = F.struct(F.col("any"), -F.col("at"), F.col("near"), F.col("n"), F.col("node")).alias("hub")
    hubs = post.groupBy("key").agg(F.max(entry).alias("hub"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    star = (post.join(hubs, "key").where("node != hub.node")
            .select(F.struct("n", "near", "any", "node").alias("a"), F.col("hub").alias("b"))
            .where(_may_link("a", "b")).select(F.least("a.node", "b.node").alias("u"),
                                               F.greatest("a.node", "b.node").alias("v")).distinct())
    links = _links(star, texts, size)
    groups = connected_components(links)
    # Keys whose documents the hubs have not brought together.
    placed = post.join(groups, "node", "left").select(
        "key", F.coalesce("label", "node").alias("label"), F.struct("n", "near", "any", "node").alias("a"))
    apart = placed.groupBy("key").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo != hi")
    left = placed.join(apart.select("key"), "key")
    right = left.select("key", F.col("label").alias("other"), F.col("a").alias("b"))
    rest = (left.join(right, "key").where("a.node < b.node and label != other").where(_may_link("a", "b"))
            .select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct()
            .join(star, ["u", "v"], "left_anti"))
    more = _links(rest, texts, size)
    # Joined groups are found on the groups' names, a much smaller graph.
    name = groups.select("node", "label")
    bridges = (more.join(name.withColumnRenamed("node", "u").withColumnRenamed("label", "a"), "u", "left")
               .join(name.withColumnRenamed("node", "v").withColumnRenamed("label", "b"), "v", "left")
               .select(F.coalesce("a", "u").alias("u"), F.coalesce("b", "v").alias("v")))
    if not more.isEmpty():
        joined = connected_components(bridges).select(F.col("node").alias("label"), F.col("label").alias("_joined"))
        nodes = groups.unionByName(joined.select(F.col("label").alias("node"), "label")).dropDuplicates(["node"])
        groups = nodes.join(joined, "label", "left").select("node", F.coalesce("_joined", "label").alias("label"))
    own = table.select("doc_id", "node", "n").join(groups, "node", "left").withColumn(
        "group", F.coalesce("label", "node"))
    first = own.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return own.join(first, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))

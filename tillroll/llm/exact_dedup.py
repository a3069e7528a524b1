"""Exact duplicate texts, found by composable polynomial fingerprints.

A text is cut into chunks.  Each chunk is hashed by itself, and two
neighbouring hashes combine by shifting the left one past the length of the
right one, so any split of a huge text gives the same fingerprint.  Texts with
equal fingerprints are then compared chunk by chunk: in a group of equal texts
the smallest and the largest chunk at every place are the same.  That is an
aggregation with map-side combining, so a group of any size is never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textbytes import LOWER

# Primes below 2**39: 65,536 products of a byte and a residue still sum below 2**63.
PRIMES = (2**39 - 7, 2**39 - 19)
_BASES = (263_716_771_343, 418_217_330_207)
CHUNK_BYTES = 1 << 16
CHUNK_CHARS = 1 << 16


def _powers(base: int, prime: int) -> np.ndarray:
    out, value = np.empty(CHUNK_BYTES, np.uint64), 1
    for i in range(CHUNK_BYTES - 1, -1, -1):
        out[i], value = value, value * base % prime
    return out


_POWERS: list[np.ndarray] = []

Fingerprint = tuple[int, int, int]
EMPTY: Fingerprint = (0, 0, 0)


def chunk_fingerprint(chunk: bytes) -> Fingerprint:
    """Length and two residues of a chunk of at most ``CHUNK_BYTES`` bytes."""
    if not _POWERS:
        _POWERS.extend(_powers(b, p) for b, p in zip(_BASES, PRIMES, strict=True))
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    a, b = (int(np.dot(values, t[CHUNK_BYTES - len(values):])) % p
            for t, p in zip(_POWERS, PRIMES, strict=True))
    return len(chunk), a, b


def combine(left: Fingerprint, right: Fingerprint) -> Fingerprint:
    """The fingerprint of two texts joined, from theirs."""
    a, b = ((x * pow(base, right[0], p) + y) % p
            for x, y, base, p in zip(left[1:], right[1:], _BASES, PRIMES, strict=True))
    return left[0] + right[0], a, b


def fingerprint(text: bytes) -> Fingerprint:
    """The fingerprint of a text of any length."""
    out = chunk_fingerprint(text[:CHUNK_BYTES])
    for i in range(CHUNK_BYTES, len(text), CHUNK_BYTES):
        out = combine(out, chunk_fingerprint(text[i:i + CHUNK_BYTES]))
    return out


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or "").encode().translate(LOWER) for t in batch.column("text").to_pylist()]
        marks = [fingerprint(t) for t in texts]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_bytes": pa.array([m[0] for m in marks], pa.int64()),
            "mark_a": pa.array([m[1] for m in marks], pa.int64()),
            "mark_b": pa.array([m[2] for m in marks], pa.int64()),
            "text_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())})


_MARK = ["n_bytes", "mark_a", "mark_b"]


def _unequal(docs: DataFrame, marks: DataFrame, groups: DataFrame) -> DataFrame:
    """Fingerprints whose texts aren't all the same."""
    suspects = (marks.join(groups.where("rows > 1").select(*_MARK), _MARK)
                .select(F.col("doc_id").alias("_id"), *_MARK).distinct())
    text = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = docs.select("doc_id", text.alias("text")).join(
        suspects, (F.col("doc_id").eqNullSafe(F.col("_id"))) & (F.octet_length("text") == F.col("n_bytes")))
    starts = F.sequence(F.lit(0), F.floor(F.char_length("text") / CHUNK_CHARS).cast("int"))
    chunks = texts.select(*_MARK, "text", F.explode(starts).alias("chunk")).select(
        *_MARK, "chunk", F.substring("text", F.col("chunk") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)).alias("part"))
    return (chunks.groupBy(*_MARK, "chunk").agg(F.min("part").alias("a"), F.max("part").alias("b"))
            .where("a != b").select(*_MARK).distinct())


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are the same after lower-casing A-Z; null counts
    as empty.  The row with the largest doc_id of a group stays; if several
    rows carry that id, one of them does.  A null doc_id ranks below all
    others.  Other columns of ``docs`` play no part.
    """
    marks = (docs.select("doc_id", "text").mapInArrow(
        _mark, "doc_id long, n_bytes long, mark_a long, mark_b long, text_sha256 string")
        .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    groups = marks.groupBy(*_MARK).agg(F.count(F.lit(1)).alias("rows"))
    unequal = _unequal(docs, marks, groups).withColumn("_split", F.lit(True)).checkpoint()
    # Only where different texts share a fingerprint does their digest tell them apart.
    keyed = marks.join(unequal, _MARK, "left").withColumn(
        "text_class", F.when(F.col("_split"), F.col("text_sha256")).otherwise("")) if not unequal.isEmpty() \
        else marks.withColumn("text_class", F.lit(""))
    key = [*_MARK, "text_class"]
    best = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("group_size"), F.max(
        F.struct(F.col("doc_id").alias("id"), F.col("row").alias("row"))).alias("_best"))
    return keyed.join(best, key).select(
        "doc_id", F.col("_best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("_best.row")).alias("kept"), "text_sha256")

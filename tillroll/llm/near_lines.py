"""Remove lines that repeat an earlier line, or differ from it by one word.

Lines of any length that have the same words are found by one aggregation on a
hash of the whole line.  One word apart is told of longer lines only, since
short ones often differ by a word and mean different things.

Two lines are one word apart if leaving out one word makes them equal: the
same place in both where a word was replaced, or one word of the longer line.
So every line is entered under the hashes of all its variants with one word
left out, lines with a common variant are compared, and only the earliest
stays.  Hashes that occur once are not entered at all.  A first pass over
halves of lines finds those that can have a partner: with one word changed,
either the first or the last half is still the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.repeats import are_repeated, find_repeated, group_bits
from tillroll.llm.tables import free_names, stored
from tillroll.llm.textbytes import hash_words, mix, slices, utf8

MIN_WORDS = 8  # of the longer of two lines that are one word apart
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_TAIL = np.uint64(0xAF251AF3B0F025B5)


def _sums(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of word hashes weighted by place, from each line's start and from its end."""
    spans = np.diff(bounds)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], spans)
    back = np.repeat(spans, spans) - 1 - place
    most = int(spans.max(initial=0)) + 1
    front = np.cumprod(np.full(most, _BASE))[place] if len(words) else words
    rear = np.cumprod(np.full(most, _TAIL))[back] if len(words) else words
    zero = np.zeros(1, np.uint64)
    return np.concatenate([zero, np.cumsum(words * front)]), np.concatenate([zero, np.cumsum(words * rear)])


def half_keys(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Four hashes per line; lines one word apart have at least one in common."""
    front, rear = _sums(words, bounds)
    start, stop = bounds[:-1], bounds[1:]
    keys = []
    for longer in (stop - start, stop - start + 1):  # of this line and its partner
        half = np.minimum(longer // 2, stop - start)
        keys += [mix((front[start + half] - front[start]) + longer.astype(np.uint64)),
                 mix((rear[stop] - rear[stop - half]) ^ longer.astype(np.uint64))]
    return np.stack(keys, axis=1)


def _whole(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole line."""
    front, _ = _sums(words, bounds)
    return mix(front[bounds[1:]] - front[bounds[:-1]])


def partner_keys(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four hashes per line, and which of them count; lines of which one may go have one in common."""
    keys, size = half_keys(words, bounds), np.diff(bounds)
    short = size < MIN_WORDS
    keys[short, 0] = _whole(words, bounds)[short]
    used = np.repeat(~short[:, None], 4, axis=1)
    used[:, 0] = size > 0
    used[size == MIN_WORDS - 1, 2:] = True  # a partner may have one word more
    return keys, used


def variant_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a line with each of its words left out, and of the whole line."""
    front, _ = _sums(words, np.array([0, len(words)]))
    return mix(front[:-1] + (front[-1] - front[1:]) * _INVERSE), mix(front[-1:])


def _lines(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of a batch: row and number of each line, its words and bytes."""
    data, ends = utf8(batch.column("text"))
    for first, last in slices(ends):
        low, high = int(ends[first]), int(ends[last])
        cuts = np.unique(np.concatenate([ends[first:last + 1], np.flatnonzero(data[low:high] == 10) + low + 1]))
        if high == low:
            continue
        words, bounds = hash_words(data, cuts)
        row = np.searchsorted(ends, cuts[:-1], "right") - 1
        number = np.arange(len(row)) - np.searchsorted(row, row)
        yield row, number, words, bounds, cuts


def _half_tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, _, words, bounds, _ in _lines(batch):
        keys, used = partner_keys(words, bounds)
        yield keys[used]


def _suspects(docs: DataFrame) -> DataFrame:
    """Lines that can have a partner: doc_id, line, whole (hash), words (as text, if one word may differ)."""
    shared = docs.sparkSession.sparkContext.broadcast(find_repeated(docs.select("text"), _half_tokens, group_bits(docs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _ = utf8(batch.column("text"))
            for row, number, words, bounds, cuts in _lines(batch):
                keys, used = partner_keys(words, bounds)
                own = np.flatnonzero((used & are_repeated(keys, shared.value)).any(axis=1))
                long = np.diff(bounds) >= MIN_WORDS - 1
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(row[own])), "line": pa.array(number[own], pa.int32()),
                    "whole": pa.array(_whole(words, bounds)[own].view(np.int64)),
                    "words": pa.array([data[cuts[i]:cuts[i + 1]].tobytes().decode() if long[i] else None for i in own],
                                      pa.string())})

    return stored(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, line int, whole long, words string"), "lines")


def _variants(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per line its variants' hashes and its own; a line below ``MIN_WORDS`` can only be the shorter partner."""
    data, ends = utf8(batch.column("words"))
    words, bounds = hash_words(data, ends)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        without, whole = variant_keys(words[a:b])
        yield without if b - a >= MIN_WORDS else without[:0], whole


def one_word_apart(a: str, b: str) -> bool:
    """Whether two lines differ by at most one word replaced, added or left out."""
    data = [np.frombuffer(x.encode(), np.uint8) for x in (a, b)]
    x, y = (hash_words(d, np.array([0, len(d)]))[0] for d in data)
    if len(x) > len(y):
        x, y = y, x
    same = np.append(x == y[:len(x)], False)
    start = int(np.argmin(same))
    rest = len(x) - start - (len(x) == len(y))
    return len(y) - len(x) <= 1 and (rest <= 0 or bool((x[len(x) - rest:] == y[len(y) - rest:]).all()))


def _partners(distinct: DataFrame) -> DataFrame:
    """For each distinct line with an earlier partner: its hash (whole)."""
    shared = distinct.sparkSession.sparkContext.broadcast(find_repeated(
        distinct.select("words"), lambda batch: (np.unique(np.concatenate(v)) for v in _variants(batch)),
        group_bits(distinct, "words")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, lines = [], [], []
            for at, (without, whole) in enumerate(_variants(batch)):
                every = np.concatenate([without, whole])
                found = np.flatnonzero(are_repeated(every, shared.value))
                keys.append(every[found])
                places.append(np.where(found == len(without), -1, found))
                lines.append(np.full(len(found), at))
            if lines:
                own = pa.array(np.concatenate(lines), pa.int64())
                yield pa.record_batch({
                    "key": pa.array(np.concatenate(keys).view(np.int64)), "place": pa.array(np.concatenate(places), pa.int32()),
                    "whole": batch.column("whole").take(own), "doc_id": batch.column("doc_id").take(own),
                    "line": batch.column("line").take(own)})

    entries = distinct.select("whole", "doc_id", "line", "words").mapInArrow(
        run, "key long, place int, whole long, doc_id long, line int").select(
        "key", "place", F.struct("doc_id", "line", "whole").alias("own"))
    entries = stored(entries, "variants")
    # A replaced word leaves the same variant at the same place; an added one leaves the other whole line.
    replaced = entries.where("place >= 0").groupBy("key", "place").agg(F.min("own").alias("first"))
    entire = entries.where("place < 0").select("key", F.col("own").alias("first"))
    longer = entries.where("place >= 0").groupBy("key").agg(F.min("own").alias("first"))
    pairs = (entries.join(replaced, ["key", "place"]).select("own", "first")
             .unionByName(entries.where("place >= 0").join(entire, "key").select("own", "first"))
             .unionByName(entries.where("place < 0").join(longer, "key").select("own", "first"))
             .where("first < own").select("own.whole", F.col("first.whole").alias("other")).distinct())
    texts = distinct.select("whole", "words")
    both = pairs.join(texts, "whole").join(texts.select(F.col("whole").alias("other"), F.col("words").alias("earlier")), "other")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("words").to_pylist(), batch.column("earlier").to_pylist(), strict=True)
            yield batch.select(["whole"]).filter(pa.array([one_word_apart(a, b) for a, b in texts], pa.bool_()))

    return both.select("whole", "words", "earlier").mapInArrow(verify, "whole long").distinct()


def find_repeats(docs: DataFrame) -> DataFrame:
    """Lines to remove: doc_id and the array of their numbers, from 0.

    A line goes if an earlier one (by doc_id, then line number) has the same
    words, or is one word apart and one of the two has at least ``MIN_WORDS``
    words, judged on the input.  Words are compared with A-Z lower-cased.  Lines
    without words, such as blank ones between paragraphs, repeat nothing and
    stay.  Null doc_ids come first.  Rows that share a doc_id share its lines'
    fate.
    """
    lines = _suspects(docs)
    first = F.min(F.struct("doc_id", "line", "words")).alias("first")
    distinct = stored(lines.groupBy("whole").agg(first).select("whole", "first.*"), "distinct-lines")
    later = _partners(distinct.where("words is not null")).withColumn("near", F.lit(True))
    judged = (lines.select("doc_id", "line", "whole")
              .join(distinct.select("whole", F.struct("doc_id", "line").alias("first")), "whole")
              .join(later, "whole", "left")
              .where("near or not struct(doc_id, line) <=> first"))
    return judged.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def remove_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; documents that lose their whole text go.

    All columns stay, whatever their names; n_chars, if there is one, follows the new text.
    """
    own, gone = free_names(docs, "_id", "_lines")
    found = find_repeats(docs).select(F.col("doc_id").alias(own), F.col("lines").alias(gone))
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains(gone, at))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    left = (docs.join(found, F.col("doc_id").eqNullSafe(F.col(own)), "left").withColumn("text", text)
            .where(F.col(gone).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(
            F.col(gone).isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return left.select(docs.columns)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed and the text that stays.

    A null text has no lines and stays null; an empty one has one empty line.
    """
    found = find_repeats(docs).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    every = F.split("text", "\n")
    gone = F.coalesce("_lines", F.array().cast("array<int>"))
    return docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.coalesce(F.size(every), F.lit(0)).alias("n_lines"), F.size(gone).alias("n_removed"),
        F.when(F.col("_lines").isNull(), F.col("text")).otherwise(
            F.array_join(F.filter(every, lambda _, at: ~F.array_contains(gone, at)), "\n")).alias("text"))

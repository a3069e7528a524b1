"""Language of a text, from its words first and from their letters otherwise.

A word seen in training scores each language by the logarithm of its frequency
there.  An unseen word is scored by its longest known character n-grams: five
letters, then four, down to one.  Word counts are gathered by Spark from a
bounded sample of each language's labelled documents, so that rare languages
are learned at every table size and the model stays small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
_LONGEST = 5
_SHARED = 0.01  # weight of the frequency over all languages
_KEPT_WORDS = 400_000
_DRAW = 1 << 40
_LEAST_WORDS = 1_000  # per language
_BUCKETS = 32
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, and rows of per-language log frequencies for words and n-grams."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def _log_shares(counts: np.ndarray) -> np.ndarray:
    """Log frequencies per language, mixed with the frequency over all of them.

    So a word that a language lacks has the same floor in all, however little text some have.
    """
    shares = (counts + 1e-9) / (counts + 1e-9).sum(axis=0)
    return np.log((1 - _SHARED) * shares + _SHARED * shares.mean(axis=1, keepdims=True)).astype(np.float32)


def _grams(word: str, n: int) -> list[str]:
    word = f"^{word}$"
    return [word[i:i + n] for i in range(len(word) - n + 1)]


def build_model(counts: dict[tuple[str, str], int], max_grams: int = 200_000) -> LanguageModel:
    """A model from counts by (language, word)."""
    languages = sorted({lang for lang, _ in counts})
    at = {lang: i for i, lang in enumerate(languages)}
    words = {w: i for i, w in enumerate(sorted({w for _, w in counts}))}
    table = np.zeros((len(words), len(languages)))
    # Unseen words are rare ones, so every distinct word counts once for its n-grams.
    grams: list[Counter] = [Counter() for _ in languages]
    for (lang, word), n in counts.items():
        table[words[word], at[lang]] = n
        for size in range(1, _LONGEST + 1):
            grams[at[lang]].update(_grams(word, size))
    common = [g for g, _ in sum(grams, Counter()).most_common(max_grams)]
    parts = [_log_shares(table)] if words else []
    index: dict[str, int] = {}
    for size in range(1, _LONGEST + 1):
        own = [g for g in common if len(g) == size]
        index.update({g: len(words) + len(index) + i for i, g in enumerate(own)})
        if own:
            parts.append(_log_shares(np.array([[g[w] for g in grams] for w in own], float)))
    scores = np.concatenate(parts) if parts else np.zeros((0, 0), np.float32)
    return LanguageModel(languages, words, index, scores)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, Counter] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
        rows = [(lang, w, n) for lang, c in found.items() for w, n in c.items()]
        yield pa.record_batch({
            "lang": pa.array([r[0] for r in rows], pa.string()),
            "word": pa.array([r[1] for r in rows], pa.string()),
            "n": pa.array([r[2] for r in rows], pa.int64())})


def learn_languages(labelled: DataFrame, max_docs: int = 2_000, max_words: int = 100_000) -> LanguageModel:
    """Fit a model to at most about ``max_docs`` rows of each language, drawn by doc_id.

    ``labelled`` has doc_id, text and lang.  The languages share ``max_words``
    evenly, at least 1,000 each, and the model keeps the most frequent words of
    each.  Rows without text or lang teach nothing.
    """
    labelled = labelled.where("text is not null and lang is not null")
    rows = {r.lang: r.rows for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")).collect()}
    if not rows:
        return build_model({})
    below = F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, max_docs / n) * _DRAW)))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(_DRAW)) < below[F.col("lang")])
    # The most frequent words of each bucket, so that no task sorts a whole language.
    each = -(-max(_LEAST_WORDS, max_words // len(rows)) // _BUCKETS)
    bucket = Window.partitionBy("lang", F.pmod(F.xxhash64("word"), F.lit(_BUCKETS))).orderBy(F.desc("n"), "word")
    counted = (drawn.select("lang", "text").mapInArrow(_count_words, "lang string, word string, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n"))
               .withColumn("at", F.row_number().over(bucket)).where(F.col("at") <= each).collect())
    return build_model({(r.lang, r.word): r.n for r in sorted(counted, key=lambda r: (-r.n, r.word, r.lang))})


class _Rows(dict):
    """Score rows by word; a word the model lacks gets one from its n-grams when first met."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__(model.words)
        self.model, self.used = model, len(model.scores)
        self.scores = np.concatenate([model.scores, np.zeros((1024, len(model.languages)), np.float32)])

    def __missing__(self, word: str) -> int:
        grams = self.model.grams
        for size in range(min(_LONGEST, len(word) + 2), 0, -1):
            known = [grams[g] for g in _grams(word, size) if g in grams]
            if known:
                break
        if self.used == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        if known:
            self.scores[self.used] = self.scores[known].sum(axis=0) / len(known)
        self[word] = self.used
        self.used += 1
        return self.used - 1


def predict(text: str, rows: _Rows) -> tuple[str, float]:
    """The likeliest language of a text with a letter, and its share of the likelihood."""
    words = _WORD.findall(text.lower())
    at = np.fromiter(map(rows.__getitem__, words), np.int64, len(words))
    total = rows.scores[at].sum(axis=0, dtype=np.float64)
    odds = np.exp(total - total.max())
    best = int(odds.argmax())
    return rows.model.languages[best], float(odds[best] / odds.sum())


def language_of(spark: SparkSession, model: LanguageModel):
    """A function from a text column to a struct of lang_pred, score and has_letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, has_letter boolean")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rows = None
        for column in columns:
            found = []
            for text in column.to_pylist():
                if rows is None or len(rows) > _KEPT_WORDS:
                    rows = _Rows(shared.value)
                letter = any(map(str.isalpha, text or ""))
                known = letter and rows.model.languages
                found.append((*(predict(text, rows) if known else (UNKNOWN, 0.0)), letter))
            names, scores, letters = zip(*found, strict=True) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(letters, pa.bool_())],
                ["lang_pred", "score", "has_letter"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1) and has_letter.

    Only the text decides.  A null text, a text without letters and any text
    under a model that learned nothing get ``und`` with score 0.
    """
    language = language_of(docs.sparkSession, model)
    return docs.select("doc_id", language("text").alias("_language")).select("doc_id", "_language.*")


def keep_language_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents in some language, unchanged; null texts and texts without a letter go."""
    return docs.where(language_of(docs.sparkSession, model)("text")["has_letter"])

"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import language, mixing, near_lines, ngram_join, packing
from tillroll.session import new_work_dir
from tillroll.sources.tables import read_table


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter."""
    model = language.learn_languages(docs.select("doc_id", "text", "lang"))
    return language.keep_language_documents(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier line, and documents left without text."""
    return near_lines.remove_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of similar ones."""
    found = ngram_join.link_similar(docs).where("not doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", drop_unreadable),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "pipeline")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Training-data jobs over the tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import centroids, exact_dedup, language, mixing, near_lines, ngram_join, packing, repeated_text, token_files, top_k, warc
from tillroll.session import new_work_dir
from tillroll.sources.tables import read_table

DOCUMENTS, PAGES = "documents", "pages"


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the 5:2:1 mix takes from each document, and its source's target."""
    drawn = mixing.draw_copies(read_table(spark, tables_dir, DOCUMENTS))
    return drawn.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, DOCUMENTS))


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as token pieces, each with its place in a sequence of 2,048 tokens.

    The tokeniser is ``word_bpe_49k.json`` of the folder that TOKENIZER_DIR
    names, unless another file is given.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, tables_dir, DOCUMENTS), path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every web page, then read the archives back: one row per record."""
    folder = new_work_dir(spark, "warc")
    files = warc.write_archives(warc.plan_records(read_table(spark, tables_dir, PAGES)), folder)
    return warc.read_archives(files, folder, payload=False)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by the similarity of their five-word runs."""
    return ngram_join.link_similar(read_table(spark, tables_dir, DOCUMENTS))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What line deduplication removes from every document, and the text that stays."""
    return near_lines.dedup_lines(read_table(spark, tables_dir, DOCUMENTS))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_k.top_matches(vectors, F.col("vec_id") % 50 == 0)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that an earlier document also holds, in runs of 50 and more."""
    return repeated_text.remove_repeats(read_table(spark, tables_dir, DOCUMENTS))


def token_records(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token records in order of doc_id, then read the files back: one row per document.

    The tokeniser is ``byte_bpe_50k.json`` of the folder that TOKENIZER_DIR
    names, unless another file is given.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_work_dir(spark, "tokens")
    token_files.write_shards(read_table(spark, tables_dir, DOCUMENTS), path, folder)
    return token_files.read_records(token_files.read_index(spark, folder), folder, ids=False)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the 64-dimensional embeddings: each vector's own, its distance and the sums."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return centroids.cluster_report(vectors)

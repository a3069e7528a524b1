"""Page, archive, vector and packing operators, and the pipeline."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import SCHEMA, corpus, texts, words
from tillroll.llm import packing, top_k, warc
from tillroll.llm.markup import read_blocks

PAGE = "page_id long, url string, html string, text string, runs int"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "t", 1) for i, u, h in rows], PAGE)


@pytest.mark.parametrize("html, text", [
    ("<body class='no-sidebar widget'><nav>x</nav><article>own text</article>", "own text"),
    ("<div class=has-comments><article>own text</article></div>", "own text"),
    ("<div class=sidebar><article>own text<p class=share>x</p></article></div><p>end", "own text"),
    ("<main><div class='article-title'>title</div><p>own text</p></main>", "title own text"),
    ("<p data-id='menu'>own text</p><div class=site_footer>x</div>", "own text"),
    ("<a id=main></a><p>own longer text</p><div class=comments><article>reply</article></div>", "own longer text"),
    ("<article>own text</article><div class=comments><article>a much longer reply</article></div>", "own text"),
])
def test_names_that_mark_parts_of_a_page(html, text):
    blocks, best = read_blocks(html)
    assert " ".join(t for t, part in blocks if part == best) == text


@pytest.mark.parametrize("split", [50, 1000, 1 << 22])
def test_archives_round_trip(spark, split):
    big = "ü<p>" + " ".join(words(3, 600))
    rows = [(1, "http://a/1", big), (2, "http://a/ 2\n", big), (3, None, "small"), (4, "u", "small"), (5, "u", None),
            (6, "u", "\x1f\x08 text"), (7, "u", big), (8, "u", big * 40)]
    folder = tempfile.mkdtemp(prefix="warc-")
    files = warc.write_archives(warc.plan_records(pages(spark, rows)), folder)
    back = {r.page_id: r for r in warc.read_archives(files, folder, split_bytes=split).collect()}
    assert sorted(back) == [r[0] for r in rows]
    for i, _, html in rows:
        data = (html or "").encode()
        assert back[i].payload_bytes == len(data)
        assert back[i].payload_digest == hashlib.sha1(data).hexdigest()
        revisit = i in (1, 2)
        assert (back[i].record_type, back[i].refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert bytes(back[i].payload) == (b"" if revisit else data)
    empty = warc.write_archives(warc.plan_records(pages(spark, [])), folder)
    assert warc.read_archives(empty, folder).count() == 0


def test_top_matches(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=6).tolist()) for i in range(900)]
    rows += [(900 + i, rows[0][1]) for i in range(20)]
    rows += [(950, None), (1000, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1050, [float("nan")] * 6), (1100, []), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = [(r.query_id, r.rank, r.vec_id, r.score) for r in
             top_k.top_matches(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(np.array(v) * 256).astype(np.int64) for i, v in rows[:920]}
    expected = []
    for q in range(0, 920, 50):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert found == expected
    assert top_k.top_matches(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_packing(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    made = [*texts(), "Don't STOP, it's 3.14 e.g. ΟΔΟΣ, café café.", " ".join(words(8, 3000))]
    rows = packing.pack_documents(corpus(spark, made), path).collect()
    for i, t in enumerate(made):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert own == [(k, s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes()))
                       for k, s in enumerate(range(0, len(ids), 2048))]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert ends[r.sequence_id] <= 2048
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_plans_fill_sequences():
    draw = np.random.default_rng(2)
    counts = np.bincount(draw.integers(1, 101, 5000), minlength=101)
    plan = packing.plan_sequences(counts)
    used = np.zeros(101, np.int64)
    for lengths, times in plan:
        assert sum(lengths) <= 100
        np.add.at(used, lengths, times)
    assert (used == counts).all()
    assert sum(t for _, t in plan) <= 1.01 * (counts * np.arange(101)).sum() / 100 + 1


def test_pipeline(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    names = ["doc_id", "text", "lang", "source", "n_chars"]
    corpus(spark).select(names).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
        assert docs.columns == names
    assert corpus_pipeline.run(spark, folder).count() > 0
    empty = tempfile.mkdtemp(prefix="pipeline-")
    corpus(spark, []).select(names).write.parquet(f"{empty}/documents.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0

"""Token ids, checksums and record files."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers, trainers

from tests.llm.samples import corpus, texts
from tillroll.llm import queries, token_files
from tillroll.llm.checksums import crc32c
from tillroll.llm.word_ids import WordIds

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def tokenizer(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return path, plain


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_tokeniser(name):
    path, plain = tokenizer(name)
    draw = random.Random(3)
    letters = "ab.,' \n\t\xa0\x1c\x1fİı̧́ΣσA1²ⅷ你<|>​᠎ "
    # Made-up texts of characters that tokenisers treat in special ways.
    odd = ["".join(draw.choice(letters) for _ in range(draw.randrange(30))) for _ in range(5000)]
    rows = [*odd, *[t or "" for t in texts()], "<|endoftext|> x", "don't  go\n\n there. ", "a" * 5000]
    own = WordIds(path)
    for _ in range(2):  # the second time all parts are known
        found = own.encode(pa.array(rows))
        assert [ids.tolist() for ids in found] == [e.ids for e in plain.encode_batch(rows, add_special_tokens=False)]
    assert own.encode(pa.array([None, "x", "a b"])[1:])[1].tolist() == plain.encode("a b").ids
    assert own.encode(pa.array([], pa.string())) == []


@pytest.mark.parametrize("name", FILES)
def test_words_are_remembered_once_whatever_mark_follows(name):
    path, plain = tokenizer(name)
    rows = ["so word word, word. word?! Élan Élan, été. été: жук; жук ǅ. ǅ don't don't. x1 x1, word's ..."]
    own = WordIds(path)
    assert own.encode(pa.array(rows))[0].tolist() == plain.encode(rows[0]).ids
    parts = own.parts.to_pylist()
    assert len([p for p in parts if p.startswith("word")]) == 2  # the other is "word's"
    assert len(parts) == len(set(parts))


def test_tokens_that_join_letters_with_punctuation():
    plain = Tokenizer(models.BPE())
    plain.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(" ", "merged_with_next"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    rows = ["go on. go on. go on, été. été. on"] * 3
    plain.train_from_iterator(rows, trainers.BpeTrainer(
        vocab_size=400, initial_alphabet=pre_tokenizers.ByteLevel.alphabet(), show_progress=False))
    path = tempfile.mkdtemp(prefix="joined-") + "/t.json"
    plain.save(path)
    assert "Ġon." in plain.get_vocab()
    assert WordIds(path).encode(pa.array(rows))[0].tolist() == plain.encode(rows[0]).ids


def test_checksums():
    def bit_by_bit(data: bytes) -> int:
        state = 0xFFFFFFFF
        for byte in data:
            state ^= byte
            for _ in range(8):
                state = state >> 1 ^ (0x82F63B78 if state & 1 else 0)
        return state ^ 0xFFFFFFFF

    draw = random.Random(5)
    strings = [draw.randbytes(n) for n in (4, 5, 12, 511, 512, 513, 1024, 5000)]
    assert crc32c([b"123456789", *strings]).tolist() == [0xE3069283, *map(bit_by_bit, strings)]


@pytest.mark.parametrize("shards", [None, 5])
def test_records_round_trip(spark, shards):
    path, plain = tokenizer(FILES[0])
    docs = corpus(spark).unionByName(corpus(spark, ["again", None]).withColumn("doc_id", F.lit(None).cast("long")))
    folder = tempfile.mkdtemp(prefix="tokens-") + "/t"
    listed = token_files.write_shards(docs, path, folder, shards)
    index = token_files.read_index(spark, folder)
    found = token_files.read_records(index, folder).orderBy("start").collect()
    assert sum(r.records for r in listed.collect()) == len(found) == docs.count()
    assert [r.doc_id for r in found] == [None, None, *range(len(texts()))]
    want = {i: [*plain.encode(t or "").ids, 0] for i, t in enumerate(texts())}
    at = 0
    for row in found:
        assert row.doc_id is None or row.ids == want[row.doc_id]
        assert (row.start, row.n_tokens) == (at, len(row.ids))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        at += row.n_tokens
    shuffled = token_files.read_records(index.orderBy(F.rand(1)), folder).collect()
    assert [r.start for r in shuffled] != [r.start for r in found]
    assert sorted(shuffled, key=lambda r: r.start) == found


def test_empty_table_and_damaged_record(spark):
    path, _ = tokenizer(FILES[0])
    folder = tempfile.mkdtemp(prefix="tokens-") + "/t"
    assert token_files.write_shards(corpus(spark, []), path, folder).count() == 0
    assert token_files.read_records(token_files.read_index(spark, folder), folder).count() == 0
    framed = token_files.frame([b"some data"])[0]
    assert token_files.unframe([framed]) == [b"some data"]
    with pytest.raises(ValueError):
        token_files.unframe([framed.replace(b"some", b"same")])


def test_query(spark, small_tables):
    path, plain = tokenizer(FILES[0])
    found = queries.token_records(spark, small_tables).orderBy("doc_id").collect()
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").orderBy("doc_id").collect()
    at = 0
    for row, doc in zip(found, rows, strict=True):
        ids = [*plain.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert tuple(row) == (doc.doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)

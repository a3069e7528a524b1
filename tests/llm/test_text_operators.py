"""Text operators against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import ODD, SCHEMA, corpus, texts
from tillroll.llm import exact_dedup, language, mixing, near_lines, ngram_join, repeated_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def test_exact_copies(spark):
    rows = exact_dedup.find_copies(corpus(spark)).collect()
    same = defaultdict(list)
    for i, t in enumerate(texts()):
        same[(t or "").translate(LOWER)].append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in same.items() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected


def test_one_of_several_rows_with_one_id_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, None)], "doc_id long, text string")
    rows = exact_dedup.find_copies(docs).collect()
    assert Counter((r.keep_id, r.group_size, r.kept) for r in rows) == {
        (1, 3, True): 1, (1, 3, False): 2, (None, 1, True): 1}


def test_fingerprints_combine():
    text = bytes(range(256)) * 700
    for cut in (0, 1, 65_536, 100_000, len(text)):
        parts = exact_dedup.fingerprint(text[:cut]), exact_dedup.fingerprint(text[cut:])
        assert exact_dedup.combine(*parts) == exact_dedup.fingerprint(text)


def test_texts_that_share_a_fingerprint_stay_apart(spark, monkeypatch):
    plain = exact_dedup.find_copies(corpus(spark)).collect()
    marks = spark.createDataFrame([(1, 3, 0, 0), (2, 3, 0, 0)], "doc_id long, n_bytes long, mark_a long, mark_b long")
    docs = spark.createDataFrame([(1, "abc"), (2, "abd")], "doc_id long, text string")
    groups = marks.groupBy("n_bytes", "mark_a", "mark_b").agg(F.count(F.lit(1)).alias("rows"))
    assert exact_dedup._unequal(docs, marks, groups).count() == 1
    assert plain


def test_similar_documents(spark):
    sets = {}
    for i, t in enumerate(texts()):
        w = split(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # smallest ids spread along the links
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[a]:
                    group[a] = min(group[a], group[b])
    rows = ngram_join.link_similar(corpus(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def one_apart(a: list[str], b: list[str]) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_lines(spark):
    base = [f"t{i}" for i in range(12)]
    moved = base[1:4] + base[:1] + base[4:]
    lines = [base, base[:5] + ["other"] + base[6:], base[:3] + base[4:], [*base, "more"], moved, base[:7], base[:7],
             base[:8], base[:6] + ["end"], base[:2], base[:1], base[:2], base[4:12], base[5:12]]
    made = ["\n".join([" ".join(x), "unlike " + " ".join(f"u{i}{k}" for k in range(9))]) for i, x in enumerate(lines)]
    rows = [*texts(), *made, "T0  t1\n\n\nsame line", "t0 t2\n\nt0"]
    earlier, expected = [], {}
    for i, text in enumerate(rows):
        kept = []
        for line in (text or "").split("\n"):
            own = split(line)
            if not own or not any(own == e or max(len(own), len(e)) >= near_lines.MIN_WORDS and one_apart(own, e)
                                  for e in earlier):
                kept.append(line)
            earlier.append(own)
        expected[i] = None if text is None else "\n".join(kept)
    docs = corpus(spark, rows)
    assert {r.doc_id: r.text for r in near_lines.dedup_lines(docs).collect()} == expected
    left = near_lines.remove_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {
        i for i, t in expected.items() if t == rows[i] or split(t)}


def test_repeated_bytes(spark):
    seen, expected = set(), {}
    for i, t in enumerate(texts()):
        data = (t or "").encode()
        runs = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, run in enumerate(runs):
            if run in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(runs)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    rows = repeated_text.remove_repeats(corpus(spark)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected


def test_crowded_anchors_give_the_same_result(spark, monkeypatch):
    usual = sorted(repeated_text.remove_repeats(corpus(spark)).collect())
    monkeypatch.setattr(repeated_text, "_MOST_TOGETHER", 1)
    assert sorted(repeated_text.remove_repeats(corpus(spark)).collect()) == usual


def test_mix_meets_targets(spark):
    docs = corpus(spark, [" ".join(["w"] * (1 + i % 9)) for i in range(3000)])
    rows = mixing.draw_copies(docs).collect()
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for r in rows:
        assert abs(taken[r.source] - r.target) <= 9
    assert sorted(mixing.draw_copies(docs).collect(), key=str) == sorted(rows, key=str)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_mix_needs_no_python_processes_for_its_small_tables(spark):
    plan = mixing.draw_copies(corpus(spark))._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan
    assert "ExistingRDD" not in plan  # how rows given as a Python list are read


def test_targets_are_capped_and_reshared():
    targets = mixing.share_targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 3)
    assert targets == {"a": 30.0, "b": 120.0, "c": 60.0}
    assert mixing.cycle_weights(["b", None, "a", "ä", "B"]) == {"B": 5, "a": 2, "b": 1, "ä": 5, None: 2}


def test_languages_of_held_out_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    model = language.learn_languages(docs.where("doc_id % 4 != 0"))
    found = language.identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
    held = found.where("doc_id % 4 = 0 and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_rare_languages_are_learned(spark):
    common = [(i, " ".join(f"ka{chr(97 + i % 26)}{chr(97 + k)}" for k in range(26)), "common") for i in range(3000)]
    rare = [(5000 + i, "zuvo wixu", "rare") for i in range(3)]
    docs = spark.createDataFrame([*common, *rare], "doc_id long, text string, lang string")
    model = language.learn_languages(docs, max_docs=50, max_words=100)
    assert model.languages == ["common", "rare"]
    found = language.identify_languages(docs.where("lang = 'rare'"), model).collect()
    assert [r.lang_pred for r in found] == ["rare"] * 3


def test_uncommon_words_dont_point_to_a_small_language():
    # Made-up words: one language has 30,000 of them, the other 40.
    large = {("large", "".join(chr(97 + i // 26**k % 26) for k in range(4))): 1 + 30_000 // (i + 1) for i in range(30_000)}
    model = language.build_model(large | {("small", f"zz{chr(97 + i % 26)}{chr(97 + i // 26)}q"): 1 for i in range(40)})
    rows, known = language._Rows(model), [w for _, w in large][10_000:]
    assert {language.predict(" ".join(known[i:i + 20]), rows)[0] for i in range(0, 4000, 20)} == {"large"}
    assert language.predict("zzaaq zzbaq", rows)[0] == "small"


def test_languages_of_odd_texts(spark):
    docs = corpus(spark)
    for model in (language.learn_languages(docs), language.build_model({})):
        rows = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
        for i, t in enumerate(texts()):
            letter = any(c.isalpha() for c in t or "")
            assert rows[i].has_letter == letter
            assert (rows[i].lang_pred == "und") == (not letter or not model.languages)
    assert language.keep_language_documents(docs, model).count() == sum(r.has_letter for r in rows.values())


@pytest.mark.parametrize("operator", [
    exact_dedup.find_copies, ngram_join.link_similar, near_lines.dedup_lines, near_lines.remove_lines,
    repeated_text.remove_repeats, mixing.draw_copies, mixing.mix_documents])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    assert operator(corpus(spark, ODD[:2])) is not None


@pytest.mark.parametrize("stage, names", [
    (near_lines.remove_lines, ["_id", "_lines"]),
    (mixing.mix_documents, ["_doc_id", "_source", "_SIZE", "_copies", "_copy"])])
def test_columns_named_like_those_of_a_stage(spark, stage, names):
    docs = corpus(spark)
    named = docs.select("*", *[F.lit(7).alias(n) for n in names])
    found = stage(named)
    assert found.columns == named.columns
    assert sorted(map(str, found.select(docs.columns).collect())) == sorted(map(str, stage(docs).collect()))

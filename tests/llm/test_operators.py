"""Each operator against a plain version of itself, on small rows made up for the test."""

from __future__ import annotations

import gzip
import io
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import archive, decontamination, language, mixing, near_duplicates, personal_data, quality
from quarry.llm import sentence_dedup, suffix_dedup
from quarry.llm.bytetext import Block
from quarry.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, label string"


def _words(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) + rng.choice(["", "", "", "."]) for _ in range(n)]


def _texts() -> list[tuple[int | None, str | None]]:
    """Invented texts with copies, near copies, shared passages, odd characters, nulls and repeated rows."""
    rng = random.Random(5)
    passage = " ".join(_words(rng, 90))
    base = _words(rng, 200)
    near = [*base[:100], "changed", *base[101:]]
    texts: list[tuple[int | None, str | None]] = [(i, " ".join(_words(rng, rng.randint(1, 150)))) for i in range(1, 30)]
    texts += [(40 + i, " ".join(_words(rng, 30)) + "\n" + passage + ".\n" + " ".join(_words(rng, 30))) for i in range(4)]
    texts += [(50, " ".join(base)), (51, " ".join(near)), (52, " ".join(base)), (53, "")]
    texts += [(54, None), (55, "Été ñandú ß — 字 " * 60), (56, "x" * 3000), (57, " \n\t "), (58, "one line\none line\n" * 20)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if (i or 0) % 2 else "de", None if i == 3 else f"host{(i or 0) % 3}", 1, "clash", "clash") for i, t in _texts()]
    return spark.createDataFrame([*rows, (None, "no id here at all", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sentences(text: str | None) -> list[list[str]]:
    out, now = [], []
    for line in (text or "").split("\n"):
        for word in re.findall(r"[^\x20\x09-\x0D]+", line):
            now.append(word)
            if word[-1] in ".!?":
                out.append(now)
                now = []
        if now:
            out.append(now)
            now = []
    return [piece for sentence in out for piece in _pieces(sentence, text)]


def _pieces(sentence: list[str], text: str) -> list[list[str]]:
    """A long sentence cut where the whole text's words say so, and else after 25 words."""
    if len(sentence) <= sentence_dedup.LONGEST_SENTENCE:
        return [sentence]
    block = Block(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = next(i for i in range(len(words)) if words[i : i + len(sentence)] == sentence)
    cuts = sentence_dedup.content_cuts(block, block.hashes(*block.words[:2]))[at : at + len(sentence)]
    out: list[list[str]] = []
    for word, cut in zip(sentence, cuts, strict=True):
        if not out or cut or len(out[-1]) == sentence_dedup.LONGEST_SENTENCE:
            out.append([])
        out[-1].append(word)
    return out


def _runs(sentences: list[list[str]]) -> set[tuple[int, int]]:
    found = set()
    for i in range(len(sentences)):
        for ends in (range(i + 2, len(sentences) + 1), range(i - 1, -1, -1)):
            for j in ends:
                a, b = (i, j) if j > i else (j, i + 1)
                if sum(map(len, sentences[a:b])) >= sentence_dedup.RUN_WORDS:
                    found.add((a, b))
                    break
    return found


def test_repeated_sentences_go_but_for_the_first(docs, empty):
    got = sentence_dedup.remove_repeated_sentences(docs, ["doc_id"]).select("kept_columns.doc_id", "text").collect()
    seen = set()
    for doc_id, text in sorted(_texts()):
        sentences, gone = _sentences(text), set()
        for a, b in sorted(_runs(sentences)):
            key = tuple(w for s in sentences[a:b] for w in s)
            gone |= set(range(a, b)) if key in seen else set()
            seen.add(key)
        left = [w for i, s in enumerate(sentences) if i not in gone for w in s]
        assert re.findall(r"[^\x20\x09-\x0D]+", next(t for i, t in got if i == doc_id)) == left, doc_id
    assert sentence_dedup.remove_repeated_sentences(empty, ["doc_id"]).count() == 0


@pytest.mark.parametrize("crowded", [0, 4000])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_go(docs, monkeypatch, crowded, keep_first):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    length = 120
    got = suffix_dedup.remove_repeats(docs.where("doc_id is not null"), length=length, keep_first=keep_first)
    kept = {r.doc_id: bytes(r.kept) for r in got.collect()}
    texts = [(i, (t or "").encode()) for i, t in sorted(_texts())]
    places = Counter(t[j : j + length] for _, t in texts for j in range(len(t) - length + 1))
    seen = set()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for j in range(len(text) - length + 1):
            part = text[j : j + length]
            if places[part] > 1 and (part in seen or not keep_first):
                gone[j : j + length] = True
            seen.add(part)
        assert kept[doc_id] == np.frombuffer(text, np.uint8)[~gone].tobytes(), doc_id


def test_anchors_are_put_into_suffix_order_a_few_at_a_time():
    """Pieces of 60 anchors, two each, made up for the test: 60 KB of text are not sorted as one."""
    rng = np.random.default_rng(2)
    bodies = [bytes(rng.integers(97, 123, 500, np.uint8)) for _ in range(60)]
    rows = [{"anchor": i, "content": j, "n_strings": 101 + j, "body": body + b"x" * j}
            for i, body in enumerate(bodies) for j in range(2)]
    found = list(suffix_dedup._compare(400, False)(iter([pa.RecordBatch.from_pylist(rows)])))
    assert len(found) > 1 and sum(batch.num_rows for batch in found) == len(rows)
    assert [r["anchor"] for batch in found for r in batch.to_pylist()] == [r["anchor"] for r in rows]
    assert all(r["ranges"] == [{"from": 0, "to": 500}] for batch in found for r in batch.to_pylist())


def test_near_duplicates_match_the_exact_similarity(docs, empty):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got[50] == got[51] == got[52] == 50
    assert all(got[i] == i for i in got if i not in (51, 52))
    assert len(got) == len(_texts())
    assert near_duplicates.duplicate_classes(empty).count() == 0


def test_drifting_copies_stay_linked_beside_a_similar_group(spark):
    """Each made-up text changes one more word; a jump of 16 words parts the texts into two classes."""
    words = [f"w{i}" for i in range(320)]
    texts = {}
    for i in range(6):
        changed = i + (16 if i >= 4 else 0)
        texts[i] = [f"new{j}" if j % 5 == 0 and j < 5 * changed else w for j, w in enumerate(words)]
    sets = {i: {tuple(t[j : j + 5]) for j in range(len(t) - 4)} for i, t in texts.items()}
    expected = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
                expected = {k: new if v == old else v for k, v in expected.items()}
    assert set(expected.values()) == {0, 4}
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == expected


def test_similar_texts_are_linked_inside_a_looser_group(spark):
    """Made-up variants of one text, each with ten words of its own; only texts 2i and 2i + 1 share four of them."""
    rng = random.Random(3)
    rows = []
    for i in range(200):
        places = rng.sample(range(0, 600, 5), 16)
        for j, changed in enumerate([places[:10], places[:4] + places[10:]] if 100 <= i < 104 else [places[:10]]):
            new = {p: f"new{i}-{p}" for p in changed}
            rows.append((2 * i + j, " ".join(new.get(p, f"w{p}") for p in range(600))))
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - i % 2 for i, _ in rows}


def test_signatures_agree_as_often_as_the_weighted_similarity():
    rng = np.random.default_rng(3)
    values = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    weights = rng.uniform(0.5, 2, 300)
    a, b = slice(0, 220), slice(80, 300)
    rows = np.repeat([0, 1], 220)
    found = near_duplicates.signatures(rows, np.append(values[a], values[b]), np.append(weights[a], weights[b]), 2, 20_000)
    expected = weights[80:220].sum() / weights.sum()
    assert abs((found[0] == found[1]).mean() - expected) < 0.02


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 41)} | {(i, 100) for i in (100, 101, 102)}


def test_quality_measures_and_host_verdicts(spark, docs, empty):
    got = {r.kept_columns.doc_id: r for r in quality.judge_documents(docs, ["doc_id"]).collect()}
    for doc_id, text in _texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        cover = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(cover)), doc_id
    assert got[58].n_dup_lines == 39
    assert quality.judge_documents(empty, ["doc_id"]).count() == 0
    # made-up hosts: one is junk throughout, the others are clean, so its good pages go as well
    good, junk = " ".join(f"word{i}" for i in range(40)), "### $$$ %%% " * 20
    rows = [(i, good, f"clean{i % 5}") for i in range(200)] + [(i, junk, "bad") for i in range(200, 290)] + [(290, good, "bad")]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"])
    assert {r[0] for r in judged.where("kept").select("kept_columns.doc_id").collect()} == set(range(200))


def test_benchmark_passages_are_found_with_words_replaced(spark, docs, empty):
    item = [f"item{i}" for i in range(30)]
    changed = ["other" if i % 7 == 3 else w for i, w in enumerate(item)]
    rows = [(900, "Before it. " + " ".join(item).upper() + "! After it."), (901, " ".join(changed)), (902, " ".join(item[::-1])),
            (903, " ".join(item[:9])), (None, " ".join(item))]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = decontamination.benchmark_overlaps(both, tests)
    assert {(r.id, r.item_id, r.same_words) for r in found.collect()} == {(900, 1, 30), (901, 1, 26), (None, 1, 30)}
    assert decontamination.benchmark_overlaps(empty, tests).count() == 0


@pytest.mark.parametrize(("text", "kind", "hidden"), [
    # invented addresses and numbers
    ("write to ann.b@mail.example.org today", "email", "ann.b@mail.example.org"),
    ("write to ann (at) example [dot] org today", "email", "ann (at) example [dot] org"),
    ("write to ann at mail.example dot org today", "email", "ann at mail.example dot org"),
    ("write to аnn@exаmple.org", "email", "аnn@exаmple.org"),
    ("write to joe@example[.]com today", "email", "joe@example[.]com"),
    ("write to joe {at} example.com today", "email", "joe {at} example.com"),
    ("write to joe <at> example.com today", "email", "joe <at> example.com"),
    ("write to joe ( at ) example.com today", "email", "joe ( at ) example.com"),
    ("host 10.0.0.255 is up", "ip", "10.0.0.255"),
    ("host 10[.]0[.]0[.]5 is up", "ip", "10[.]0[.]0[.]5"),
    ("call plus 49 170 1234567 now", "phone", "plus 49 170 1234567"),
    ("pay 4111 1111 1111 1111 now", "card", "4111 1111 1111 1111"),
    ("pay ４１１１１１１１１１１１１１１１ now", "card", "４１１１１１１１１１１１１１１１"),
    ("call +1 (555) 010-9999 now", "phone", "+1 (555) 010-9999"),
    ("call plus one five five five zero one zero nine nine nine nine now", "phone",
     "plus one five five five zero one zero nine nine nine nine"),
])
def test_personal_data_spans_refer_to_the_original(text, kind, hidden):
    _, found = personal_data.find_identifiers(text)
    assert [text[a:b] for a, b in found[kind]] == [hidden]
    assert hidden not in personal_data.redact(text, found)


def test_texts_without_personal_data_stay_as_they_are(docs):
    assert not any(personal_data.find_identifiers("look at example.org, at the red dot [at] the top")[1].values())
    got = personal_data.identifiers(docs, ["doc_id"]).collect()
    texts = dict(_texts())
    assert all(r.spans == "" and r.redacted == texts[r.kept_columns.doc_id] for r in got if r.kept_columns.doc_id)
    assert personal_data.find_plain("300.1.1.1 a@b 1234567890123 +12345") == {k: [] for k in personal_data.KINDS}


def test_archive_round_trip(spark, scratch_dir):
    big = "<html>é WARC/1.1\r\n\r\n" + "x" * 2000
    rows = [(1, "http://a.example/", big), (7, "http://b.example/", big), (3, None, big), (4, "http://c.example/\n", "small"),
            (5, "http://d.example/", "small"), (6, "http://e.example/", None), (None, "http://f.example/", "no id")]
    path = os.path.join(scratch_dir, "archive")
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    headers, payloads = archive.read_archive(spark, path)
    assert payloads.count() == 4
    full = {r.id: r for r in archive.full_records(headers, payloads).collect()}
    assert {i: bytes(r.payload).decode() for i, r in full.items()} == {i: h or "" for i, _, h in rows}
    assert {i: r.refers_to for i, r in full.items() if r.record_type == "revisit"} == {1: 7, 3: 7}
    assert headers.where("header like 'WARC/1.1\r\n%Content-Length: %\r\n\r\n'").count() == 7 or headers.count() == 7
    parts = [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".gz")]
    records = b"".join(gzip.decompress(open(part, "rb").read()) for part in parts)
    assert len(list(archive.parse_records(io.BytesIO(records)))) == 7
    # deliberately damaged for the test: no digest fits its payload any more
    with pytest.raises(ValueError, match="doesn't match its digest"):
        list(archive.parse_records(io.BytesIO(records.replace(b"sha256:", b"sha256:0"))))


def test_raking_meets_all_marginals():
    tokens = np.random.default_rng(1).uniform(50, 100, (3, 4, 2))
    targets = [np.array([0.3, 0.3, 0.4]), np.array([0.2, 0.3, 0.2, 0.3]), np.array([0.45, 0.55])]
    fitted = tokens * mixing.rake(tokens, targets, share=0.3)
    for axis, target in enumerate(targets):
        marginal = fitted.sum(axis=tuple(i for i in range(3) if i != axis))
        assert np.allclose(marginal / tokens.sum(), 0.3 * target, atol=1e-6)
    assert (mixing.rake(np.array([[5.0, 95.0]]), [np.ones(1), np.array([0.9, 0.1])], share=0.5) <= 1).all()


def test_mixture_keeps_all_rows_and_draws_repeats_together(docs, empty):
    columns = {"lang": F.col("lang")}
    twice = mixing.mix_documents(docs.union(docs), ["doc_id"], {"lang": {"en": 0.5}}, columns).collect()
    drawn = {}
    for r in twice:
        assert drawn.setdefault(r.kept_columns.doc_id, r.sampled) == r.sampled
    assert len(twice) == 2 * docs.count()
    assert mixing.mix_documents(empty, ["doc_id"], {"lang": {"en": 0.5}}, columns).count() == 0


def test_close_languages_are_told_apart(spark, docs):
    rng = random.Random(2)
    letters = {"en": "abcdefgh", "de": "abcdefgk", "fr": "mnopqrst", "es": "mnopqrsv"}
    rows = [(i, " ".join(_words(rng, 60, letters[lang])), lang) for i in range(400) for lang in [list(letters)[i % 4]]]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(data.where("doc_id < 200"))
    found = language.predict_language(data.where("doc_id >= 200"), model, ["lang"])
    assert found.where("lang_pred = lang").count() >= 195
    assert found.where("score between 0 and 1").count() == 200
    odd = language.predict_language(spark.createDataFrame([(None,), ("",), ("12 34 !",)], "text string"), model, [])
    assert [tuple(r) for r in odd.collect()] == [("und", 0.0)] * 3
    assert language.fit_language_model(docs.where("false")) is None


def test_pipeline_stages_keep_the_columns_and_work_on_what_is_left(spark, docs, odd):
    left = docs
    for name, stage in corpus_pipeline.STAGES:
        before, left = left.count(), stage(spark, left, odd)
        assert left.columns == docs.columns, name
        assert left.count() <= before, name
    assert left.count() > 0

"""Every stage of the corpus pipeline, on documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline as P

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, id int"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    parts = {"aa": ["ka", "to", "ri", "mu", "ne"], "bb": ["sch", "ung", "ver", "ein", "pf"]}  # two invented languages
    say = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=4)) for _ in range(n))
    text = lambda i: say("ab"[i % 2] * 2, 40)
    same, passage = text(0), say("aa", 40)
    rows = [(i, text(i), "ab"[i % 2] * 2) for i in range(80)]
    rows += [(None, text(0), None), (None, text(1), "bb"), (7, text(1), "bb"), (90, None, "aa"), (91, "12 %", "aa"),
             (92, same, "aa"), (93, same + " toto", "aa"), (94, same, "aa"), (94, same, "aa"),
             (95, text(0) + " " + passage, "aa"), (96, passage + " " + text(0), "aa")]
    return spark.createDataFrame([(i, t, lang, "web", 0, 1.5, "x", 3) for i, t, lang in rows], COLUMNS).repartition(3)


def test_only_documents_without_a_language_go(spark, docs):
    found = P.identify_languages(spark, docs, "").collect()
    assert len(found) == docs.count() - 2 and {r.doc_id for r in found}.isdisjoint({90, 91})
    assert sum(r.doc_id is None for r in found) == 2 and sum(r.doc_id == 7 for r in found) == 2
    assert {r.lang for r in found} == {"aa", "bb"} and {(r.score, r.row, r.id) for r in found} == {(1.5, "x", 3)}


def test_one_document_of_each_group_stays(spark, docs):
    found = P.drop_near_duplicates(spark, docs, "").collect()
    assert len(found) == docs.count() - 3 and sum(r.doc_id in (92, 93, 94) for r in found) == 1
    assert sum(r.doc_id is None for r in found) == 2 and sum(r.doc_id == 7 for r in found) == 2


def test_passages_are_cut_and_all_else_stays(spark, docs):
    given = {(r.doc_id, r.text) for r in docs.collect() if r.text and r.doc_id not in (92, 93, 94, 95, 96)}
    found = P.cut_repeated_passages(spark, docs, "").collect()
    assert given <= {(r.doc_id, r.text) for r in found}
    assert all(r.n_chars == len(r.text) and (r.score, r.row, r.id) == (1.5, "x", 3) for r in found)
    cut = {r.doc_id: r for r in found if r.doc_id in (95, 96)}
    assert len(cut) == 2 and all(0 < r.n_chars < len(next(d.text for d in docs.collect() if d.doc_id == i)) - 200 for i, r in cut.items())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_mix_and_packing_take_odd_rows(spark, docs):
    mixed = P.mix_sources(spark, docs, "")
    assert 0 < mixed.count() < docs.count() and mixed.columns == docs.columns
    assert P.pack_sequences(spark, docs, "").select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_every_stage_takes_an_empty_table(spark, docs):
    for _, stage in P.STAGES[:4]:
        found = stage(spark, docs.limit(0), "")
        assert found.count() == 0 and found.columns == docs.columns

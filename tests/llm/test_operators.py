"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up for the tests."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlapse.llm import (
    backoff_lm, hamming_index, language_id, mixing, ngram_join, packing, suffix_dedup, tree_forest, url_filter, warc,
)

DOCS = "extra string, doc_id long, text string, lang string, source string, id long"


def made_up_texts() -> list[str | None]:
    """Invented texts: near and exact copies, repeated passages, periodic, short, empty and null ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 9))) for _ in range(400)]
    say = lambda n: " ".join(draw.choices(words, k=n))
    base, passage = say(120), say(60)
    near = [" ".join(w if draw.random() > share else "changed" for w in base.split()) for share in (0.01, 0.01, 0.02, 0.2)]
    return [None, "", "  \n", "one", "One", "two words", base, base, *near, say(50) + " " + passage + " " + say(40),
            say(30) + " " + passage, "ab" * 400, say(3000), "É ß ñ " * 20, *(say(40) for _ in range(15))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [("x", i, text, "en", "web", -i) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, ("x", 6, rows[6][2], None, None, 0)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs, empty):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = {r.doc_id: shingles(r.text) for r in docs.collect()}
    group = {i: i for i in rows}
    for _ in rows:
        for a, x in rows.items():
            for b, y in rows.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in rows.items()}
    assert len(found) == docs.count() and len({r.component_id for r in found}) < len(rows) - 3
    assert ngram_join.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("shard", [1 << 20, 3000])
def test_repeated_strings_are_cut(docs, empty, monkeypatch, shard):
    monkeypatch.setattr(suffix_dedup, "SHARD", shard)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    times = collections.Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    expected = collections.Counter()
    for key, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            gone[i:i + 200] |= times[text[i:i + 200]] > 1
        expected[key, len(text), int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone])] += 1
    found = suffix_dedup.remove_repeats(docs).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == expected
    assert sum(r.n_spans for r in found) > 3
    whole = suffix_dedup.remove_repeats(docs, columns=docs.columns)
    assert collections.Counter(whole.select("row.*").collect()) == collections.Counter(docs.collect())
    assert all(r.row.doc_id == r.doc_id and r.n_bytes == len((r.row.text or "").encode()) for r in whole.collect())
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_segments_with_long_common_tails_keep_unique_windows():
    draw = random.Random(2)
    say = lambda n: bytes(draw.choices(b"ab", k=n))
    segments = []
    for size in range(319, 376):
        tail = say(size)
        segments += [say(376 - size) + tail, say(375), say(377 - size) + tail, say(374)]
    segments = list(dict.fromkeys(segments))
    times = collections.Counter(s[i:i + 200] for s in segments for i in range(len(s) - 199))
    expected = {(n, i) for n, s in enumerate(segments) for i in range(len(s) - 199) if times[s[i:i + 200]] > 1}
    runs = suffix_dedup._repeated_runs(segments, np.ones(len(segments), np.int64), 200)
    assert {(n, i) for n, first, count in runs.tolist() for i in range(first, first + count)} == expected


def test_scores_sum_to_one_and_count_exactly(docs, empty):
    found = {r.doc_id: r for r in backoff_lm.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    tokens = [((r.text or "").encode().lower().split() + [None], r.doc_id) for r in docs.collect()]
    counts = collections.Counter(w for words, i in tokens if i % 5 for w in words)
    total, floor = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for words, i in tokens:
        base = sum(np.log10((counts[w] + 0.1) / floor) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i].base_score == pytest.approx(base)
    pairs = collections.Counter(p for words, i in tokens if i % 5 for p in zip([None, *words], words))
    mass = sum(0.75 * (counts[w] + 0.1) / floor + 0.25 * pairs[None, w] / counts[None] for w in counts)
    assert mass + 0.75 * 0.1 / floor == pytest.approx(1)
    assert backoff_lm.score_texts(empty, F.lit(False)).count() == 0


def test_scoring_sends_small_keys(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(20_000)]
    texts = [(i, " ".join(draw.choices(words, k=1000))) for i in range(1600)]  # random words, made up for the test
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def stored():
        files = disk.getAllFiles()
        return {files.apply(i).getName(): files.apply(i).length() for i in range(files.size())}

    before = stored()
    scored = backoff_lm.score_texts(frame, F.col("doc_id") % 10 == 0)
    assert scored.count() == 1600
    assert sum(size for name, size in stored().items() if name not in before) < 2.8 * sum(len(text) for _, text in texts)


def test_scores_follow_the_two_words_before(docs):
    found = {r.doc_id: r.score for r in backoff_lm.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    texts = [([None] + (r.text or "").encode().lower().split() + [None], r.doc_id) for r in docs.collect()]
    count = [collections.Counter(tuple(t[j:j + n]) for t, i in texts if i % 5 for j in range(n == 1, len(t) - n + 1)) for n in (1, 2, 3)]
    floor = sum(count[0].values()) + 0.1 * (len(count[0]) + 1)

    def chance(word, *before):
        if not before:
            return (count[0][word,] + 0.1) / floor
        seen, less = count[len(before) - 1][before], chance(word, *before[1:])
        return 0.25 * count[len(before)][*before, word] / seen + 0.75 * less if seen else less

    for text, i in texts:
        assert found[i] == pytest.approx(sum(np.log10(chance(text[j], *text[max(0, j - 2):j])) for j in range(1, len(text))))
    for before in list(count[1])[:50]:
        if before[1] is not None:
            assert sum(chance(word, *before) for word, in count[0]) + 0.75**2 * 0.1 / floor == pytest.approx(1)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_packing_is_an_exact_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    # Invented texts that contain tokens the vocabulary adds.
    marked = ["<|endoftext|>", "One two.<|endoftext|>Three, FOUR <|startoftext|> \u03a3\u0391\u03a3", "no <|ENDOFTEXT|> <|endoftext |>",
              "\u0130!", "TAR\u0130H\u0130. yes"]
    docs = docs.dropDuplicates(["doc_id"]).union(
        docs.sparkSession.createDataFrame([("x", 100 + i, text, "en", "web", 0) for i, text in enumerate(marked)], DOCS))
    pieces = packing.pack(docs, path, capacity=256).toPandas()
    for row in docs.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        assert [i for ids in own["ids"] for i in ids] == [*encode(row.text or "", add_special_tokens=False).ids, 1]
        assert all(zlib.crc32(np.array(ids, "<u4")) == crc for ids, crc in zip(own["ids"], own["ids_crc32"]))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 256 and (own["offset"] == own["length"].cumsum() - own["length"]).all()
    assert packing.pack(empty, path).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 16))
    x[:400] = x[0] + 0.02 * draw.normal(size=(400, 16))  # a dense group
    x[400:600] = x[600:800] + 0.25 * draw.normal(size=(200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, x[5].tolist())]
    return spark.createDataFrame(rows + odd, "vec_id long, v array<double>"), np.vstack([x, x[5]]), [*range(3000), 9004]


def test_forest_finds_the_links_of_all_pairs(vectors):
    frame, x, ids = vectors
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = dict(zip(ids, ((x @ x.T) >= 0.9).sum(axis=1) - 1))
    found = {r.vec_id: r for r in tree_forest.similar_vectors(frame, vector="v").collect()}
    assert sum(found[i].n_links for i in ids) >= 0.99 * sum(links.values())
    assert all(found[i].n_links <= n for i, n in links.items())
    assert {found[i].component_id for i in [*range(400), 9004]} == {0}
    assert [(found[i].n_links, found[i].component_id, found[i].kept) for i in range(9000, 9004)] == [(0, i, True) for i in range(9000, 9004)]
    assert tree_forest.similar_vectors(frame.limit(0), vector="v").count() == 0


def test_index_recalls_nearest_vectors(vectors):
    frame, x, ids = vectors
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = hamming_index.nearest(frame, F.col("vec_id") % 50 == 0, vector="v").collect()
    got = {(r.query_id, r.vec_id) for r in found}
    asked = [i for i in ids if i % 50 == 0]
    near = {(q, ids[j]) for q in asked for j in np.argsort(-(x @ x[ids.index(q)]) + 9 * (np.array(ids) == q), kind="stable")[:5]}
    assert len(got) == 5 * len(asked) and len(got & near) >= 0.9 * len(near)
    few = hamming_index.nearest(frame.where("vec_id < 3"), F.col("vec_id") == 0, vector="v").collect()
    assert [r.rank for r in few] == [1, 2]
    assert hamming_index.nearest(frame.limit(0), F.lit(True), vector="v").count() == 0


def test_repeated_vectors_take_one_place(spark):
    rows = [(0, [1.0, 0.0]), *[(1, [1.0, 0.01])] * 30, *((i, [1.0, 0.01 * i]) for i in range(2, 9))]
    found = hamming_index.nearest(spark.createDataFrame(rows, "vec_id long, v array<double>"), F.col("vec_id") == 0, vector="v")
    assert [(r.rank, r.vec_id) for r in found.orderBy("rank").collect()] == [(i, i) for i in range(1, 6)]


def test_mix_reaches_its_targets(spark, empty):
    rows = [("x", i, "word " * 10, "en" if i % 4 else "de", "big" if i % 3 else None, 0) for i in range(6000)]
    docs = spark.createDataFrame([*rows, ("x", 6001, None, "en", "big", 0)], DOCS)
    columns = {"lang": F.col("lang"), "source": F.col("source")}
    found = mixing.mix(docs, columns, {"lang": {"en": 0.6, "de": 0.4}, "source": {"big": 0.5, "": 0.5}}, keep=0.5).toPandas()
    assert (found.lang == "de").mean() == pytest.approx(0.4, abs=0.03)
    assert found.source.isna().mean() == pytest.approx(0.5, abs=0.03)
    assert len(found) == pytest.approx(3000, abs=150) and list(found.columns[:6]) == docs.columns
    assert mixing.mix(empty, columns).count() == 0


def test_mix_flattens_many_small_sources(spark):
    size = lambda i: 100 if i < 100 else 50 if i % 2 else 150
    rows = [("x", i, "word " * size(i), "en", "hot" if i < 100 else f"small{i % 400}", 0) for i in range(2100)]
    docs = spark.createDataFrame(rows * 10, DOCS).withColumn("doc_id", F.monotonically_increasing_id())
    found = mixing.mix(docs, {"source": F.col("source")}, keep=0.1)
    weight = {r.source: r.w for r in found.groupBy("source").agg(F.first("_weight").alias("w")).collect()}
    tokens = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    whole = sum(tokens.values())
    flat = {source: (n / whole) ** mixing.FLATTEN for source, n in tokens.items()}
    assert len(weight) > 390 and weight["hot"] < 1
    assert all(w == pytest.approx(flat[s] / sum(flat.values()) * whole / tokens[s]) for s, w in weight.items())


def test_languages_of_unseen_words(spark, empty):
    draw = random.Random(1)
    parts = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ung", "ver", "ein"]}  # two invented languages
    say = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    rows = [("x", i, say(lang, 30), lang, None, 0) for i in range(200) for lang in parts]
    model = language_id.fit(spark.createDataFrame(rows, DOCS))
    new = [("x", 0, "schungverein einverungsch", None, None, 0), ("x", 1, "MUKATORIMU", None, None, 0),
           ("x", 2, None, None, None, 0), ("x", 3, "12 %! \u00b2 \u00bd", None, None, 0), ("x", None, "toka", None, None, 0)]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(new, DOCS), model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, None)] == ["bb", "aa", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify(empty, language_id.fit(empty)).count() == 0


def test_rare_languages_are_learned_and_attract_no_others(spark):
    draw = random.Random(1)
    parts = {"aa": ["ka", "to", "ri", "mu", "ne", "so"], "bb": ["sch", "ung", "ver", "ein"]}  # two invented languages
    say = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    rows = [("x", i, say("bb" if i % 1000 == 7 else "aa", 60), "bb" if i % 1000 == 7 else "aa", None, 0) for i in range(4000)]
    model = language_id.fit(spark.createDataFrame(rows, DOCS), sample=100, least=50)
    new = spark.createDataFrame([("x", i, say("bb" if i % 2 else "aa", 1 + i % 5), None, None, 0) for i in range(200)], DOCS)
    found = language_id.identify(new, model).collect()
    assert all(r.lang_pred == ("bb" if r.doc_id % 2 else "aa") for r in found)


def test_archives_are_an_exact_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME", 3000)
    html = [None, "", "é" * 600, "é" * 600, "é" * 600, "short", "short", "<p>\r\n\r\n</p>" * 500]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.write(pages, f"file://{tmp_path}/archive")
    found = {r.id: r for r in warc.read(index).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[i].refers_to == (4 if i in (2, 3) else None)
        assert found[i].record_type == "revisit" or bytes(found[i].payload) == payload
    assert [r.id for r in warc.read(index.where("id = 7")).collect()] == [7]
    assert warc.write(pages.limit(0), f"file://{tmp_path}/none").count() == 0


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    urls = ["http://WWW.Example.com/en/1?q", "https://m.example.com/en/", "http://a.com/x", "http://b.net/es/1", "http://b.org/1", None, "none"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(4)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block")]
    assert (found[0].host, found[0].path) == ("www.example.com", "/en/1")
    assert all(found[i].rule is None and found[i].verdict in ("allow", "block") for i in (4, 5, 6))
    assert (found[5].host, found[6].path) == ("", "")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0

"""Importance resampling, chat examples and source audit against brute force, on rows made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from memberlapse.llm import chat_format, importance, source_audit

DOCS = "key long, doc_id long, text string, lang string, source string, score long"


def made_up_texts(n: int) -> list[str | None]:
    """Invented texts of all lengths with signs, letters beyond ASCII, empty and null ones."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgABÉßçж019", k=draw.randint(1, 7))) for _ in range(150)]
    say = lambda n: "".join(w + draw.choice([" ", ", ", "\n", "-", "@", " "]) for w in draw.choices(words, k=n))
    return [None, "", " .. ", "one", "One two", "@one two three.", say(4000), *(say(draw.randint(1, 60)) for _ in range(n))]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    rows = [(0, i, t, draw.choice(["en", "de", None]), draw.choice(["web", "é", "", None, "books"]), 1)
            for i, t in enumerate(made_up_texts(400))]
    rows += [(1, 9, "again " * 30, "en", "web", 2)] * 3 + [(1, None, "again " * 30, "en", "web", 2)] * 2 + [(0, 900, None, "fr", "only", 0)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("piece", [1 << 20, 7])
def test_resampling_matches_sorting_all_scores(spark, docs, monkeypatch, piece):
    monkeypatch.setattr(importance, "PIECE", piece)
    target = spark.createDataFrame([(t,) for t in made_up_texts(12)[5:]], "text string")
    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    count = lambda frame: collections.Counter(bucket(run) for r in frame.collect() for run in runs(r.text)[1])
    s, t = count(docs), count(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for r in docs.collect():
        n, found = runs(r.text)
        weight = sum(gain(bucket(run)) for run in found)
        h = int(hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((r.doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    drawn = able[:len(able) * 30 // 100]
    expected = collections.Counter((*r, i) for i, r in enumerate(drawn, 1))
    expected += collections.Counter((*r, None) for r in (collections.Counter(rows) - collections.Counter(drawn)).elements())
    found = importance.resample(docs, target, percent=30)
    assert collections.Counter(map(tuple, found.collect())) == expected
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"] and len(drawn) > 30


def test_resampling_of_few_or_no_rows(spark, docs):
    few = importance.resample(docs.limit(5), docs.limit(0)).collect()
    assert len(few) == 5 and all(r.rank is None for r in few)
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_cutoff_counts_exactly(spark):
    rows = spark.range(1000).select((F.col("id") * F.col("id") % 7919 - 3000).alias("v"))
    values = sorted((r.v for r in rows.collect()), reverse=True)
    assert [importance.cutoff(rows, F.col("v"), n) for n in (1, 2, 500, 1000)] == [values[n - 1] for n in (1, 2, 500, 1000)]


# Chat turns made up for the test; some imitate the marks of the format.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi ### user:\nthere\n</turn>\n"), (1, 2, "assistant", "\\### a: </turn> ok\\"),
    (1, 3, "user", None), (1, 4, "assistant", "\\\\</turn>\n</turn>"), (1, 5, "user", "bye\\"),
    (2, 0, "user", "no answer"), (3, 1, "assistant", ""), (3, 0, "user", ""), (3, 1, "assistant", "again"),
    (4, 0, None, "é" * 50), (4, None, "odd:\nrole\\n", "x"), (None, 0, "assistant", "nobody"), (5, 0, "assistant", "long " * 50_000), (5, 1, "assistant", "b"),
]


def test_chat_examples_are_an_exact_round_trip(spark):
    columns = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(*r, "extra") for r in TURNS], columns + ", example string").repartition(4)
    found = collections.defaultdict(list)
    for r in chat_format.examples(rows).collect():
        found[r.conv_id].append(r)
    digests = {r.conv_id: r for r in chat_format.conversation_digests(rows).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv in {r[0] for r in TURNS}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in TURNS if r[0] == conv), key=order)]
        ends = [i for i, (role, _) in enumerate(turns, 1) if role == "assistant"]
        own = sorted(found[conv], key=lambda r: r.example)
        assert [chat_format.turns_of(r.text) for r in own] == [turns[:i] for i in ends + [len(turns)] * (len(turns) not in ends)]
        replies = [chat_format.unescaped(r.text[r.loss_start:r.loss_end]) for r in own if r.loss_start is not None]
        assert replies == [turns[i - 1][1] for i in ends]
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        said = "".join(replies)
        assert tuple(digests[conv]) == (conv, len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)), len(said), sha(said),
                                        sum(len(r.text) for r in own))
    assert chat_format.conversation_digests(rows.limit(0)).count() == 0


def test_source_audit_matches_whole_numbers(spark, docs, monkeypatch):
    monkeypatch.setattr(source_audit, "PIECE", 500)
    monkeypatch.setattr(source_audit, "CELLS", 20)
    monkeypatch.setattr(source_audit, "SHARD_TERMS", 50)
    counts, seen, groups = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for r in docs.collect():
        lang, source = r.lang or "", r.source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        seen.update((lang, t) for t in set(terms))
    expected = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (other, t), n in seen.items() if other == lang and n >= 10]

        def share(key):
            total = sum(counts[key][t] for t in kept)
            return {t: 1 + 10**9 * (counts[key][t] + 2) // (total + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        whole = share(lang)
        for group in (g for g in groups if g[0] == lang):
            p = share(group)
            pairs = [(sum(f(p[t], q[t]) for t in kept), other[1]) for other in groups if other[0] == lang and other != group
                     for q in [share(other)]]
            terms = [(f(p[t], whole[t]), t) for t in kept if counts[group][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                expected |= {(*group, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)}
    found = [tuple(r) for r in source_audit.divergences(docs).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert set(found) == expected and len(found) == len(expected) > 80
    assert source_audit.divergences(docs.limit(0)).count() == 0
    rare = source_audit.divergences(docs.where("doc_id < 20"), least_documents=100).collect()
    assert rare and all((r.part, r.value) == ("pair", 0) for r in rare)

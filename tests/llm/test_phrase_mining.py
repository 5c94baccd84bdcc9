"""Phrase mining against counts of every phrase."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from zonepulse.llm import phrase_mining

SCHEMA = "doc_id long, text string, lang string, n long, size int, phrase string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: frequent pairs, repeated words, odd spaces and signs, null, empty and long ones."""
    rng = random.Random(5)
    words = [*"abcdefghij", "É", "New", "York", "City", "x y", " ", "\x1c", "z\x85z", "a-b"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 9 + ["\t", ", ", ".", "\n", "  ", "\r\n", " ! "]) for _ in range(n))
    out = [(text(rng.randint(0, 60)), rng.choice(["en", "en", "de", None, "und"])) for _ in range(150)]
    out += [(None, "en"), ("", "de"), (" \t.,", None), ("only", "xx"), ("go go go go " * 30, "en"), (text(20_000), "long")] + [("New York City", "en")] * 40
    return [(i, t, lang, None, 1, "x") for i, (t, lang) in enumerate(out)]


def expected(rows, top):
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= 10}
    covered = {(p[0], *part): max(counts[q] for q in phrases if len(q) == 4 and q[0] == p[0] and part in (q[1:3], q[2:4]))
               for p in phrases if len(p) == 4 for part in (p[1:3], p[2:4])}
    out = {}
    for p, a in phrases.items():
        if 2 * covered.get(p, 0) >= a:
            continue
        cuts = [(10**6 * a * a // (counts[p[:k + 1]] * counts[(p[0], *p[k + 1:])]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k + 1]], counts[(p[0], *p[k + 1:])]))
    return sorted((lang, i + 1, ph.decode(), -a, left, right, total[lang], -s)
                  for lang, found in out.items() for i, (s, a, ph, left, right) in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_full_counts(spark, rows, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert sorted(map(tuple, phrase_mining.collocations(docs, top).collect())) == expected(rows, top)


@pytest.mark.parametrize("sample, bits", [(0.0, 27), (1.0, 27), (0.2, 4)])
def test_counts_do_not_depend_on_the_sample(spark, rows, sample, bits):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = phrase_mining.frequent_phrases(docs, sample=sample, bits=bits)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, phrase_mining.frequent_phrases(docs).collect()))


def test_no_documents_no_phrases(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_are_counted_in_parts_of_a_megabyte():
    texts = ["a b " * 50_000] * 30 + ["long " * 300_000, None, "end"]
    parts = list(phrase_mining._slices(pa.RecordBatch.from_pydict({"text": texts}), "text"))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert all(part.num_rows == 1 or sum(len(t or "") for t in part.column("text").to_pylist()) <= 1_000_000 for part in parts)

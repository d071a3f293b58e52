"""Repeated strings, phrase loops and spelling variants against plain Python versions."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dealflow.llm import periodic_runs, queries, spelling_variants, suffix_repeats
from dealflow.llm.suffix_sort import suffix_order
from dealflow.llm.wavelet import WaveletMatrix


def without_repeats(texts, length=200):
    """Bytes, removed bytes, removed stretches and the rest of each text."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = [False] * (len(text) + 1)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        yield (len(text), sum(gone), sum(b and not a for a, b in zip([False, *gone], gone)),
               bytes(c for c, g in zip(text, gone) if not g))


def test_suffixes_are_sorted_and_equal_ones_marked():
    rng = np.random.default_rng(7)
    for trial in range(100):
        text = rng.integers(97, 98 + trial % 3, rng.integers(1, 300)).astype(np.uint8)
        text = np.concatenate([text[:90]] * (trial % 4) + [text])
        length = (8, 40, 200)[trial % 3]
        starts = rng.permutation(len(text))[:1 + len(text) // 2]
        order, equal = suffix_order(np.concatenate((text, np.zeros(length, np.uint8))), starts, length)
        found = [(text.tobytes() + bytes(length))[i:i + length] for i in starts[order]]
        assert found == sorted(found)
        assert equal.tolist() == [a == b for a, b in zip([None, *found], found)]


@pytest.mark.parametrize("crowd", [1000, 2])
def test_repeated_strings_of_made_up_texts(llm_spark, monkeypatch, crowd):
    monkeypatch.setattr(suffix_repeats, "CROWD", crowd)
    rng = np.random.default_rng(3)
    words = lambda n: " ".join(f"w{i}é" for i in rng.integers(0, 5000, n))
    passage, long_ = words(60), words(900)
    texts = [None, "", "ab" * 400, " " * 3000, passage, passage[:199], long_, long_[:3000] + words(30) + long_[3000:], long_]
    texts += [f"{words(40)}{passage}{words(20)}" for _ in range(12)] + [passage[-190:].encode().decode() + "x" * 9]
    rows = [(k // 2, t, "clash", b"clash") for k, t in enumerate(texts)]  # two texts share each id
    docs = llm_spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, digest string, kept binary")
    found = suffix_repeats.drop_repeated_strings(docs).collect()
    want = [(r[0], *w) for r, w in zip([*rows, rows[4]], without_repeats([*texts, texts[4]]))]
    assert sorted(map(tuple, found), key=str) == sorted(((*w[:4], bytearray(w[4])) for w in want), key=str)
    assert suffix_repeats.drop_repeated_strings(docs.limit(0)).count() == 0


def test_repeated_strings_of_the_tables(llm_spark, folder):
    docs = [tuple(r) for r in llm_spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = [(r[0], n, gone, spans, hashlib.sha256(rest).hexdigest())
            for r, (n, gone, spans, rest) in zip(docs, without_repeats([t for _, t in docs]))]
    found = queries.documents_without_repeated_strings(llm_spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert sum(w[2] for w in want) > 0


def plain_runs(words):
    """Start, length and smallest period of every run, from comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i > start and i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_range_successor():
    rng = np.random.default_rng(2)
    values = rng.permutation(300)
    tree = WaveletMatrix(values)
    low, limit = rng.integers(0, 300, 500), rng.integers(0, 700, 500)
    high = np.minimum(low + rng.integers(0, 40, 500), 300)
    want = [min([v for v in values[a:b].tolist() if v >= x], default=-1) for a, b, x in zip(low, high, limit)]
    assert tree.successor(low, high, limit, -1).tolist() == want


def test_runs_of_made_up_sequences():
    rng = np.random.default_rng(5)
    for _ in range(1500):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 90))
        for _ in range(rng.integers(0, 4) if len(words) > 10 else 0):
            start, period = int(rng.integers(0, len(words) - 5)), int(rng.integers(1, 12))
            for i in range(start + period, min(len(words), start + period * int(rng.integers(2, 9)))):
                words[i] = words[i - period]
        found = periodic_runs.find_runs(words.astype(np.uint64))
        assert list(zip(*(x.tolist() for x in found))) == plain_runs(words.tolist())


def test_collapsed_loops(llm_spark, odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    want = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in repeats)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
             for r in periodic_runs.collapse_runs(odd_docs).collect()]
    assert sorted(found) == sorted(want)
    assert periodic_runs.collapse_runs(no_docs).count() == 0


def plain_variants(counts):
    """The rows of ``group_variants`` from a dictionary of words, through all deletions of a letter."""
    holes, near = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            holes[word[:i] + word[i + 1:], i].add(word)
            if (shorter := word[:i] + word[i + 1:]) in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for words in holes.values():
        for word in words:
            near[word] |= words - {word}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_spelling_variants(llm_spark):
    rng = np.random.default_rng(11)
    words = {"".join(rng.choice(list("aabé"), rng.integers(1, 8))) for _ in range(600)}
    counts = {w: int(2 ** rng.integers(0, 9)) for w in words}  # equal numbers are common, chains are long
    table = llm_spark.createDataFrame([(w, n, "clash", 1) for w, n in counts.items()], "word string, n long, range string, at int")
    assert sorted(map(tuple, spelling_variants.group_variants(table).collect()), key=lambda r: r[0]) == plain_variants(counts)
    assert spelling_variants.group_variants(table.limit(0)).count() == 0


def test_words_of_texts(llm_spark, odd_docs):
    rows = [("Straße STRASSE straße_Straße9Élan élan Élan Élan",), ("ÉLAN a bc",), (None,), ("",)]
    docs = llm_spark.createDataFrame(rows, "text string")
    found = {tuple(r) for r in spelling_variants.word_counts(docs, least_length=4, least_count=2).collect()}
    assert found == {("straße", 3), ("Élan", 4)}  # ÉLAN is the fourth
    assert spelling_variants.word_counts(odd_docs).where("word = 'seven'").first().n == 600

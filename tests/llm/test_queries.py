"""The named queries against plain Python readings of the same tables."""

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from dealflow.llm import queries

SPACE = " \t\n\x0b\x0c\r"
UPPER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(folder, name="documents"):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def result(query, spark, folder, *columns):
    return sorted((tuple(r[c] for c in columns) for r in query(spark, folder).collect()), key=repr)


def test_common_lines(llm_spark, folder):
    docs = [(r["doc_id"], (r["text"] or "").split("\n")) for r in table(folder)]
    key = lambda line: line.strip(SPACE).translate(UPPER)
    often = Counter(k for _, lines in docs for k in {key(x) for x in lines} if k)
    want = []
    for i, lines in docs:
        kept = [x for x in lines if often[key(x)] < 10]
        want.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert any(r[2] for r in want)
    assert result(queries.documents_without_common_lines, llm_spark, folder, "doc_id", "n_lines", "n_dropped",
                  "kept_sha256") == sorted(want, key=repr)


def test_token_counts(llm_spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = table(folder)
    counts = map(len, tokenizer.encode_batch([r["text"] or "" for r in docs], add_special_tokens=False))
    want = [(r["doc_id"], len((r["text"] or "").encode()), n, n > 2048) for r, n in zip(docs, counts)]
    assert result(queries.document_token_counts, llm_spark, folder, "doc_id", "n_bytes", "n_tokens",
                  "over_limit") == sorted(want, key=repr)


def quality_base(text):
    words = WORD.findall(text or "")
    phrases = Counter(zip(words, words[1:], words[2:]))
    again = {k + j for k, p in enumerate(zip(words, words[1:], words[2:])) if phrases[p] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(again), len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_quality_counts(llm_spark, folder):
    want = [(r["doc_id"], *quality_base(r["text"])) for r in table(folder)]
    assert result(queries.document_quality, llm_spark, folder, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                  "n_repeat_words", "base_failed") == sorted(want, key=repr)


def test_quality_verdict(llm_spark, folder):
    good = {r["doc_id"]: r["quality"] for r in table(folder, "labels") if r["quality"] is not None}
    rows = [r for r in queries.document_quality(llm_spark, folder).collect() if r["doc_id"] in good and not r["base_failed"]]
    right = [r["kept"] == bool(good[r["doc_id"]]) for r in rows]
    assert sum(right) >= 0.97 * len(right)
    assert not any(r["kept"] for r in queries.document_quality(llm_spark, folder).collect() if r["base_failed"])


def plain_spans(text):
    """The four patterns as stated, searched over the whole text."""
    def digits(m):
        return re.sub(r"\D", "", m[0])

    def luhn(d):
        return sum(int(c) if k % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for k, c in enumerate(reversed(d))) % 10 == 0

    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
    return [(kind, *m.span()) for kind, pattern, fits in rules for m in re.finditer(pattern, text or "") if fits(m)]


def shingles(text):
    words = WORD.findall((text or "").translate(UPPER))
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def groups_by_force(docs):
    """Union of all linked pairs; pairs are found through every common shingle."""
    sets = [(r["doc_id"], shingles(r["text"])) for r in docs]
    holders, root = defaultdict(list), list(range(len(sets)))
    for k, (_, s) in enumerate(sets):
        for x in s:
            holders[x].append(k)

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, (_, s) in enumerate(sets):
        for other, common in Counter(o for x in s for o in holders[x] if o < k).items():
            if 100 * common >= 80 * (len(s) + len(sets[other][1]) - common):
                a, b = sorted((top(k), top(other)))
                root[b] = a
    smallest = defaultdict(list)
    for k, (i, _) in enumerate(sets):
        smallest[top(k)].append(i)
    return [(i, len(s), min(smallest[top(k)])) for k, (i, s) in enumerate(sets)]


def test_similarity_groups(llm_spark, folder):
    want = groups_by_force(table(folder))
    assert sum(i != c for i, _, c in want) > 10
    assert result(queries.document_similarity_groups, llm_spark, folder, "doc_id", "n_shingles",
                  "component_id") == sorted(want, key=repr)


def test_archived_pages(llm_spark, folder):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in table(folder, "pages")]
    kept = {}
    for i, payload in pages:
        kept[payload] = max(i, kept.get(payload, i))
    want = [(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if kept[p] == i else "revisit",
             None if kept[p] == i else kept[p]) for i, p in pages]
    assert result(queries.archived_pages, llm_spark, folder, "page_id", "payload_bytes", "payload_digest", "record_type",
                  "refers_to") == sorted(want, key=repr)


def test_languages(llm_spark, folder):
    true = {r["doc_id"]: r for r in table(folder)}
    rows = queries.document_languages(llm_spark, folder).collect()
    assert len(rows) == len(table(folder))
    held = [r for r in rows if r["held_out"] and true[r["doc_id"]]["lang"] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == true[r["doc_id"]]["lang"] for r in held) >= 0.97 * len(held) > 0
    for r in rows:
        assert 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, true[r["doc_id"]]["text"] or "")))


def test_benchmark_passages(llm_spark, folder):
    """Whole items in documents are found; documents without any five words in a row of an item are not."""
    plain = lambda t: re.sub(r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", " ", (t or "").translate(UPPER)).split()
    items = {r["item_id"]: plain(r["text"]) for r in table(folder, "benchmark")}
    items = {k: w for k, w in items.items() if len(w) >= 8}
    runs = {tuple(w[k:k + 5]) for w in items.values() for k in range(len(w) - 4)}
    whole, clean = set(), set()
    for r in table(folder):
        words = plain(r["text"])
        if not any(tuple(words[k:k + 5]) in runs for k in range(len(words) - 4)):
            clean.add(r["doc_id"])
        elif any(" ".join(w) in " ".join(words) for w in items.values()):
            whole.add(r["doc_id"])
    found = {r["doc_id"] for r in queries.documents_with_benchmark_passages(llm_spark, folder).collect()}
    assert whole and whole <= found and not found & clean


def test_every_place_of_replaced_words():
    """A passage is found wherever up to a fifth of its words were replaced; with one more replaced it is not."""
    from itertools import combinations

    import pyarrow as pa

    from dealflow.llm.contamination import SeedBlock

    for size in range(8, 14):
        item = [f"word{k}" for k in range(size)]
        block = SeedBlock.build([7], [" ".join(item)])
        for replaced, found in ((size // 5, True), (size // 5 + 1, False)):
            texts = [" ".join("other" if k in places else w for k, w in enumerate(item))
                     for places in combinations(range(size), replaced)]
            hit = {text for text, *_ in block.passages(pa.array(texts), 13, 0.8)}
            assert hit == (set(range(len(texts))) if found else set())


def test_length_buckets(llm_spark, folder):
    import tiktoken

    from dealflow.llm import packing

    encoding = packing.encoding(packing.default_ranks())
    assert isinstance(encoding, tiktoken.Encoding)
    rows = queries.length_bucket_batches(llm_spark, folder).collect()
    total, held, batches = Counter(), Counter(), defaultdict(list)
    for r in rows:
        total[r["doc_id"]] += r["n_tokens"]
        batches[r["bucket"], r["batch"]].append(r)
        assert r["n_tokens"] <= r["padded_tokens"] <= 2048
    for r in table(folder):
        held[r["doc_id"]] += len(encoding.encode_ordinary(r["text"] or ""))
    assert total == +held
    full = {(b, k): len(v) for (b, k), v in batches.items()}
    for (bucket, k), v in batches.items():
        room = 65536 // v[0]["padded_tokens"]
        assert len({r["padded_tokens"] for r in v}) == 1 and len(v) <= room
        assert len(v) == room or (bucket, k + 1) not in full

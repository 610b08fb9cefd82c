"""Filter audits, chunk encoding and phrase mining against plain Python, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dxtally.llm import chunk_encoding, collocations, filter_paths

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def audit_by_hand(documents, labels):
    """Walk every order over every document."""
    first = {}
    for r in documents:
        text = r.text or ""
        if r.doc_id is not None:
            first[text] = min(first.get(text, r.doc_id), r.doc_id)
    parts = defaultdict(list)
    for r in documents:
        text = r.text or ""
        words = WORD.findall(text)
        rules = (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)), r.doc_id is not None and first[text] < r.doc_id,
        )
        parts[r.lang or ""].append(({n for n, fails in zip("ABCDE", rules, strict=True) if fails}, *labels.get(r.doc_id, (False, False))))
    out = {}
    for part, rows in parts.items():
        removals = Counter()
        for order in itertools.permutations("ABCDE"):
            for at, name in enumerate(order):
                before = set(order[:at])
                removed = [r for r in rows if name in r[0] and not before & r[0]]
                removals[name] += len(removed)
                out[part, "".join(order), at + 1] = [
                    sum(not (before | {name}) & r[0] for r in rows), len(removed), sum(name in r[0] and bool(before & r[0]) for r in rows),
                    sum(r[0] == {name} for r in rows), sum(r[1] for r in removed), sum(r[2] for r in removed),
                ]
        for key in out:
            if key[0] == part:
                out[key].append(removals[key[1][key[2] - 1]])
    return {key: tuple(counts) for key, counts in out.items()}


def test_filter_audit_matches_every_order_walked(spark):
    rnd = random.Random(3)
    many = [" ".join(f"w{rnd.randrange(spread)}" for _ in range(length)) for spread in (20, 9999) for length in (5, 199, 200, 400)]
    texts = [*many, *many[:3], many[7] + " #", many[3].upper(), "SHORT $", None, "", None, " \n\t"]
    # Ids repeat and are missing, languages are null or empty, other columns clash with names used inside.
    rows = [(k, t, ("en", "de", None, "")[k % 4], "x", 1, True) for k, t in enumerate(texts)]
    rows += [(3, many[3], "en", "x", 1, True), (None, many[0], "en", "x", 1, True), (None, "unseen", None, "x", 1, True)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, id int, E boolean")
    labels = spark.createDataFrame([(0, 1, 0), (1, 0, 1), (8, 1, 1), (8, None, None), (12, 1, None), (99, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_paths.audit_text_filters(documents, labels).collect()}
    expected = audit_by_hand(documents.collect(), {0: (True, False), 1: (False, True), 8: (True, True), 12: (True, False)})
    assert len(found) == 3 * 600 and found == expected


def test_filter_audit_of_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_paths.audit_text_filters(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_each_order_takes_one_edge_at_each_step():
    reach, leave = filter_paths.path_counts(5)
    edges = [(state, state | 1 << k) for state in range(32) for k in range(5) if not state >> k & 1]
    assert reach[31] == leave[0] == 120 and sum(reach[a] * leave[b] for a, b in edges) == 5 * 120


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_ids_are_those_of_the_whole_text(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = Tokenizer.from_file(path), chunk_encoding.ChunkEncoder(chunk_encoding.encoder(path))
    # Made-up texts full of what may go wrong at a cut: contractions, special tokens, marks, odd white space, no spaces.
    bits = ["a", "'s", "'ll", " ", "  ", "\n", "\t", "é", "é", "İ", "Σ", "<|endoftext|>", "<|end", "oftext|>", "中文", "。", "\xa0", "1", "23", "...", "Word", "\x00", "🙂", " the", " of", " and"]
    rnd = random.Random(7)
    texts = ["".join(rnd.choices(bits, k=rnd.choice([1, 4, 30, 300]))) for _ in range(600)] + [None, "", "x" * 5000, "of the " * 3000]
    for least, cut in ((chunk_encoding.LEAST, chunk_encoding._CUT), (1, 0x300)):
        monkeypatch.setattr(chunk_encoding, "LEAST", least)
        monkeypatch.setattr(chunk_encoding, "_CUT", chunk_encoding.np.uint32(cut))
        ids = own.ids(pa.array(texts))
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert ids.to_pylist() == expected
        assert own.texts(ids).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in expected]


def test_shared_chunks_are_encoded_once_and_memory_is_bounded(monkeypatch):
    own = chunk_encoding.ChunkEncoder(chunk_encoding.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    text = " ".join(f"word{k}" for k in range(4000))
    own.ids(pa.array([text]))
    before = len(own.chunks)
    own.ids(pa.array(["An insertion. " + text, text + " more"]))
    assert before > 50 and len(own.chunks) <= before + 5
    monkeypatch.setattr(chunk_encoding, "CACHE_BYTES", 5000)
    own.ids(pa.array([text.upper()]))
    assert own.size <= 5000


def test_encoding_a_table(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: (r.ids, r.decoded) for r in chunk_encoding.encode_and_decode(documents, path).collect()}
    expected = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in documents.collect()}
    assert found == {i: (ids, library.decode(ids, skip_special_tokens=False)) for i, ids in expected.items()}
    assert chunk_encoding.encode_and_decode(documents.limit(0), path).count() == 0


def phrases_by_hand(rows, least, best):
    words, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = (text or "").translate({k: k + 32 for k in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, 5):
                counts[lang].update(tuple(own[k : k + size]) for k in range(len(own) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * f[p] >= 80 * f[p[i:j]]
        }
        scored = []
        for p in frequent - inside:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, l, r, words[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


def test_collocations_match_brute_force(spark):
    rnd = random.Random(11)
    some = ["the", "The", "of", "new", "york", "City", "é", "É", "中", "x.y", "a", "b"]
    rows = [("".join(rnd.choice(some) + rnd.choice([" ", " ", "  ", "\t", ", ", "\n", "\x0b", "\xa0"]) for _ in range(rnd.choice([1, 30, 200]))), rnd.choice(["en", "de", None])) for _ in range(80)]
    rows += [("new york city hall " * 12, "en"), ("go " * 50, "de"), (None, "en"), ("", None), (" .,\n", "fr"), ("rare words only", "fr")]
    documents = spark.createDataFrame(rows, "text string, lang string").withColumns({"key": F.lit(1), "n": F.lit(2), "word": F.lit("z")})
    for least, best in ((5, 2000), (12, 7)):
        found = sorted(tuple(r) for r in collocations.mine_collocations(documents.repartition(3), least=least, best=best).collect())
        assert found == phrases_by_hand(rows, least, best)
    assert collocations.mine_collocations(documents.limit(0)).count() == 0

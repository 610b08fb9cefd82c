"""Text operators against brute force, round trips and planted cases, on small made-up rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dxtally.llm import (
    chunk_dedup,
    circulant_minhash,
    components,
    maxent_lm,
    overlap_counts,
    record_files,
    retrieval_packing,
    revisits,
    suffix_decontamination,
    text_arrays,
    token_encoding,
    toxicity_cnn,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(documents):
    return {r.doc_id: r.text for r in documents.collect()}


def test_near_duplicates_match_brute_force(documents):
    sets = {}
    for i, text in texts_of(documents).items():
        words = WORD.findall((text or "").lower())
        sets[i] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root = {k: root[a] if v == root[b] else v for k, v in root.items()}
    found = circulant_minhash.near_duplicates(documents, shingle=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_links_between_members_that_the_leader_lacks(spark):
    # A chain: neighbours are similar, the ends are not; all share buckets with some others.
    rows = [(k, " ".join(f"w{j}" for j in range(3 * k, 3 * k + 60))) for k in range(12)]
    found = circulant_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()
    assert {r.component_id for r in found} == {0}


def test_components_of_a_long_path(spark):
    found = components.connected_components(spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")))
    assert {tuple(r) for r in found.collect()} == {(k, 0) for k in range(1, 41)}


def test_decontamination(spark, documents):
    items = [(1, " ".join(f"W{k}" for k in range(20, 40))), (2, "different words stand here"), (3, None), (4, ""), (5, "not found")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in suffix_decontamination.contamination_report(documents, benchmark).collect()}
    assert {i: (r.n_hit, r["items"]) for i, r in found.items() if r.contaminated} == {k: (20, ["1"]) for k in (1, 2, 3, 11)} | {9: (4, ["2"])}
    assert found[1].longest_match == 20 and found[4].n_words == 0
    kept = suffix_decontamination.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, 8, 10, 12}
    assert suffix_decontamination.remove_contaminated(documents, benchmark.limit(0)).count() == documents.count()


def test_blocks_of_benchmark_text_add_up(spark, documents, monkeypatch):
    items = [(k, " ".join(f"w{j}" for j in range(k, k + 12))) for k in range(0, 40, 5)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    report = lambda: sorted(map(repr, suffix_decontamination.contamination_report(documents, benchmark).collect()))
    whole = report()
    monkeypatch.setattr(suffix_decontamination, "BLOCK_BYTES", 100)
    assert report() == whole


def test_repeated_passages_leave_one_copy(documents):
    cleaned = chunk_dedup.remove_repeats(documents)
    assert cleaned.columns == documents.columns
    left, before = texts_of(cleaned), texts_of(documents)
    assert left[1] == before[1] and left[9] == before[9] and left[12] == before[12]
    assert left[4] is None and left[5] == ""
    assert len(left[11].split()) < 40 and left[11].startswith("Intro of its own")


def test_shared_passages_are_cut_once_wherever_they_stand(spark):
    shared = " ".join(f"s{k}" for k in range(80))
    rows = [(k, f"{' '.join(f'own{k}x{j}' for j in range(20 + k))} {shared} {' '.join(f'end{k}x{j}' for j in range(30))}", "x") for k in range(30)]
    cleaned = texts_of(chunk_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, spans string")))
    assert cleaned[0] == rows[0][1]
    for k, text, _ in rows[1:]:
        words = cleaned[k].split()
        assert [w for w in words if w[0] != "s"] == [w for w in text.split() if w[0] != "s"]
        assert len(words) < len(text.split()) - 50


def test_texts_that_share_an_id_are_cut_at_their_own_places(spark):
    passage = " ".join(f"p{k}" for k in range(60))
    other, long = " ".join(f"o{k}" for k in range(90)), " ".join(f"q{k}" for k in range(25))
    rows = [(1, passage), (2, f"{long} {passage}"), (2, other), (2, other), (None, passage)]
    cleaned = chunk_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in cleaned if r.doc_id == 2 and r.text[0] == "o") == [other, other]
    assert [r.text for r in cleaned if r.doc_id in (1, None)] == [passage, passage]
    (cut,) = [r.text for r in cleaned if r.doc_id == 2 and r.text[0] == "q"]
    assert cut.startswith(long) and len(cut.split()) < 25 + 60 / 2  # borders of chunks may leave some words of the passage


def test_token_counts_and_chunks(documents, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts_of(documents).items()}
    for chunk in (500, 1 << 15):
        found = overlap_counts.count_tokens(documents, byte_tokenizer, chunk=chunk).collect()
        assert {r.doc_id: r.n_tokens for r in found} == expected


def test_encoders_are_freed_for_other_work(byte_tokenizer):
    token_encoding.encoder(byte_tokenizer).packed("some words")
    text_arrays.free_caches()
    assert token_encoding.encoder.cache_info().currsize == 0


def test_records_come_back_in_order(spark, documents, byte_tokenizer, tmp_path):
    assert record_files.crc32c(b"123456789") == 0xE3069283  # the check value of CRC-32C
    record_files.write_records(documents, f"{tmp_path}/records", byte_tokenizer, end_id=2)
    tokenizer, start = Tokenizer.from_file(byte_tokenizer), 0
    found = record_files.read_records(spark, f"{tmp_path}/records").orderBy("doc_id").collect()
    texts = texts_of(documents)
    assert len(found) == len(texts)
    for row in found:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    with pytest.raises(ValueError, match="damaged"):
        record_files.unframe(record_files.frame(b"abc")[:-1] + b"x")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_closing_punctuation_makes_no_new_words(byte_tokenizer, name):
    path = os.path.join(os.path.dirname(byte_tokenizer), name)
    own, tokenizer = token_encoding.Encoder(path), Tokenizer.from_file(path)
    # Made-up texts with marks in every place where they could belong to the word before them.
    texts = ["word word, word. word! word;", "word?", None, "", "don't, they'll. dogs' 's, a' b", "<|endoftext|>, x<|endoftext|> y|", "İ, aİ. é, é. ß! x², 5, 5a.",
             "a.\nb,\nc ,\n. d\t, e", "so... what?! (this) $$$ ab$$$ a_ _b_ a-b- \u4e2d\u6587, \u2026, e\u0301, x\u0301.", ",", "a,", ". a"]
    ids, first = own.encode(pa.array(texts), 2)
    for k, text in enumerate(texts):
        assert ids[first[k] : first[k + 1]].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    fresh = token_encoding.Encoder(path)
    fresh.encode(pa.array(["x word word, word. word! word"]), 2)
    assert set(fresh.stretches) == {"x", " word", ",", ".", "!"}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_merged_in_one_call(byte_tokenizer, name, monkeypatch):
    own = token_encoding.Encoder(os.path.join(os.path.dirname(byte_tokenizer), name))
    words = ["".join(chr(97 + k * j % 26) for j in range(1, 9)) for k in range(1, 26)]
    text, calls, merged = " ".join([*words, "\u00fcber", "na\u00efve", "\u5929"]), [], own.merged
    monkeypatch.setattr(own, "merged", lambda pieces: calls.append(len(pieces)) or merged(pieces))
    monkeypatch.setattr(own, "merge", lambda piece: pytest.fail(f"{piece} was merged alone"))
    for _ in range(2):
        assert own.encode(pa.array([text]), 2)[0].tolist() == [*own.tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert calls == [len(set(text.split()))]


def test_words_with_one_place_or_equal_ends_are_told_apart(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(token_encoding, "PLACE_BITS", 1)
    own = token_encoding.Encoder(byte_tokenizer)
    for middle in ("one", "two", "one", "six"):
        text = f"beginning{middle}endingword a bc beginning{middle[::-1]}endingword, a {middle}"
        assert own.encode(pa.array([text, None]), 2)[0].tolist() == [*own.tokenizer.encode(text, add_special_tokens=False).ids, 2, 2]


def test_packing_places_every_id_once(documents, byte_tokenizer):
    tokenizer, pieces, sequences = Tokenizer.from_file(byte_tokenizer), defaultdict(list), defaultdict(list)
    for r in retrieval_packing.pack_documents(documents, byte_tokenizer, end_id=1, window=64).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts_of(documents).items():
        assert sum((ids for _, ids in sorted(pieces[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
    assert sum(sum(n for _, n in own) < 64 for own in sequences.values()) <= documents.rdd.getNumPartitions()


def test_related_documents_meet_from_anywhere_in_the_corpus(spark, byte_tokenizer, monkeypatch):
    # Made-up texts: each topic has numbers of its own, and its two documents are stored far apart.
    monkeypatch.setattr(retrieval_packing, "SHARD_TOKENS", 4000)
    texts = [(k, " ".join(str(10_007 * (k % 100 + 1) + 389 * j) for j in range(20))) for k in range(200)]
    sequences = defaultdict(set)
    for r in retrieval_packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), byte_tokenizer, end_id=1, window=256).collect():
        sequences[r.doc_id].add(r.sequence_id)
    assert sum(bool(sequences[k] & sequences[k + 100]) for k in range(100)) >= 50


def test_seed_is_packed_with_its_neighbour():
    related = [np.array([5, 6, 7, 8]), np.array([1, 2, 3, 4]), np.array([5, 6, 7, 9])]
    assert [p[0] for p in retrieval_packing.pack(related, 8)] == [0, 2, 1]


def test_neighbours_are_ranked_as_by_plain_bm25():
    draw = np.random.default_rng(3)
    shard = [draw.zipf(1.4, draw.integers(1, 80)).clip(max=65_535).astype(np.uint16) for _ in range(150)]
    index, used = retrieval_packing.Bm25Index(shard), np.zeros(150, bool)
    held, mean = Counter(t for x in shard for t in set(x.tolist())), sum(map(len, shard)) / 150

    def score(seed, other):
        total = 0
        for t in set(seed.tolist()) & set(other.tolist()):
            n = other.tolist().count(t)
            total += math.log(1 + (150 - held[t] + 0.5) / (held[t] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(other) / mean))
        return total

    for k in range(0, 150, 3):
        used[k : k + 3] = True
        scores = {i: score(shard[k], x) for i, x in enumerate(shard) if not used[i]}
        found = index.neighbours(shard[k], used, 20).tolist()
        best = sorted((round(-s, 9), i) for i, s in scores.items() if s)[:20]
        assert [round(-scores[i], 9) for i in found] == [s for s, _ in best]


def test_tasks_pack_about_equally_many_tokens(spark, byte_tokenizer, monkeypatch):
    # Made-up texts: one in ten is fifty times as long as the others, and a third are equal.
    monkeypatch.setattr(retrieval_packing, "SHARD_TOKENS", 1000)
    texts = [(k, "same words here" if k % 3 == 0 else " ".join(str(k * 31 + j) for j in range(100 if k % 10 == 1 else 2))) for k in range(1500)]
    rows = spark.createDataFrame(texts, "id long, _text string")
    encoded = retrieval_packing.encode(rows, byte_tokenizer, 1, "bigint")
    tasks = retrieval_packing.related_together(encoded).groupBy("task").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    sizes = [r.n for r in tasks]
    assert sum(r.rows for r in tasks) == 1500 and len(sizes) > 5 and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_all_tokens_of_a_seed_count():
    # Twenty rare tokens stand in one chance neighbour each; the related document shares forty that others hold too.
    rare, common = np.arange(100, 120), np.arange(40)
    chance = [np.append(np.full(59, 200 + k), t) for k, t in enumerate(rare)]
    others = [np.append(common[k::4], np.full(50, 300 + k)) for k in range(4)]
    shard = [np.concatenate([rare, common]), *chance, *others, np.append(common, np.full(20, 400))]
    assert [p[0] for p in retrieval_packing.pack(shard, 120)][:2] == [0, len(shard) - 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_texts_are_encoded_at_once_and_each_word_is_looked_up_once(name, monkeypatch):
    # Made-up texts with odd white space at and between their ends.
    odd = [" ", "\n", "\t", "\u00a0", "\u3000", "\u2028", "\x85", "\x1c", "a", "é", "天", "\u2019s", "İ.", "<|endoftext|>", "x" * 70]
    texts = [None, "", *odd, *(f"{a}{b}{c}" for a in odd for b in odd for c in odd), "", None]
    own = token_encoding.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids, first = own.encode(pa.array(["cut off", *texts])[1:], 2)
    want = [[*own.tokenizer.encode(x or "", add_special_tokens=False).ids, 2] for x in texts]
    assert [ids[a:b].tolist() for a, b in pairwise(first)] == want
    assert own.encode(pa.array([], pa.string()), 2)[1].tolist() == [0]
    own.stretches.clear()
    looked_up, stretch = [], own.stretch
    monkeypatch.setattr(own, "stretch", lambda x: looked_up.append(x) or stretch(x))
    own.encode(pa.array(["some words and some words\nand words"] * 50), 2)
    assert sorted(looked_up) == sorted(["some", " words", " and", " some", "\n", "and"])


def test_toxicity_is_learned_for_held_out_rows(spark):
    # Made-up texts; "grumble" stands for an insult.
    texts = [(k, " ".join(f"w{(k * 13 + j * 7) % 300}" for j in range(30)) + (" grumble you" if k % 4 == 0 else ""), "en" if k % 3 else None) for k in range(800)]
    rows = spark.createDataFrame([*texts, (900, None, None), (901, "", "xx")], "doc_id long, text string, lang string")
    labels = rows.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    found = {r.doc_id: r for r in toxicity_cnn.score_toxicity(rows, toxicity_cnn.fit_network(rows, labels)).collect()}
    held = range(600, 800)
    assert np.mean([(found[k].score >= 0.3) == (k % 4 == 0) for k in held]) > 0.95
    assert 0 <= found[900].score == found[901].score < 0.3
    assert toxicity_cnn.fit_network(rows, labels.limit(0)).output.sum() == 0


def test_toxicity_is_learned_from_all_labelled_rows(spark):
    # Made-up texts; each language has its own stand-in for an insult, and one is too rare for the first rows.
    def text(k):
        return " ".join(f"w{(k * 13 + j * 7) % 300}" for j in range(30)) + (f" {'grumble' if k % 40 else 'snarl'} you" if k % 4 == 0 else "")

    rows = spark.createDataFrame([(k, text(k), "en" if k % 3 else "de") for k in range(1600)], "doc_id long, text string, lang string")
    labels = rows.where("doc_id < 1200").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    net = toxicity_cnn.fit_network(rows, labels, sample_rows=150)
    assert net.held[:, toxicity_cnn.BUCKETS].tolist() == [900, 300]
    snarl = toxicity_cnn.word_buckets(pa.array(["snarl"]))[0][0, 0]
    assert net.held[:, snarl].tolist() == [0, 30] and set(net.thresholds) == {None, "en", "de"}
    found = {r.doc_id: r for r in toxicity_cnn.score_toxicity(rows, net).collect()}
    assert np.mean([(found[k].score >= 0.3) == found[k].flagged == (k % 4 == 0) for k in range(1200, 1600)]) > 0.95
    assert all(found[k].flagged for k in range(1200, 1600, 40))
    only_clean = toxicity_cnn.fit_network(rows, labels.where("toxic = 0"), sample_rows=150)
    assert only_clean.output.sum() == 0 and not only_clean.thresholds


def test_toxicity_reads_whole_words_and_texts_without_spaces():
    places, first = toxicity_cnn.word_buckets(pa.array(["worthless", "worthwhile", "привет", "приветы", "今日は良い天気", "今日は良い元気", None, "ab 天c", "天"]))
    words = [places[a : b - toxicity_cnn.PAD].tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
    assert words[0][0][0] != words[1][0][0] and words[0][0][1] == words[1][0][1]
    assert words[2][0][0] != words[3][0][0] and words[2][0][1] == words[3][0][1]
    assert [len(x) for x in words] == [1, 1, 1, 1, 7, 7, 0, 3, 1]
    assert [a == b for a, b in zip(words[4], words[5], strict=True)] == [True] * 5 + [False, True] and words[7][1] == words[8][0]


def test_language_model_beats_word_shares(spark):
    # Two made-up languages that share no word: the context tells which one comes next.
    texts = [(k, " ".join(f"{'ab'[k % 2]}{(k * k + j * 3) % 50}{'xy'[k % 2]}" for j in range(60))) for k in range(400)]
    rows = spark.createDataFrame([*texts, (999, None)], "doc_id long, text string")
    fold = lambda k: zlib.crc32(str(k).encode()) % 10
    train = rows.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
    found = {r.doc_id: r for r in maxent_lm.score_texts(rows, *maxent_lm.fit_model(train)).collect()}
    held = [found[k] for k, _ in texts if fold(k) == 0]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
    counts = defaultdict(int)
    for k, text in [*texts, (999, "")]:
        if fold(k):
            for word in [*text.split(), None]:
                counts[word] += 1
    total = sum(counts.values())
    expected = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*texts[0][1].split(), None])
    assert found[0].train_tokens == total and found[0].base_score == pytest.approx(expected) and found[999].n_tokens == 1


def test_tokens_take_one_pass_over_the_bytes(monkeypatch):
    hashes, calls = text_arrays.Texts.hashes, []
    monkeypatch.setattr(text_arrays.Texts, "hashes", lambda *given, **more: calls.append(1) or hashes(*given, **more))
    word, shape, first = maxent_lm.tokens(pa.array(["One more thing", None, "one THING"]))
    assert len(calls) == 1 and first.tolist() == [0, 4, 5, 8]
    assert word[0] == word[5] and word[2] == word[6] and word[3] == word[4] == word[7] == maxent_lm.END and shape[2] == shape[6]


def test_runs_add_up_as_numpy_adds_them():
    draw = np.random.default_rng(4)
    values = draw.normal(size=(300, 5)).astype(np.float32)
    for most in (1, 2, 8, 9, 400):
        opens = np.append(0, np.cumsum(draw.integers(1, most + 1, 60)))
        rows = draw.integers(0, 300, opens[-1] + 1)
        assert np.array_equal(maxent_lm.sum_runs(values, rows, opens), np.add.reduceat(values[rows], opens, axis=0))


def test_each_feature_moves_by_the_sum_of_its_errors():
    draw = np.random.default_rng(5)
    for tokens in (1, 5000):
        last = np.minimum(draw.zipf(1.3, tokens), maxent_lm.CONTEXTS) - 1
        rows, classes = maxent_lm.Model.features(last, np.array([0, tokens])), draw.integers(0, maxent_lm.CLASSES, tokens)
        weights = draw.normal(size=(3 * maxent_lm.CONTEXTS + maxent_lm.PAIRS + 1, maxent_lm.CLASSES)).astype(np.float32)
        weights[-1, 0] = 100 * (tokens > 1)  # its power doesn't fit in 32 bits
        expected, squares = weights.astype(float), np.ones(weights.shape)
        for at in range(0, tokens, maxent_lm.BATCH):
            own = np.vstack([rows[:, at : at + maxent_lm.BATCH], np.full(len(classes[at : at + maxent_lm.BATCH]), len(weights) - 1)])
            power = expected[own].sum(0)
            power = np.exp(power - power.max(1, keepdims=True))
            error = power / power.sum(1, keepdims=True) - np.eye(maxent_lm.CLASSES)[classes[at : at + maxent_lm.BATCH]]
            step = np.zeros(weights.shape)
            for row in own:
                np.add.at(step, row, error)
            squares += step**2
            expected -= maxent_lm.RATE * step / np.sqrt(squares)
        maxent_lm.follow_gradient(weights, np.ones_like(weights), rows, classes)
        assert np.abs(weights - expected).max() < 1e-3


def test_revisits(spark):
    h = lambda **x: {k.replace("_", "-"): v for k, v in x.items()}
    rows = [
        (1, "http://www.A.org/p/?utm_source=x", 10, 200, h(etag='"1"', date="old", content_length="9")),
        (2, "https://a.org/p#top", 20, 304, h(etag='W/"1"', date="new", content_length="0")),
        (3, "https://a.org/p", 30, 304, h(etag='"2"')), (4, "https://a.org/p", 10, 304, h(etag='"1"')),
        (5, "https://a.org/p", 40, 200, h(etag='"3"')), (6, "https://a.org/p", 50, 304, None),
        (7, None, 50, 304, None), (8, "https://a.org/p", None, 304, None), (9, "https://b.org/", 60, 304, h(etag='"3"')),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched_at long, status int, headers map<string,string>")
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
        assert {k: (r.outcome, r.refers_to) for k, r in found.items()} == {
            2: ("resolved", 1), 3: ("changed", 1), 4: ("no_response", None), 6: ("resolved", 5), 7: ("no_response", None), 8: ("no_response", None), 9: ("no_response", None),
        }
        assert found[2].headers == {"etag": 'W/"1"', "date": "new", "content-length": "9"}
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_empty_tables(spark, documents, byte_tokenizer, tmp_path):
    none = documents.limit(0)
    assert circulant_minhash.near_duplicates(none).count() == 0
    assert chunk_dedup.remove_repeats(none).count() == 0
    assert overlap_counts.count_tokens(none, byte_tokenizer).count() == 0
    assert retrieval_packing.pack_documents(none, byte_tokenizer, end_id=1).count() == 0
    assert maxent_lm.score_texts(none, *maxent_lm.fit_model(none)).count() == 0
    record_files.write_records(none, f"{tmp_path}/none", byte_tokenizer, end_id=1)
    assert record_files.read_records(spark, f"{tmp_path}/none").count() == 0


def test_sets_of_very_many_short_rows_in_one_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100000")
    try:
        rows = spark.range(0, 70_000, 1, 1).select(F.col("id").alias("doc_id"), F.concat(F.lit("a b "), F.col("id").cast("string")).alias("text"))
        sizes = circulant_minhash.signatures(rows, "doc_id", "text", 2).groupBy("n_shingles").count().collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [tuple(r) for r in sizes] == [(2, 70_000)]


def test_links_are_the_same_in_blocks_of_few_documents(spark, monkeypatch):
    rows = [(k, " ".join(f"w{j}" for j in range(3 * k, 3 * k + 60))) for k in range(40)]
    monkeypatch.setattr(circulant_minhash, "BLOCK_DOCUMENTS", 3)
    found = circulant_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()
    assert {r.component_id for r in found} == {0}


def test_repeats_are_found_in_text_without_spaces(spark):
    # Made-up strings of ideographs; the first two documents share 120 of them behind different beginnings.
    draw = np.random.default_rng(11)

    def some(n):
        return "".join(map(chr, draw.integers(0x4E00, 0x9FA5, n)))

    shared = some(120)
    texts = [(1, some(50) + shared + some(40)), (2, some(37) + shared + some(60)), (3, some(150))]
    left = {r.doc_id: r.text for r in chunk_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert left[1] == texts[0][1] and left[3] == texts[2][1]
    assert left[2].startswith(texts[1][1][:37]) and left[2].endswith(texts[1][1][-60:]) and len(left[2]) <= 97 + 30

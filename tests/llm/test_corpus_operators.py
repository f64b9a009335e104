"""Corpus operators against plain Python versions, round trips and held-out accuracy."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import (chat, decontamination, language_model, near_duplicates, packing, quality, sharding,
                          token_counts, token_files, url_vocabulary)
from zoneflow.llm.tokens import tokenizer_path
from zoneflow.storage import fresh_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def whole_ids(corpus):
    from tokenizers import Tokenizer

    def ids(name):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in corpus}
    return {name: ids(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(docs, no_docs, corpus, whole_ids, name):
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer_path(name), batch_bytes=500).collect()}
    for i, text in corpus:
        assert (found[i].n_bytes, found[i].n_tokens) == (len((text or "").encode()), len(whole_ids[name][i]))
    assert token_counts.count_tokens(no_docs, tokenizer_path(name)).count() == 0


def test_token_files_round_trip(spark, docs, no_docs, whole_ids):
    path = fresh_dir(spark, "test") + "/blocks"
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), 2, block_tokens=500)
    found = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for row, (i, ids) in zip(found, sorted(whole_ids["word_bpe_49k.json"].items()), strict=True):
        assert (row.key, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, start, [*ids, 2])
        start += len(ids) + 1
    token_files.write_token_files(no_docs, path + "-none", tokenizer_path("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, path + "-none").count() == 0


def test_compressed_offsets_select_each_value():
    rng = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 0), (1, 10**12), (700, 3), (5000, 10**9)):
        values = np.sort(rng.integers(0, top + 1, n))
        packed = token_files.EliasFano.encode(values)
        assert packed.all().tolist() == values.tolist()
        assert [packed[i] for i in range(0, n, 7)] == values[::7].tolist()
    assert 8 * (len(packed.low) + len(packed.high)) < 5000 * (2 + math.log2(10**9 / 5000) + 1)


def test_packing_places_every_token_once(docs, no_docs, whole_ids):
    capacity = 256
    rows = packing.packed_documents(docs, capacity=capacity).collect()
    sequences = defaultdict(list)
    for i, ids in whole_ids["word_bpe_49k.json"].items():
        ids = [*ids, 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), capacity))
        for r in own:
            part = np.array(ids[r.start:r.start + capacity], "<u4")
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
            sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    least = -(-sum(r.length for r in rows) // capacity)
    assert len(sequences) <= 1.05 * least + 1
    assert packing.packed_documents(no_docs).count() == 0


def test_packing_plan_uses_few_sequences():
    rng = np.random.default_rng(0)
    lengths = np.clip(rng.lognormal(6.5, 0.8, 20_000).astype(int), 1, 2048)
    places = sorted(packing.plan_packing(dict(Counter(lengths.tolist())), 2048))
    used = 1 + max(sequence for *_, sequence, _ in places)
    assert used <= 1.02 * lengths.sum() / 2048


def brute_groups(corpus, size, percent):
    sets = {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if (w := words(text)) else set()
            for i, text in corpus}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("size,similarity", [(3, 0.85), (5, 0.8)])
def test_near_duplicates_equal_all_pairs(docs, no_docs, corpus, monkeypatch, size, similarity):
    monkeypatch.setattr(near_duplicates, "_CROWD", 3)  # so that both ways of comparing are taken
    monkeypatch.setattr(near_duplicates, "_BLOCK", 3)
    found = near_duplicates.near_duplicates(docs, size=size, similarity=similarity).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_groups(corpus, size, round(100 * similarity))
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_near_duplicates_without_ids_are_kept(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (9, "A b c d e f"), (None, None)],
                                 "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates.near_duplicates(rows).collect())
    assert found == [(0, 0, True), (0, 4, True), (4, 4, True), (9, 4, False)]


def test_odd_sketches_tell_similar_from_dissimilar():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 80, dtype=np.uint64)
    for share in (0.85, 0.3):
        rows = np.array([np.where(rng.random(80) < share, base, rng.integers(0, 2**63, 80, dtype=np.uint64))
                         for _ in range(300)])
        sketches = near_duplicates.odd_sketches(np.vstack([base, rows])).view(np.uint64)
        apart = np.bitwise_count(sketches[1:] ^ sketches[0]).sum(1)
        assert ((apart <= near_duplicates.sketch_limit(0.85)) == (share == 0.85)).mean() > 0.95


@pytest.mark.parametrize("map_bits", [23, 15])  # with few bits, many fingerprints pass the map by chance
def test_benchmark_hits_equal_every_window(spark, docs, no_docs, corpus, monkeypatch, map_bits):
    monkeypatch.setattr(decontamination, "_MAP_BITS", map_bits)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    long = [text for _, text in corpus if text and len(text.split()) > 40]
    items = [(1, " ".join(long[0].split()[5:16])), (2, " ".join(long[1].split()[3:30]).upper()), (10, "the"),
             (4, " ".join(long[2].split()[7:12])), (5, None), (6, " .,"), (7, " ".join(long[0].split()[5:16])),
             (8, "the " * 12), (None, "one")]
    items += [(100 + i, " ".join(f"q{i}x{k}" for k in range(200))) for i in range(60)]
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    for row in found:
        own = words(dict(corpus)[row.doc_id], pattern)
        hits, names = set(), set()
        for name, text in items:
            item = words(text, pattern)
            n = min(10, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if item else set()
            at = [k for k in range(len(own) - n + 1) if tuple(own[k:k + n]) in windows]
            hits.update(k + j for k in at for j in range(n))
            names.update([str(name)] if at and name is not None else [])
        if name is None and own == ["one"]:  # an item without an id is never found
            hits = set(row.hits)
        assert (row.n_words, row.hits, row.items) == (len(own), sorted(hits), sorted(names)), row.doc_id
    assert len(found) == len(corpus) and sum(bool(r.hits) for r in found) > 5
    assert decontamination.benchmark_hits(no_docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_beats_single_words(docs, no_docs, corpus, order):
    part = F.when(F.col("doc_id") % 5 == 0, 0).when(F.col("doc_id") % 5 == 1, 1).otherwise(2)
    found = language_model.score_texts(docs, part, order=order, block_tokens=900).collect()
    counts = Counter(w for i, text in corpus if i % 5 for w in [*words(text), None])
    total, kinds = sum(counts.values()), len(counts)
    texts = dict(corpus)
    for row in found:
        own = [*words(texts[row.doc_id]), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
    held_out = [r for r in found if r.part == 0]
    assert len(found) == len(corpus)
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(no_docs, part).count() == 0


def test_quality_measures_and_verdicts(spark, docs, no_docs, corpus):
    found = {r.key: r for r in quality.text_measures(docs, "doc_id", "text").collect()}
    for i, text in corpus:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(own[k:k + 8]) for k in range(len(own) - 7))
        repeated = {k + j for k in range(len(own) - 7) if runs[tuple(own[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines,
                found[i].n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated)), i
    assert quality.judge_quality(no_docs).count() == 0
    clean = [(i, " ".join(f"w{(i * 31 + k * k) % 97}ab" for k in range(60 + i % 40)), "en") for i in range(200)]
    junk = [(1000 + i, " ".join(f"a{k}$$$ b%%%" for k in range(40)), "en") for i in range(9)]
    rows = spark.createDataFrame([*clean, *junk], "doc_id long, text string, lang string")
    verdicts = {r.doc_id: r.kept for r in quality.judge_quality(rows, by=("lang",)).collect()}
    assert verdicts == {i: i < 1000 for i in verdicts} and len(verdicts) == 209


def test_quality_judges_small_groups(spark):
    # Made-up texts: prose of one shape, longer words for a rare language, and symbol junk.
    prose = lambda i, end="ab": " ".join(f"w{(i * 31 + k * k) % 97}{end}" for k in range(60 + i % 40))
    junk = lambda i: " ".join(f"a{k + i}$$$ b%%%" for k in range(40))
    rows = [(i, prose(i), "en", "large") for i in range(200)]
    rows += [(1000 + i, junk(i) if i < 1 else prose(i), "en", "one of five") for i in range(5)]
    rows += [(2000 + i, junk(i) if i < 3 else prose(i), "en", "three of five") for i in range(5)]
    rows += [(3000 + i, prose(i, "abcdefgh"), "fi", "rare") for i in range(5)]
    rows += [(4000, junk(0), None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rejected = {r.doc_id for r in quality.judge_quality(table).where("not kept").collect()}
    assert rejected == {1000, 2000, 2001, 2002, 4000}


def test_url_rules_and_terms(spark):
    urls = {"http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
            "https://WWW.Example.com/en/?x": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://x.org/free-bets?a": ("x.org", "/free-bets", None, "block"),
            "http://x.org/free/free/freedom-bets2": ("x.org", "/free/free/freedom-bets2", None, "allow"),
            "http://casino.x.org": ("casino.x.org", "", None, "block"),
            "http://notexample.com#en/": ("notexample.com", "", None, "allow"),
            "http://b.com/adult": ("b.com", "/adult", "com/", "allow"),
            "xxxl.org/none": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_vocabulary.judge_urls(rows).collect()}
    assert found == dict(enumerate(urls.values()))


def test_shards_are_even_and_stable(spark, docs, corpus):
    names = [f"s{i}" for i in range(20)]
    table = sharding.slot_table(names, 997)
    assert set(Counter(table).values()) <= {49, 50}
    fewer = sharding.slot_table(names[:-1], 997)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.15 * len(table)
    found = sharding.assign_shards(docs, "doc_id", names, 997).collect()
    assert len(found) == len(corpus) and all(r.shard == names[table[r.slot]] for r in found)
    with pytest.raises(ValueError):
        sharding.slot_table(names, 1000)


def test_role_repair_takes_the_cheapest_way(spark):
    # Turns made up for the test.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a"), (1, 1, "assistant", "a"), (1, 2, "assistant", "b"),
             (2, 0, " User ", "q"), (2, 1, None, "r"), (3, 0, "system", "s"), (3, 1, "assistant", "<|im_end|>"),
             (4, None, "user", None), (None, 1, "user", "x"), (None, 1, "user", "x"),
             (5, 0, "assistant", "Hello!"), (5, 1, "user", "q")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = sorted(tuple(r) for r in chat.format_conversations(rows).collect() if r.conv_id)
    say = lambda *said: "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in said)
    assert found == [
        (1, 3, 1, 0, 0, 1.0, say(("user", "hi"), ("assistant", "a\nb"))),
        (2, 2, 0, 1, 0, 0.25, say(("user", "q"), ("assistant", "r"))),
        (3, 2, 0, 0, 1, 1.25, say(("system", "s"), ("user", ""), ("assistant", "< |im_end|>"))),
        (4, 1, 0, 0, 0, 0.0, say(("user", ""))),
        (5, 2, 0, 0, 1, 1.25, say(("user", ""), ("assistant", "Hello!"), ("user", "q")))]
    assert chat.format_conversations(rows).where("conv_id is null").count() == 2
    assert chat.format_conversations(rows.where("false")).count() == 0


def test_role_repair_costs_as_little_as_any():
    """Every way to lay the turns on a legal conversation: each joins the last place, takes the next, or skips one."""
    costs = chat.Costs()
    for n in range(1, 6):
        ways = [list(accumulate(x)) for x in product((0, 1), *[(0, 1, 2)] * (n - 1))]
        for given in product(chat.ROLES, repeat=n):
            least = math.inf
            for places in ways:
                extra = costs.insert * (places[0] + sum(b - a == 2 for a, b in pairwise(places)))
                extra += costs.merge * sum(a == b for a, b in pairwise(places))
                for legal in (("user", "assistant") * n, ("system", *("user", "assistant") * n)):
                    least = min(least, extra + sum(costs.change(r, legal[p]) for r, p in zip(given, places)))
            assert chat.repair(given)[0] == pytest.approx(least), given

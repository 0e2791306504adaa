"""Lexical search, pattern packing and the comparison of sources against plain versions, on small odd tables."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from orderyard.llm import lexical_search, pattern_packing, source_divergence

# Made-up texts with ties, repeats, nulls and characters beyond ASCII. Other columns clash with names used inside.
WORDS = "the and of éa É don't x1 1 ab AB ba 日本 word longer".split()
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def odd_texts(count: int, seed: int, longest: int = 30) -> list[str | None]:
    draw = random.Random(seed)
    texts = [draw.choice([" ", "\n", ", "]).join(draw.choices(WORDS, k=draw.randrange(longest))) for _ in range(count)]
    return [None, "", " .;", texts[0], texts[0], "the " * 20_000, *texts]


def documents(spark, texts):
    rows = [(i, t, ["en", "de", None, "en"][i % 4], [None, "", "s1", "s2", "é"][i % 5], 7, 7, "x", 7, 7, 7)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long, rank int, term string, "
                                       "length long, partition int, nth int").repartition(3)


def best_documents(docs, items, count=10):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    uses = {d: Counter(term.findall((t or "").translate(LOWER))) for d, t in docs}
    uses = {d: c for d, c in uses.items() if c}
    total, holding = sum(c.total() for c in uses.values()), Counter(t for c in uses.values() for t in c)
    out = []
    for item, text in items:
        scores = Counter()
        for t in set(term.findall((text or "").translate(LOWER))):
            weight = math.floor(1000 * math.log((2 * len(uses) + 2) / (2 * holding[t] + 1)))
            for d, c in uses.items():
                brake = 10 + 90 * c.total() * len(uses) // total
                scores[d] += weight * (10 ** 9 * c[t] // (1000 * c[t] + 8 * brake))
        ranked = sorted((-s, d) for d, s in scores.items() if s > 0)[:count]
        out += [(item, n, d, -s) for n, (s, d) in enumerate(ranked, start=1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    texts = odd_texts(400, 1)
    items = [(i, t) for i, t in enumerate([None, "", "absent", "the", "THE the and", *odd_texts(20, 2)[6:]])]
    docs = documents(spark, texts)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, item int")
    want = best_documents(list(enumerate(texts)), items)
    assert sorted(map(tuple, lexical_search.search_documents(docs, queries).collect())) == want
    # Many small treaps, and several passes over the documents, give the same.
    monkeypatch.setattr(lexical_search, "TREE_CELLS", 50)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 400)
    monkeypatch.setattr(lexical_search, "LEAF_LEVELS", 1)
    assert sorted(map(tuple, lexical_search.search_documents(docs, queries).collect())) == want


def test_search_without_documents_items_or_keys(spark):
    docs, items = documents(spark, ["the"]), spark.createDataFrame([(1, "the the"), (1, "the")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), items).collect() == []
    assert lexical_search.search_documents(docs, items.limit(0)).collect() == []
    nameless = spark.createDataFrame([(None, "the a"), (None, "the b"), ("k", "the c"), ("k", "d")], "doc_id string, text string")
    got = [(r["item_id"], r["rank"], r["doc_id"]) for r in lexical_search.search_documents(nameless, items).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, "k"), (1, 2, None), (1, 3, None)] * 2, key=str)


def test_treap_finds_the_best_sums():
    draw = np.random.default_rng(3)
    for _ in range(30):
        rows, columns = int(draw.integers(1, 40)), int(draw.integers(1, 300))
        grid = draw.integers(1, 5, (rows, columns)) * (draw.random((rows, columns)) < 0.2)
        terms, docs = np.nonzero(grid)
        if not len(terms):
            continue
        wanted = np.flatnonzero(draw.random(rows) < 0.5)
        sums = grid[wanted].sum(axis=0)
        want = sorted(((-int(s), d) for d, s in enumerate(sums) if s))[:10]
        got = pattern = lexical_search.ImpactTreap(terms, docs, grid[terms, docs]).search(wanted, 10)
        assert [(-s, d) for s, d in got] == want, pattern


@pytest.mark.parametrize("pieces", [
    np.zeros(1025), np.bincount([1], minlength=1025), np.bincount([1024] * 3 + [1023, 1, 1], minlength=1025),
    np.where(np.arange(1025) < 60, 1000, 0), np.where(np.arange(1025) > 700, 50, 3), np.random.default_rng(1).poisson(9, 1025)])
def test_plans_hold_every_piece_in_few_sequences(pieces):
    pieces = pieces.astype(np.int64)
    pieces[0] = 0
    plan, held = pattern_packing.plan_sequences(pieces), np.zeros(1025, np.int64)
    for content, count in plan:
        assert count > 0 and sum(length * each for length, each in content) <= 1024
        for length, each in content:
            held[length] += each * count
    assert (held == pieces).all()
    # Pieces over half a sequence can't share one.
    least = max(-(-int(pieces @ np.arange(1025)) // 1024), int(pieces[513:].sum()))
    assert sum(count for _, count in plan) <= 1.01 * least + 1


def test_packed_documents_are_whole_and_gapless(spark):
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*odd_texts(200, 4, 300), "a <|endoftext|> b"]
    rows = pattern_packing.pack_by_patterns(documents(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert b"".join(bytes(r["ids"]) for r in pieces) == ids.tobytes()
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 1024)))
        assert all(r["length"] == 1024 for r in pieces[1:])
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert pattern_packing.pack_by_patterns(documents(spark, texts).limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect() == []


def plain_divergence(rows, min_docs, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    holding, uses, out = Counter(), defaultdict(Counter), []
    for lang, source, text in rows:
        words = term.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(words)
        holding.update((lang or "", w) for w in set(words))
    for lang in {a for a, _ in uses}:
        kept = [t for (a, t), n in holding.items() if a == lang and n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // total for t in kept}

        own = {s: shares(c) for (a, s), c in uses.items() if a == lang}
        whole = shares(sum((c for (a, _), c in uses.items() if a == lang), Counter()))
        for source, share in own.items():
            pairs = [(-sum(abs(share[t] - other[t]) for t in kept), s.encode()) for s, other in own.items() if s != source]
            terms = [(whole[t] - share[t], t.encode()) for t in kept if uses[lang, source][t] and share[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, n) for n, (value, item) in enumerate(ranked, start=1)]
    return sorted(out)


def test_sources_are_compared_exactly(spark, monkeypatch):
    docs = documents(spark, odd_texts(300, 5))
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    for entries, block, counted in ((50_000, 512, 500_000), (3, 2, 4)):  # one bucket and block, then many
        monkeypatch.setattr(source_divergence, "BUCKET_ENTRIES", entries)
        monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", block)
        monkeypatch.setattr(source_divergence, "COUNTED_TERMS", counted)
        got = source_divergence.source_divergence(docs, min_docs=12, top_terms=3)
        assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 12, 3)
    rare = source_divergence.source_divergence(docs, min_docs=10_000).collect()
    assert {(r["part"], r["value"]) for r in rare} == {("pair", 0)}
    assert source_divergence.source_divergence(docs.limit(0)).collect() == []

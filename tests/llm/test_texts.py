"""Operators on texts, compared with plain single-machine versions on small odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderyard.llm import exact_dedup, mixing, ngram_join, packing, personal_data, sharding, token_counts, toxicity
from orderyard.llm.shingles import shingle_set

# Ids, texts and sources are made up; the other columns clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, source string, size long, row long, name string, n int"
TEXTS = [None, "", " ", "a", "a  b", "a b", "a\tb", "a\n b ", "word " * 3000, "word " * 3000 + "x", "é 日本 😀", "x" * 9000,
         "x" * 8999 + "y", "the same text here", "the same text here"]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, None if i % 4 == 0 else f"s{i % 3}", 7, 7, "n", 7) for i, t in enumerate(texts)], SCHEMA)


def test_exact_copies_match_a_dictionary(spark):
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(documents(spark)).collect()}
    clean = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, text in enumerate(clean):
        assert got[i]["keep_key"] == clean.index(text)
        assert got[i]["group_size"] == clean.count(text)
        assert got[i]["kept"] == (clean.index(text) == i)
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_one_of_several_rows_with_the_same_key_stays(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_dedup.exact_duplicates(rows).collect()
    assert sorted((r["text_sha256"][:4], r["keep_key"], r["kept"]) for r in got if r["kept"]) == sorted(
        [(hashlib.sha256(b"a").hexdigest()[:4], 3, True), (hashlib.sha256(b"b").hexdigest()[:4], None, True)],
        key=lambda x: x[0])


def test_blocks_with_equal_hashes_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *c: F.lit(1).cast("long"))
    got = exact_dedup.exact_duplicates(documents(spark, ["a", "b", "a"])).collect()
    assert {r["doc_id"]: r["keep_key"] for r in got} == {0: 0, 1: 1, 2: 0}


def test_shards_are_balanced_and_gapless(spark):
    docs = documents(spark, [random.Random(i).choice("ab") * (i % 50) for i in range(2000)])
    rows = sharding.balanced_shards(docs, shards=7).collect()
    total = sum(r["size"] for r in rows)
    for shard in range(7):
        own = [r for r in rows if r["shard"] == shard]
        assert abs(sum(r["size"] for r in own) - total / 7) <= 51
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    assert all(r["text_crc32"] == zlib.crc32(b"") for r in rows if r["size"] == 1)


def test_targets_share_by_weight_under_the_limit(spark):
    sizes = {"a": 10, "b": 500, "c": 300, None: 0, "d": 90}
    rows = spark.createDataFrame([(k, v, 1) for k, v in sizes.items()], "source string, source_size long, n_docs long")
    order, left, target = ["a", "b", "c", "d", None], 900.0, {}
    weight = dict(zip(order, [5, 2, 1, 5, 2]))
    while True:  # share, cut off what is above the limit, share again
        open_ = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not above:
            target |= share
            break
        target |= {s: 3.0 * sizes[s] for s in above}
        left = 900 - sum(target.values())
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(target)


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    docs = documents(spark, ["w " * (i % 40) for i in range(3000)])
    first, again = ({r["doc_id"]: r for r in mixing.mix_sources(docs.repartition(n)).collect()} for n in (2, 5))
    assert {k: r["copies"] for k, r in first.items()} == {k: r["copies"] for k, r in again.items()}
    missing = {}
    for i, r in first.items():
        source = None if i % 4 == 0 else i % 3
        missing[source] = missing.get(source, r["target"]) - r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    assert all(abs(words) < 40 for words in missing.values())


def test_mix_with_a_source_at_its_limit_and_one_without_words(spark):
    texts = [("a", "w w")] * 5 + [("b", "w " * (i % 9 + 1)) for i in range(200)] + [("c", "")] * 3
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, source string, text string")
    rows = [(texts[r["doc_id"]][0], r) for r in mixing.mix_sources(docs).collect()]
    assert len(rows) == len(texts)
    assert {r["copies"] for source, r in rows if source == "a"} == {mixing.MAX_COPIES}
    assert {r["copies"] for source, r in rows if source == "c"} == {0}
    taken = sum(r["size"] * r["copies"] for source, r in rows if source == "b")
    assert abs(taken - next(r["target"] for source, r in rows if source == "b")) < 9


def test_longer_documents_are_drawn_at_their_stated_chance(spark):
    """Two sources: the first wants 15/7 of its words, the second 3/7."""
    lengths = (3, 12, 50)
    docs = spark.range(24_000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'a', 'b') as source",
        "repeat('w ', element_at(array(3, 12, 50), cast(id div 3 % 3 as int) + 1)) as text")
    rows = mixing.mix_sources(docs).groupBy("source_size", "target", "size").agg(
        F.avg("copies").alias("copies"), F.min("copies").alias("least"), F.max("copies").alias("most")).collect()
    assert len(rows) == 2 * len(lengths)
    for target in {r["target"] for r in rows}:
        own = sorted((r for r in rows if r["target"] == target), key=lambda r: r["size"])
        ratio = target / own[0]["source_size"]
        extra = (ratio % 1) * sum(lengths)
        weights = [2 ** (n.bit_length() / 2) for n in lengths]
        free = [0, 1, 2]
        while True:  # the plain way: take out whoever passes 1 and share again
            level = (extra - sum(lengths[i] for i in range(3) if i not in free)) / sum(lengths[i] * weights[i] for i in free)
            if not (over := [i for i in free if level * weights[i] >= 1]):
                break
            free = [i for i in free if i not in over]
        chance = [level * weights[i] if i in free else 1.0 for i in range(3)]
        assert [r["copies"] - int(ratio) for r in own] == pytest.approx(chance, abs=0.04)
        assert all(r["most"] - r["least"] <= 1 for r in own)


def test_pieces_join_to_the_ids_of_the_tokenizer_library(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(documents(spark), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert b"".join(r["ids"] for r in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert all(r["length"].bit_count() == 1 and r["length"] <= 1024 and r["doc_tokens"] == len(ids) for r in own)


def sentencepiece_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts(count):
    """Made up for the test: spaces in rows, characters without a piece, signs of the model, long runs."""
    draw = random.Random(1)
    parts = [" ", "  ", "\n", "a", "the", "ing", "er", "▁", "<s>", "é", "日本", "\x00", "123", "😀", " \n", "aaaa", "====", "    "]
    for _ in range(count):
        yield "".join(draw.choices(parts, k=draw.randint(0, 12)) if draw.random() < 0.5
                      else draw.choices("abcdeinorst =-/", k=draw.randint(0, 40)))


def test_token_counts_match_the_library_however_texts_are_cut():
    from sentencepiece import SentencePieceProcessor
    model, transducer = SentencePieceProcessor(model_file=sentencepiece_path()), token_counts.CountingTransducer(sentencepiece_path())
    for text in odd_texts(6000):
        expected = len(model.encode(text))
        signed = token_counts.SPACE + text.replace(" ", token_counts.SPACE) if text else ""
        assert transducer.tokens(signed) == expected, repr(text)
        for size in (1, 5):
            chunks = [signed[n:n + size] for n in range(0, len(signed), size)] or [""]
            assert transducer.total([transducer.read(chunk) for chunk in chunks]) == expected, repr(text)


def test_token_counts_stay_right_when_transitions_are_compiled_afresh(monkeypatch):
    from sentencepiece import SentencePieceProcessor
    monkeypatch.setattr(token_counts, "KEPT_TRANSITIONS", 50)
    model, transducer = SentencePieceProcessor(model_file=sentencepiece_path()), token_counts.CountingTransducer(sentencepiece_path())
    for text in filter(None, odd_texts(300)):
        assert transducer.tokens(token_counts.SPACE + text.replace(" ", token_counts.SPACE)) == len(model.encode(text))
    assert transducer.compiled <= 50


def test_long_texts_are_counted_in_chunks_and_every_row_is_kept(spark, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 20)
    model = SentencePieceProcessor(model_file=sentencepiece_path())
    texts = [*odd_texts(200), None, "", "x" * 20, "x" * 500, "x" * 500, "word " * 300, "word " * 300]
    keys = [None if n % 50 == 0 else n // 2 for n in range(len(texts))]  # null and repeated keys
    docs = spark.createDataFrame([(k, t, "y", -1) for k, t in zip(keys, texts)], "doc_id long, text string, digest string, n_tokens int")
    rows = token_counts.count_tokens(docs, sentencepiece_path())
    expected = [(k, len((t or "").encode()), len(model.encode(t or ""))) for k, t in zip(keys, texts)]
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(map(repr, expected))
    assert token_counts.count_tokens(docs.limit(0), sentencepiece_path()).count() == 0


def jaccard_components(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        k = min(words, len(found))
        sets.append({tuple(found[i:i + k]) for i in range(len(found) - k + 1)} if found else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return component, [len(s) for s in sets]


def test_similar_documents_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 20)  # so that the large group is cut into blocks
    draw = random.Random(2)
    base = [f"w{i}" for i in range(60)]
    texts = [*TEXTS]
    for _ in range(70):  # made-up near copies with up to three changed words
        words = list(base)
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(60)] = f"x{draw.randrange(9)}"
        texts.append(" ".join(words))
    for words, percent in ((3, 90), (5, 80)):
        component, sizes = jaccard_components(texts, words, percent)
        got = {r["doc_id"]: r for r in ngram_join.similar_documents(documents(spark, texts), words, percent).collect()}
        assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes
        assert [got[i]["component_id"] for i in range(len(texts))] == component


def test_linked_sets_have_a_bucket_in_common():
    draw = np.random.default_rng(3)
    for percent in (50, 80, 90):
        for n in [*range(1, 70), 127, 128, 129, 1000]:
            common = draw.random(1 << ngram_join.SLOT_BITS) < 0.5
            union = np.unique(draw.integers(0, 2**64, n, dtype=np.uint64))
            for left_out in (0, 0.3, 0.5, 1):  # how the shingles that differ are split between the two sets
                differ = draw.permutation(n)[:n * (100 - percent) // 100]
                cut = int(len(differ) * left_out)
                a, b = np.delete(union, differ[:cut]), np.delete(union, differ[cut:])
                if len(differ):
                    names = [ngram_join.bucket_names(x, common, percent) for x in (a, b)]
                    assert len(np.intersect1d(*names)), (percent, n, left_out)


def test_shingles_lower_only_ascii_letters():
    assert (shingle_set(b"A b C d", 3) == shingle_set(b"a B\tc\n D", 3)).all()
    assert set(shingle_set("É b c".encode(), 3)) != set(shingle_set("é b c".encode(), 3))


def plain_spans(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m))


def test_pattern_spans_match_plain_expressions():
    draw = random.Random(3)
    # Invented numbers and addresses.
    parts = ["1", "23", ".", "-", " ", "+", "@", "a", "b.c", "_", "(555)", "4111 1111 1111 1111", "10.0.0.1", "é", "256"]
    for _ in range(20000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), repr(text)


def test_repeated_mentions_get_the_label_of_their_pattern():
    # An invented person's data: the second number and mailbox name lack what the patterns need.
    text = "Call +1 (457) 555-4685 or (457) 555-4685, mail ann.45@mail.example.com; ann.45 is away, bob.45 is not."
    found = [(kind, text[a:b], base) for kind, a, b, base in personal_data.personal_spans(text)]
    assert found == [("phone", "+1 (457) 555-4685", True), ("phone", "(457) 555-4685", False),
                     ("email", "ann.45@mail.example.com", True), ("email", "ann.45", False)]


def test_every_repeat_of_a_mention_is_found():
    # An invented number, repeated without its country code.
    full, plain = "+1 (457) 555-4685", "(457) 555-4685"
    for before, after in ((0, 1), (0, 20), (1, 0), (30, 0), (40, 50), (0, 1000)):
        text = ", ".join([plain] * before + [full] + [plain] * after)
        found = [(kind, text[a:b], base) for kind, a, b, base in personal_data.personal_spans(text)]
        assert found == [("phone", plain, False)] * before + [("phone", full, True)] + [("phone", plain, False)] * after


def test_segments_match_the_recursive_definition():
    def best_first(scores, a, b):
        sums = [(sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        top = max((s for s in sums if s[0] > 1e-9), default=None)
        return [] if top is None else best_first(scores, a, top[2]) + [top[2:]] + best_first(scores, top[3], b)

    draw = random.Random(4)
    for _ in range(300):
        scores = [draw.choice([0, 0, draw.uniform(-2, 3)]) for _ in range(draw.randint(1, 12))]
        places = [i for i, s in enumerate(scores) if s]
        got = toxicity.maximal_segments(places, [scores[i] for i in places], cost=0.3)
        assert [(a, b + 1) for a, b, _ in got] == best_first([s - 0.3 for s in scores], 0, len(scores))


def test_toxicity_finds_held_out_texts(spark):
    draw = random.Random(5)
    clean = [f"w{chr(97 + i)}{chr(97 + j)}ord" for i in range(20) for j in range(20)]

    def text(toxic):  # made-up words stand for toxic ones
        words = draw.choices(clean, k=80)
        for i in draw.sample(range(80), 4 * toxic):
            words[i] = "grumf" + draw.choice(["", "ing", "er"])
        return " ".join(words)

    labelled = spark.createDataFrame([(text(i % 2), i % 2, i // 2 % 2) for i in range(400)], "text string, toxic int, half int")
    model = toxicity.fit_toxicity(labelled)
    assert all((model.probability(text(toxic)) >= toxicity.THRESHOLD) == bool(toxic) for toxic in [0, 1] * 50)
    rows = documents(spark).select(toxicity.toxicity(F.col("text"), model).alias("p")).collect()
    assert all(0 <= r["p"] < toxicity.THRESHOLD for r in rows)
    empty = toxicity.fit_toxicity(labelled.limit(0))
    assert empty.probability("anything") < toxicity.THRESHOLD


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, sharding.balanced_shards, mixing.mix_sources, ngram_join.similar_documents])
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(documents(spark).limit(0)).count() == 0


def test_long_runs_cost_no_more_than_their_length():
    """A megabyte of letters, and an address part of thousands of zeros; the address is made up."""
    zeros = "0" * 5000 + "1.2.3.4"
    found = personal_data.personal_spans(f"jo.doe@mail.example {zeros} " + "a" * 1_000_000 + " jo.doe")
    assert [(kind, end - start) for kind, start, end, _ in found] == [("email", 19), ("ip", len(zeros)), ("email", 6)]


def test_equal_labelled_texts_fall_into_the_same_half_in_every_order(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 20).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    samples = [sorted(map(tuple, toxicity.labelled_sample(rows, labels).collect())) for rows in (
        docs.coalesce(1), docs.orderBy(F.desc("doc_id")), docs.repartition(7, "doc_id"))]
    assert samples[0] == samples[1] == samples[2]
    assert len(samples[0]) == 20 and {half for *_, half in samples[0]} == {0, 1}

"""Whole corpus jobs over a small folder of tables, each result column against a plain single-machine version."""

import base64
import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest

from orderyard.llm import (
    exact_dedup, mixing, ngram_join, packing, personal_data, sharding, token_counts, toxicity, vector_neighbours,
    web_archive)
from orderyard.sources.store import shared_work_dir
from tests.llm.test_texts import jaccard_components

BLANKS = r"[\x20\x09-\x0D]+"


def made_up_texts() -> list[str | None]:
    """Texts made up for the test: addresses and numbers that name nobody, copies, near copies and odd ones."""
    draw = random.Random(5)
    plain = [" ".join(draw.choices("river stone light paper garden window answer music".split(), k=40)) for _ in range(20)]
    private = ["Write to a.b+c@mail.example.org, or x@y.z.", "Hosts 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5",
               "Card 4111 1111 1111 1111 or 4111 1111 1111 1112", "Call +1 (457) 555-4685 or +12", "é😀 q@r.st 8.8.8.8"]
    return [None, "", " ", "Word", "word", "é 日本 😀", *private, *plain, *plain[:4], plain[5].upper(), plain[6] + " end",
            plain[7].replace(" ", "\n "), "long text " * 4000]


TEXTS = made_up_texts()
SOURCES = [None if n % 7 == 0 else f"s{n % 3}" for n in range(len(TEXTS))]
PAGES = [None, "", "<p>é</p>", "<p>one</p>", "<p>one</p>", "", "x" * 100_000, "<p>one</p>"]


def made_up_vectors() -> list[list[float | None] | None]:
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    near = [(c + draw.normal(size=16) * s).tolist() for c in centres[:6] for s in (0.05, 0.1, 0.3)]
    return [*centres.tolist(), *near, centres[0].tolist(), None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16]


@pytest.fixture(scope="module")
def folder(spark):
    base = shared_work_dir(spark).replace("file:", "")
    os.makedirs(base, exist_ok=True)
    path = tempfile.mkdtemp(prefix="run-", dir=base)
    tables = {
        "documents": ([(n, t, "en", s, len(t or "")) for n, (t, s) in enumerate(zip(TEXTS, SOURCES))],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(n, 1, int(n % 5 == 0)) for n in range(len(TEXTS))], "doc_id long, quality int, toxic int"),
        "pages": ([(n, f"http://site.example/{n % 3}", html) for n, html in enumerate(PAGES)], "page_id long, url string, html string"),
        "embeddings": (list(enumerate(made_up_vectors())), "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def by_key(frame, key="doc_id") -> dict:
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_toxicity(spark, folder):
    rows = by_key(toxicity.score_documents(spark, folder))
    assert set(rows) == set(range(len(TEXTS)))
    for n, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(n).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.7)


def test_vector_groups(spark, folder):
    rows = by_key(vector_neighbours.group_near_vectors(spark, folder), "vec_id")
    vectors = [None if v is None or None in v else np.array(v, np.float32).astype(float) for v in made_up_vectors()]
    usable = [v is not None and np.isfinite(v).all() and v.any() for v in vectors]
    links = {n: [m for m in range(len(vectors)) if m != n and usable[n] and usable[m] and vectors[n] @ vectors[m]
                 >= 0.95 * np.linalg.norm(vectors[n]) * np.linalg.norm(vectors[m])] for n in range(len(vectors))}
    for n, row in rows.items():
        reached, todo = {n}, [n]
        while todo:
            new = set(links[todo.pop()]) - reached
            reached |= new
            todo += new
        assert (row["n_links"], row["component_id"], row["kept"]) == (len(links[n]), min(reached), min(reached) == n)
    assert len(rows) == len(vectors) and any(len(found) > 1 for found in links.values())


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, folder):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    totals = defaultdict(int)
    for n, row in by_key(personal_data.list_personal_data(spark, folder)).items():
        spans = [(m.start(), at, f"{kind}:{m.start()}:{m.end()}") for at, (kind, (pattern, right)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, TEXTS[n] or "") if right(m[0])]
        base = [span for *_, span in sorted(spans)]
        assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest(), TEXTS[n]
        assert set(base) <= set(row["spans"].split(","))
        for kind in kinds:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in base)
            totals[kind] += row[f"n_{kind}"]
    assert all(totals[kind] for kind in kinds)


def test_archived_pages(spark, folder):
    rows = by_key(web_archive.archive_pages(spark, folder), "page_id")
    assert len(rows) == len(PAGES)
    payloads = [(html or "").encode() for html in PAGES]
    for n, payload in enumerate(payloads):
        first = payloads.index(payload)
        assert rows[n]["payload_bytes"] == len(payload)
        assert rows[n]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[n]["record_type"], rows[n]["refers_to"]) == (("response", None) if first == n else ("revisit", first))


def test_similar_documents(spark, folder):
    rows = by_key(ngram_join.group_similar_documents(spark, folder))
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in TEXTS]
    component, sizes = jaccard_components(lower, 3, 90)
    assert [(rows[n]["n_shingles"], rows[n]["component_id"]) for n in range(len(TEXTS))] == list(zip(sizes, component))


def test_token_counts(spark, folder):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = by_key(token_counts.count_document_tokens(spark, folder))
    for n, text in enumerate(TEXTS):
        tokens = len(model.encode(text or ""))
        assert tuple(rows[n]) == (n, len((text or "").encode()), tokens, tokens > 4096)


def test_exact_copies(spark, folder):
    rows = by_key(exact_dedup.mark_exact_copies(spark, folder))
    clean = [re.sub(BLANKS, " ", t or "") for t in TEXTS]
    for n, text in enumerate(clean):
        assert (rows[n]["keep_id"], rows[n]["group_size"], rows[n]["kept"]) == (
            clean.index(text), clean.count(text), clean.index(text) == n)
        assert rows[n]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_shards(spark, folder):
    rows = by_key(sharding.shard_documents(spark, folder))
    slots, size = defaultdict(list), defaultdict(int)
    for n, text in enumerate(TEXTS):
        row, data = rows[n], (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[row["shard"]].append(row["slot"])
        size[row["shard"]] += row["size"]
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # A document lies whole in one shard, so a shard is off its share by the longest one at most.
    longest = max(r["size"] for r in rows.values())
    assert all(abs(size[s] - sum(size.values()) / 16) <= longest for s in range(16))


def test_packed_pieces(spark, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_corpus(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for n, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for row in sorted(pieces[n], key=lambda r: r["start"]):
            assert (row["start"], row["doc_tokens"]) == (at, len(ids))
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"]:at].tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_mixed_documents(spark, folder):
    rows = by_key(mixing.mix_documents(spark, folder))
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    names = sorted(set(SOURCES) - {None}) + [None]
    held = {s: sum(size for size, own in zip(sizes, SOURCES) if own == s) for s in names}
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        share = (sum(held.values()) - sum(target.values())) / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * share > 3 * held[s]}
        target |= {s: 3 * held[s] if above else weight[s] * share for s in above or open_}
        open_ -= above or open_
    taken = defaultdict(int)
    for n, (size, source) in enumerate(zip(sizes, SOURCES)):
        assert (rows[n]["size"], rows[n]["source_size"]) == (size, held[source])
        assert rows[n]["target"] == pytest.approx(target[source])
        assert 0 <= rows[n]["taken"] <= 3 * size
        taken[source] += rows[n]["taken"]
    assert all(abs(taken[s] - target[s]) <= max(n for n, own in zip(sizes, SOURCES) if own == s) for s in names)
    assert rows == by_key(mixing.mix_documents(spark, folder))

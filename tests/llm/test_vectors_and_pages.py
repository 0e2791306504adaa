"""Near vectors against all pairs, components against a plain search, and archives as a round trip."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from orderyard.llm import vector_neighbours, web_archive
from orderyard.llm.components import connected_components


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    random.Random(1).shuffle(edges)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: 0 if n < 100 else n // 100 * 100 for e in edges for n in e}
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_neighbours, "LEAF_VECTORS", 60)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((60, 16))
    good = [list(map(float, centres[i % 60] + 0.12 * draw.standard_normal(16))) for i in range(500)] + [[1.0] * 16] * 5
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows = spark.createDataFrame(list(enumerate(good + odd)), "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in vector_neighbours.near_vectors(rows).collect()}
    unit = np.asarray(good, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = sum(got[i]["n_links"] for i in range(len(good)))
    assert 0.98 * (near.sum() - len(good)) <= found <= near.sum() - len(good)
    assert all(got[i]["n_links"] <= near[i].sum() - 1 for i in range(len(good)))
    assert all(got[i]["component_id"] == 500 and got[i]["n_links"] == 4 for i in range(500, 505))
    for i in range(len(good), len(good + odd)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)


def test_many_near_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_neighbours, "LEAF_VECTORS", 60)
    monkeypatch.setattr(vector_neighbours, "BLOCK", 100)
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((1200, 16))
    vectors[::3] = vectors[0] + 0.02 * draw.standard_normal((400, 16))  # made-up near copies
    points = spark.createDataFrame([(v.tolist(), i, 1) for i, v in enumerate(vectors)], "vector array<double>, point long, copies long")
    tasks = vector_neighbours._tasks(points, 4).select("point", "task", F.size("leaves").alias("n")).toPandas()
    assert tasks.groupby(tasks["task"].map(tuple)).size().max() <= 300
    assert tasks.loc[tasks["point"] % 3 == 0, "n"].max() <= 12  # no cut runs through the copies again and again
    got = {r["vec_id"]: r for r in vector_neighbours.near_vectors(points.select(F.col("point").alias("vec_id"), F.col("vector").alias("embedding"))).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert all(got[i]["n_links"] == near[i] >= 399 and got[i]["component_id"] == 0 for i in range(0, 1200, 3))


def test_pages_come_back_from_their_archives(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "RECORDS_PER_ARCHIVE", 3)
    # Deliberately awkward pages: record separators and a record's first line inside the payload, and broken URLs.
    html = ["<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "<p>a</p>", "é日本\n", "<p>a</p>", "\r\n" * 5]
    urls = ["http://b.example/x", None, "http://[bad", "https://www.a.example/?q=1\r\nX: y", "http://b.example/x", "", "http://a.example", "é"]
    pages = spark.createDataFrame(list(zip(range(8), urls, html)), "page_id long, url string, html string")
    runs = web_archive.read_runs(spark, web_archive.write_archives(pages))
    rows = web_archive.merge_captures(runs).collect()
    assert len({r["archive"] for r in rows}) > 1
    assert [r["url_key"].encode() for r in rows] == sorted(r["url_key"].encode() for r in rows)
    got = {r["record"]: r for r in rows}
    for i, text in enumerate(html):
        first = [h or "" for h in html].index(text or "")
        payload = (text or "").encode()
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if first == i else ("revisit", first))


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(3)
    for k in range(9):
        runs = [sorted((draw.randrange(9), i, j) for j in range(draw.randrange(6))) for i in range(k)]
        assert list(web_archive.merge_sorted(runs)) == sorted(x for run in runs for x in run)

"""Classifiers, packing, archives, mixing and sharding on small texts made up for the tests."""

import array
import os
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline

from gridcube.llm.mixing import mix_sources, order_by_mixture, plan
from gridcube.llm.packing import TOKENIZER, pack_documents, pack_kept_documents, shortest_pack_first
from gridcube.llm.quality import score_quality, text_statistics, train_quality
from gridcube.llm.sharding import assign_shards, even_tree
from gridcube.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_toxicity
from gridcube.llm.warc import read_archives, write_archives

# "id" and "turn" clash with names that the operators use inside
SCHEMA = "doc_id long, text string, source string, id string, turn int"
ODD = [(0, None, "a", None, 1), (1, "", "a", None, 1), (2, "Über <|endoftext|> It's 3.5%,\nnaïve café", None, None, 1),
       (3, "word " * 30000, "b", None, 1), (4, "same", "b", None, 1), (4, "same", "b", None, 1)]


def text(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 7))) for _ in range(n))


def rows(n, seed=2):
    rng = random.Random(seed)
    return ODD + [(i, text(rng, rng.randrange(1, 400)), rng.choice("aaab"), None, 1) for i in range(10, n)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_packing_places_every_token_once(spark, tokenizer):
    from tokenizers import Tokenizer
    data = rows(300)
    encode = Tokenizer.from_file(tokenizer).encode
    ids = {d: array.array("I", encode(t or "", add_special_tokens=False).ids + [1]) for d, t, *_ in data}
    pieces = pack_documents(spark.createDataFrame(data, SCHEMA).repartition(5), tokenizer, capacity=512).collect()
    for p in pieces:
        own = ids[p["id"]]
        assert p["doc_tokens"] == len(own)
        assert p["ids_crc32"] == zlib.crc32(own[p["start"]:p["start"] + p["length"]].tobytes())
    assert sum(p["length"] for p in pieces) == sum(len(ids[d]) for d, *_ in data)
    used = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert used.get(p["sequence_id"], 0) == p["offset"]
        used[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(used.values()) <= 512 and sum(used.values()) > 0.97 * 512 * len(used)


def test_packed_sequences_follow_the_mixture(spark):
    rng = random.Random(6)
    some = text(rng, 15000).split()
    data = ODD[:3] + [(i, " ".join(rng.choices(some, k=15000 if i % 200 == 0 else 75)), "long" if i % 200 == 0 else "short", None, 1)
                      for i in range(10, 20000)]
    source = {d: s for d, _, s, *_ in data}
    pieces = pack_kept_documents(spark, spark.createDataFrame(data, SCHEMA).repartition(7), "").collect()
    assert {p["doc_id"] for p in pieces} == set(source)
    assert all(sum(p["length"] for p in own) == own[0]["doc_tokens"]
               for d in (0, 11, 200, 400) for own in [[p for p in pieces if p["doc_id"] == d]])
    used = Counter()
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert used[p["sequence_id"]] == p["offset"]
        used[p["sequence_id"]] += p["length"]
    assert sorted(used) == list(range(len(used))) and max(used.values()) <= 2048
    assert sum(used.values()) > 0.97 * 2048 * len(used)
    tenth = len(used) // 10
    total = Counter()
    for p in pieces:
        total[p["sequence_id"] // tenth, source[p["doc_id"]]] += p["length"]
    # both sources are about equally large and so have equal shares up to where one of them ends
    for part in range(8):
        assert 0.3 < total[part, "long"] / (total[part, "long"] + total[part, "short"]) < 0.7


def test_shortest_pack_first_uses_the_whole_histogram():
    rng = random.Random(4)
    histogram = {rng.randrange(1, 101): rng.randrange(1, 50) for _ in range(30)}
    patterns = shortest_pack_first(histogram, 100)
    placed = Counter()
    for count, lengths in patterns:
        assert sum(lengths) <= 100
        placed.update({n: count * k for n, k in Counter(lengths).items()})
    assert placed == histogram


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://a/%0A\n", "<p>é</p>", 0), (3, None, "<p>é</p>", 0), (9, "u", None, 0), (8, "u", "", 0),
             (7, "v", "long " * 300000, 0)]
    folder = f"file://{tmp_path}/archives"
    found = read_archives(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, n int"),
                                         folder), folder, payloads=True).collect()
    by_id = {r["page_id"]: r for r in found}
    assert len(found) == 5
    first = {5: 3, 9: 8}
    for page, url, html, _ in pages:
        r, data = by_id[page], (html or "").encode()
        assert (r["url"], r["payload_bytes"], r["refers_to"]) == (url, len(data), first.get(page))
        assert r["record_type"] == ("revisit" if page in first else "response")
        assert r["payload"] == (None if page in first else data)


def test_sources_stay_within_a_block_of_their_share():
    shares, blocks = {"a": 5, "b": 3, "c": 1}, {"a": 100, "b": 60, "c": 20}
    turns = {}
    for p in plan(blocks, shares):
        for block in range(p["first"], p["last"] + 1):
            k = block - p["first"]
            turns[p["start"] + k // p["share"] * p["period"] + p["turns"][k % p["share"]]] = p["source"]
    assert sorted(turns) == list(range(180))
    seen = Counter()
    for turn in range(150):
        seen[turns[turn]] += 1
        assert all(abs(seen[s] - (turn + 1) * n / 9) < 1 for s, n in shares.items())


def test_mixing_places_every_document(spark):
    docs = spark.createDataFrame(rows(200), SCHEMA)
    found = mix_sources(docs, {"a": 2, "b": 1}, block_bytes=2000).collect()
    assert Counter(r["id"] for r in found) == Counter(d for d, *_ in rows(200))
    assert all(r["release"] <= r["turn"] < r["deadline"] for r in found)
    ordered = order_by_mixture(spark, docs, "")
    assert ordered.columns == docs.columns and ordered.count() == docs.count()


def test_shards_grow_into_the_new_one_only(spark):
    found = assign_shards(spark.createDataFrame([(i, str(i), "s", None, 0) for i in range(8000)], SCHEMA), even_tree(8)).collect()
    slots = {}
    for r in found:
        assert r["grown_shard"] in (r["shard"], 8) and r["text_crc32"] == zlib.crc32(str(r["id"]).encode())
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) and 850 < len(s) < 1150 for s in slots.values())
    assert 700 < sum(r["grown_shard"] == 8 for r in found) < 1100


def test_classifiers_learn_and_score_odd_texts(spark):
    rng = random.Random(8)
    data = [(i, text(rng, 40) + (" vexing slur " if i % 4 == 0 else " ") + text(rng, 20)) for i in range(900)]
    data = [(i, t.upper() + "!!" if i % 5 == 0 else t) for i, t in data]
    docs = spark.createDataFrame(data + [(1000, None), (1001, "")], "id long, text string")
    train = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 5 != 0)) for i in range(600)] + [(700, None, None)],
                                  "id long, toxic int, quality int")
    toxic = score_toxicity(docs, train_toxicity(docs, train.selectExpr("id", "toxic AS label"))).collect()
    measured = text_statistics(docs)
    good = score_quality(measured, train_quality(measured, train.selectExpr("id", "quality AS label"))).collect()
    for scores, truth in ((toxic, lambda i: i % 4 == 0), (good, lambda i: i % 5 != 0)):
        assert len(scores) == 902 and all(0 <= r["score"] <= 1 for r in scores)
        held = [r for r in scores if 600 <= r["id"] < 900]
        assert sum((r["score"] >= 0.3) == truth(r["id"]) for r in held) >= 0.95 * len(held)


def test_no_labels_and_empty_tables(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    texts, labels = docs.selectExpr("doc_id AS id", "text"), spark.createDataFrame([], "id long, label int")
    measured = text_statistics(texts)
    folder = f"file://{tmp_path}/archives"
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (mix_sources(docs), assign_shards(docs, even_tree(3)), pack_documents(docs, tokenizer),
                   score_toxicity(texts, train_toxicity(texts, labels)), score_quality(measured, train_quality(measured, labels)),
                   read_archives(write_archives(pages, folder), folder)):
        assert result.count() == 0
    some = spark.createDataFrame([(1, "a"), (2, None)], "id long, text string")
    scores = {r["score"] for r in score_toxicity(some, train_toxicity(some, labels)).collect()}
    assert len(scores) == 1 and scores.pop() < THRESHOLD


@pytest.mark.parametrize("label", [None, 0, 1])
def test_no_document_goes_without_labels_of_both_kinds(spark, tmp_path, label):
    labels = [] if label is None else [(i, label, 1) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows(300), SCHEMA)
    assert drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()


def test_order_does_not_depend_on_the_number_of_tasks(spark):
    docs, before = spark.createDataFrame(rows(2000), SCHEMA), spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for tasks in (3, 8, 20):
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        found.append(sorted(tuple(r) for r in mix_sources(docs).select("id", "turn", "place").collect() if r["id"] != 4))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]


def test_whole_pipeline(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, odd).collect()
    kept = {p["doc_id"] for p in pieces}
    assert len(kept) > docs.count() / 3 and kept <= {r["doc_id"] for r in docs.collect()}
    assert all(sum(p["length"] for p in pieces if p["doc_id"] == i) == next(p["doc_tokens"] for p in pieces if p["doc_id"] == i)
               for i in list(kept)[:50])


def test_archives_keep_pages_without_an_id(spark, tmp_path):
    folder = f"file://{tmp_path}/archives"
    pages = spark.createDataFrame([(None, "u", "same"), (None, None, None), (7, "u", "same"), (9, "u", "same")],
                                  "page_id long, url string, html string")
    found = read_archives(write_archives(pages, folder), folder).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in found) == [
        (0, "response", 0, 0), (0, "response", 0, 4), (7, "response", 0, 4), (9, "revisit", 7, 4)]

"""Duplicate search against brute force, on small texts and vectors made up for the tests."""

import hashlib
import math
import random
import re

import pytest

from gridcube.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from gridcube.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from gridcube.llm.repeated_passages import repeated_passages
from gridcube.llm.vector_duplicates import vector_duplicate_groups

# "id" and "component" clash with names that the operators use inside
SCHEMA = "doc_id long, text string, id string, component string"


def words(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


def corpus(seed=3):
    rng = random.Random(seed)
    shared, long = words(rng, 60), words(rng, 9000)
    texts = [None, "", " \n", "one", "ONE", "two words", "Two\twords", " ".join(long), " ".join(long[:8000])]
    for _ in range(12):
        base = words(rng, rng.randrange(20, 200))
        texts.append(" ".join(base))
        for edits in (0, 1, 3, 6, 10):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    for length in (49, 50, 60):
        texts.append(" ".join(words(rng, 30) + shared[:length] + words(rng, 30)))
    return [(i, t, "x", None) for i, t in enumerate(texts)]


def tokens(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def groups(ids, links):
    low = {i: i for i in ids}
    while True:
        now = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if now == low:
            return low


def test_near_duplicates_match_brute_force(spark):
    rows = corpus()
    sets = {}
    for i, text, *_ in rows:
        w = tokens(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    expected = groups(sets, links)
    found = near_duplicate_groups(spark.createDataFrame(rows + [(None, "lost id", "x", None)], SCHEMA)).collect()
    assert {(r["id"], r["n_shingles"], r["component"], r["kept"]) for r in found} == \
        {(i, len(s), expected[i], expected[i] == i) for i, s in sets.items()} | {(None, 1, None, True)}


def test_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(5)
    base = words(rng, 120)
    rows = [(i, " ".join(base[:i % 110] + ["edit", str(i)] + base[i % 110:]), "x", "y") for i in range(1500)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert found.where("component = 0").count() == 1500


def test_exact_duplicates_match_brute_force(spark):
    rows = corpus() + [(7, corpus()[7][1], "x", None), (None, "one", "x", None)]
    data = {}
    for i, text, *_ in rows:
        if i is not None:
            data.setdefault((text or "").encode().lower(), []).append(i)
    for keep, pick in (("smallest", min), ("largest", max)):
        found = exact_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(40), keep=keep).collect()
        assert len(found) == len(rows)
        assert sum(r["kept"] for r in found) == len(data) + 1
        for text, ids in data.items():
            own = [r for r in found if r["id"] in ids]
            assert {(r["keep_id"], r["group_size"], r["text_sha256"]) for r in own} == \
                {(pick(ids), len(ids), hashlib.sha256(text).hexdigest())}
            assert [r["id"] for r in own if r["kept"]] == [pick(ids)]


@pytest.mark.parametrize("min_words", [20, 50])
def test_repeated_passages_match_brute_force(spark, min_words):
    rows = corpus()
    seen = {}
    for i, text, *_ in rows:
        w = tokens(text)
        for k in range(len(w) - min_words + 1):
            seen.setdefault(tuple(w[k:k + min_words]), set()).add((i, k))
    texts = {i: tokens(t) for i, t, *_ in rows}
    expected = {(i, k + n) for places in seen.values()
                if len({tuple(texts[i]) for i, _ in places}) > 1 or len({i for i, _ in places}) > 1
                for i, k in places for n in range(min_words)}
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA), min_words=min_words).collect()
    assert {(r["id"], r["first_word"] + n) for r in found for n in range(r["n_words"])} == expected
    assert all(r["match_id"] != r["id"] for r in found)


def test_passages_around_a_very_common_line_are_found(spark):
    rng = random.Random(9)
    line = words(rng, 40)
    rows, own = [], []
    for i in range(1600):
        own = own if i % 2 else words(rng, 12)
        rows.append((i, " ".join([f"a{i}"] * 10 + own + line + [f"b{i}"] + words(rng, 30)), "x", None))
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {(r["id"], r["first_word"], r["n_words"], r["match_id"]) for r in found} == {(i, 10, 52, i ^ 1) for i in range(1600)}


def test_vector_links_match_brute_force(spark):
    rng = random.Random(1)
    vectors = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0]]
    for _ in range(40):
        base = [rng.gauss(0, 1) for _ in range(8)]
        vectors += [base, base, [3 * x for x in base]] + [[x + rng.gauss(0, 0.25) for x in base] for _ in range(4)]

    def cosine(a, b):
        if not a or not b or len(a) != len(b) or not all(x is not None and math.isfinite(x) for x in a + b):
            return 0
        return sum(x * y for x, y in zip(a, b)) / ((math.hypot(*a) * math.hypot(*b)) or 1)

    links = [(i, j) for i, a in enumerate(vectors) for j, b in enumerate(vectors) if i < j and cosine(a, b) >= 0.95]
    low = groups(range(len(vectors)), links)
    found = vector_duplicate_groups(spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, component int")).collect()
    assert {(r["id"], r["n_links"], r["component"], r["kept"]) for r in found} == \
        {(i, sum(i in x for x in links), low[i], low[i] == i) for i in range(len(vectors))}


def test_stages_keep_one_copy_and_rows_without_id(spark):
    rows = [(1, "a b c d e f", "x", None), (1, "a b c d e f", "x", None), (2, "A b c d e f", "x", None),
            (3, "g h i j k l", "x", None), (None, "a b c d e f", "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for stage in (drop_exact_duplicates, drop_near_duplicates):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert {r["doc_id"] for r in left.collect()} == {1, 3, None}
    assert drop_exact_duplicates(spark, docs, "").count() == 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (near_duplicate_groups(docs), exact_duplicate_groups(docs), repeated_passages(docs),
                   vector_duplicate_groups(vectors)):
        assert result.count() == 0

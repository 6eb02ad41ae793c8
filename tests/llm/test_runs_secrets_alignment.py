"""Periodic runs, secrets and token alignment against plain versions, on small texts made up for the tests."""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from gridcube.llm.alignment import (
    BYTE_TOKENIZER, PIECE_TOKENIZER, align_tokens, document_alignment, token_pairs, weigh_links)
from gridcube.llm.periodic_runs import document_runs, lyndon_lengths, periodic_runs, run_digests
from gridcube.llm.secrets import document_secrets, scan_secrets, train_on_documents, train_on_samples
from gridcube.llm.storage import stored

# "runs", "spans" and "block" clash with names that the operators use
SCHEMA = "doc_id long, text string, id string, runs int, spans int, block int"
ODD = [None, "", " \n\t", "word", "Über <|endoftext|> It's 3.5%,\nnaïve  café ▁   🙂", "naïve  café 🙂\r\n\n   <|endoftext|> x",
       "word " * 30000, "x" * 3000, " " * 5000]


def frame(spark, texts):
    rows = [(i, t, None, 1, 1, 1) for i, t in enumerate(texts)] + [(None, "no id", None, 1, 1, 1), (3, "word", None, 1, 1, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_runs(words, min_words, repeats):
    found = []
    for p in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                part = words[start:i]
                smaller = any(part[q:] == part[:-q] for q in range(1, p))
                if len(part) >= max(min_words, repeats * p) and not smaller:
                    found.append((start, len(part), p))
                start = i - p + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating(rng, n, letters):
    words = [rng.randrange(letters) for _ in range(n)]
    if n and rng.random() < 0.7:
        a, p = rng.randrange(n), rng.randrange(1, 9)
        words = words[:a] + [words[min(a + (i - a) % p, n - 1)] for i in range(a, n)]
    return words * rng.choice([1, 1, 2, 3])


def test_lyndon_lengths_and_runs_equal_plain_search():
    rng = random.Random(4)
    for _ in range(400):
        words = repeating(rng, rng.randrange(40), rng.choice([1, 2, 3, 9]))
        smaller = [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) - i for i in range(len(words))]
        assert lyndon_lengths(words).tolist() == smaller
        for limits in ((24, 3), (4, 2), (10, 4)):
            assert periodic_runs(np.array(words, dtype=np.int64), *limits) == plain_runs(words, *limits)


def test_runs_of_documents(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(f"w{w}" for w in repeating(rng, 60, 20)) for _ in range(60)]
    docs = frame(spark, texts)
    found = document_runs(docs)
    results = found.collect()
    assert len(results) == docs.count()
    for row in results:
        if row["id"] is None or texts[row["id"]] == "word " * 30000:
            continue
        words = (texts[row["id"]] or "").encode().split()
        runs = plain_runs(words, 24, 3)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    digests = {r["doc_id"]: r for r in run_digests(found).collect()}
    assert digests[6][1:6] == (1, 0, 30000, 1, 30000000)
    assert digests[6]["runs_sha256"] == sha256(b"0,30000,1\n").hexdigest()
    assert digests[6]["collapsed_sha256"] == sha256(b"word").hexdigest()
    assert digests[0][1:] == (0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
    for i, row in digests.items():
        runs = plain_runs((texts[i] or "").split(), 24, 3) if i is not None and i != 6 else []
        if runs:
            top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]))
            assert row[1:6] == (len(runs), *top, 1000 * top[1] // top[2])
    assert document_runs(docs.limit(0)).count() == 0


# all secrets below are made up for the tests
def random_string(rng, letters, n):
    return "".join(rng.choice(letters) for _ in range(n))


HEX, UPPER = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
MIXED = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)]))


def secret_texts(n):
    rng = random.Random(7)
    plain = ["configuration", "internationalisation", "get_user_name_by_identifier", "über", "Straße", "🙂", "4111111111111111",
             "THE", "UNBELIEVABLE", "requestHandlerFactoryBean", "src/main/resources/messages", "2024-01-31"]
    forms = [lambda: f'password="{random_string(rng, HEX, 18)}"', lambda: "API-KEY: short", lambda: "apikey : shor7",
             lambda: "AKIA" + random_string(rng, UPPER, 16), lambda: random_string(rng, HEX, 40), lambda: "Token=" + random_string(rng, MIXED, 24)]
    return [" ".join([*rng.choices(plain, k=12), rng.choice(forms)(), *rng.choices(plain, k=5)]) for _ in range(n)]


def test_secrets_by_pattern_and_by_model(spark):
    rng = random.Random(8)
    texts = ODD + secret_texts(2000)
    hidden = {i: random_string(rng, MIXED, 28) for i in range(len(texts), len(texts) + 20)}
    texts += [f"der Schlüssel {s} gilt" for s in hidden.values()]
    docs = frame(spark, texts)
    found = scan_secrets(docs, train_on_documents(docs)).collect()
    assert len(found) == docs.count()
    patterns = {"assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 8, "access": 16, "hex": 32}
    for row in found:
        text = "" if row["id"] is None else texts[row["id"]] or ""
        expected = sorted((m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(patterns.items())
                          for m in re.finditer(p, text) if len(m[1]) >= least[kind])
        spans = [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
        assert [s for s in spans if s[0] != "random"] == [(k, a, b) for a, _, k, b in expected]
        extra = [text[a:b] for k, a, b in spans if k == "random"]
        assert extra == ([hidden[row["id"]]] if row["id"] in hidden else [])


def test_secret_model_from_samples(spark):
    rng = random.Random(9)
    words = ["customer", "identifier", "handler", "request", "values", "table", "number", "order"]
    samples = [(random_string(rng, MIXED, 20), True) for _ in range(500)] + [("_".join(rng.choices(words, k=3)), False) for _ in range(500)]
    model = train_on_samples(spark.createDataFrame([*samples, (None, True), ("ü", False), ("x", None)], "text string, secret boolean"))
    fresh = [random_string(rng, MIXED, 20) for _ in range(100)] + ["_".join(rng.choices(words, k=4)) for _ in range(100)]
    spans = {r["id"]: len(r["spans"]) for r in scan_secrets(frame(spark, fresh).where("id IS NULL AND doc_id != 3"), model).collect()}
    assert all(spans[i] == (i < 100) for i in spans) and len(spans) >= 199
    nothing = train_on_samples(spark.createDataFrame([], "text string, secret boolean"))
    assert not np.any(nothing)


def plain_alignment(text, a_tokens, b_tokens):
    """Groups and links of one text, pair by pair."""
    spans = []
    for tokens in (a_tokens, b_tokens):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        spans.append([(e - len(t), e, i) for e, (i, t) in zip(ends, tokens)])
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for s, e, i in side if start <= s < end) for side in spans)
              for start, end in zip([0, *cuts], cuts)]
    return ";".join(groups), [(i, j) for (s, e, i), (t, f, j) in product(*spans) if s < f and t < e]


def test_alignment_equals_plain_search(spark):
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    letters = {chr(v): k for k, v in zip([*range(33, 127), *range(161, 173), *range(174, 256)], [*range(33, 127), *range(161, 173), *range(174, 256)])}
    letters |= {chr(256 + n): k for n, k in enumerate(k for k in range(256) if chr(k) not in letters)}
    rng = random.Random(10)
    words = ["Schiffahrt", "naïve", "don't", "  ", "🙂", "1234567", "unbelievable", "été\n", "\t", "x=y+1;", "…", "\x00", "日本語"]
    texts = [t for t in ODD if t != "word " * 30000] + [" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(80)]
    docs = frame(spark, texts)
    aligned = stored(align_tokens(docs, *paths), "alignment")
    expected, counts = {}, Counter()
    for i, t in [*enumerate(texts), (None, "no id"), (3, "word")]:
        groups, links = "", []
        if t:
            a_tokens = [(k, bytes(letters[c] for c in a.id_to_token(k))) for k in a.encode(" " + t, add_special_tokens=False).ids]
            b_tokens = [(k, bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode())
                        for k, p in ((k, b.id_to_piece(k)) for k in b.encode(t))]
            if all(b"".join(x for _, x in tokens) == b" " + t.encode() for tokens in (a_tokens, b_tokens)):
                groups, links = plain_alignment(t, a_tokens, b_tokens)
        counts.update(links)
        expected[i] = groups, links
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    assert {(r["a"], r["b"]): r["n"] for r in token_pairs(aligned).collect()} == counts
    results = weigh_links(aligned).collect()
    assert len(results) == docs.count()
    for r in results:
        groups, links = expected[r["id"]]
        assert r["groups"] == groups and r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (
            len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))
    assert weigh_links(stored(align_tokens(docs.limit(0), *paths), "alignment")).count() == 0


@pytest.mark.parametrize("query, columns", [
    (document_secrets, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]),
    (document_alignment, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])])
def test_document_queries_return_every_document(spark, odd, query, columns):
    result = query(spark, odd)
    assert result.columns == columns
    ids = [r["doc_id"] for r in result.collect()]
    assert sorted(ids) == sorted(r["doc_id"] for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect())

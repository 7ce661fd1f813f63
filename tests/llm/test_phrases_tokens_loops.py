"""Phrases, token ids and loops against plain Python; all texts are made up for the tests."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtura.llm import bpe, loops, phrases

WORDS = "in the name of art and a new york Times day é ß über, end. 東京 x's don't".split()


def made_text(n, seed):
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + r.choice([" ", " ", " ", "  ", "\t", "\n"]) for _ in range(n))


def rows():
    texts = [made_text(5 + 13 * i % 200, i) for i in range(80)]
    odd = [None, "", " \n\t ", "!", "  two  spaces ", "a<|endoftext|>b <|endoftext|>", "new letters \U00011f02\U00011f04abc", "\x00 \x01", "a" * 5000, "go " * 3000, texts[0], texts[0]]
    return [(i if i != 91 else 90, t, ["en", "de", None][i % 3], "s") for i, t in enumerate(texts + odd)]


@pytest.fixture(scope="module")
def docs(make_docs):
    return make_docs(rows()).repartition(3).cache()


@pytest.fixture(scope="module")
def none(make_docs):
    return make_docs([])


def test_ids_equal_the_tokenizers(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    found = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    want = []
    for i, t, *_ in rows():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        want.append((i, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in found.collect()) == sorted(want)
    assert bpe.encode_texts(none, path).count() == 0


def test_any_ids_can_be_decoded(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    r = random.Random(1)
    lists = [[r.randrange(50257) for _ in range(r.randrange(40))] for _ in range(300)]  # mostly no UTF-8 where they meet
    given = spark.createDataFrame([(i, bytearray(np.array(x, "<u4").tobytes())) for i, x in enumerate(lists)] + [(-1, None)], "n int, ids binary")
    found = {x["n"]: x["decoded"] for x in bpe.decode_ids(given, path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {-1: ""} | {i: tokenizer.decode(x, skip_special_tokens=False) for i, x in enumerate(lists)}


def slow_counts(least):
    count, total = collections.defaultdict(collections.Counter), collections.Counter()
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, _ in rows():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(low)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                count[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return {k: {p: a for p, a in c.items() if a >= least} for k, c in count.items()}, total


def test_phrases_equal_a_plain_count(docs, none):
    count, total = slow_counts(6)
    found = phrases.frequent_phrases(docs, least=6).collect()
    assert {(r["lang"], tuple(r["phrase"].split(" "))): r["n"] for r in found if r["words"]} == {(k, p): a for k, c in count.items() for p, a in c.items()}
    assert {r["lang"]: r["n"] for r in found if not r["words"]} == total
    want = []
    for lang, f in count.items():
        inside = {p[i:j] for p, a in f.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        rated = []
        for p, a in f.items():
            if len(p) > 1 and p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rated)[:20])]
    best = phrases.best_phrases(phrases.score_phrases(phrases.frequent_phrases(docs, least=6)), most=20)
    assert sorted(map(tuple, best.collect())) == sorted(want) and len(want) > 20
    assert phrases.best_phrases(phrases.score_phrases(phrases.frequent_phrases(none))).count() == 0


def test_scores_of_large_counts_are_exact(spark):
    a, left, right = 3 * 10**17 + 1, 6 * 10**17 - 1, 4 * 10**17 + 7
    counts = spark.createDataFrame([("en", "", 0, 10**18), ("en", "b", 1, left), ("en", "c", 1, right), ("en", "b c", 2, a)], "lang string, phrase string, words int, n long")
    assert phrases.score_phrases(counts).first()["score"] == 2_000_000 * a // (left + right)


def slow_runs(words):
    found = []
    for p in range(1, len(words) // 4 + 1):
        same = [False] * p + [words[i] == words[i - p] for i in range(p, len(words))] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                run, start = (start - p, i - start + p, p), None
                w = words[run[0] : run[0] + run[1]]
                if len(w) >= max(6, 4 * p) and not any(w[q:] == w[:-q] for q in range(1, p)):
                    found.append(run)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looped(seed):
    r = random.Random(seed)
    words = [r.randrange(1 + seed % 5) for _ in range(r.randrange(60))]
    if words:
        a = r.randrange(len(words))
        p = 1 + (len(words) - a) // r.randint(3, 9)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)] + words[: r.randrange(9)]
    return words


def test_runs_equal_a_search_of_all_periods():
    for seed in range(3000):
        words = looped(seed)
        assert [tuple(r) for r in loops.find_runs(np.array(words, np.int64))] == slow_runs(words)


def test_texts_collapse_to_one_round(make_docs, none):
    texts = [" \t".join(f"w{w}" for w in looped(seed)) for seed in range(200)] + [None, "", "one", "la " * 70_000]
    given = make_docs([(i, t, None, None) for i, t in enumerate(texts)]).withColumn("runs", F.lit(1))
    found = {r["doc_id"]: r for r in loops.collapse_loops(given).collect()}
    assert list(found[0].asDict()) == [*given.columns[:-1], "runs", "collapsed"]
    for i, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = slow_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert [tuple(r) for r in found[203]["runs"]] == [(0, 70_000, 1)] and found[203]["collapsed"] == "la"
    digest = {r["doc_id"]: r for r in loops.loop_digest(loops.collapse_loops(given)).collect()}
    assert (digest[203]["n_runs"], digest[203]["exponent_milli"]) == (1, 70_000_000) and digest[200]["start"] is None
    assert loops.loop_digest(loops.collapse_loops(none)).count() == 0

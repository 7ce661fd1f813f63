"""Operators on texts against plain Python; all texts are made up for the tests."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fixtura.llm import language, lines, mixing, packing, quality, scoring, simhash, sketches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SYLLABLES = {"en": "the of ing and tion er", "de": "der ung sch ein keit und"}


def made_text(lang, n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang].split(), k=r.randint(1, 3))) for _ in range(n))


def rows():
    """Both languages, two sources and one without a name, and odd texts."""
    out = [(i, made_text(lang, 20 + 7 * i % 90, i), lang, f"s{i % 2}") for i, lang in enumerate(["en", "de"] * 30)]
    return out + [(100, None, None, None), (101, "", "en", "s0"), (102, " \n\t", None, None), (103, "12 !!", None, "s1"),
                  (104, out[0][1], "en", "s0"), (104, out[0][1], "en", "s0"), (105, made_text("en", 9000, 5), "en", None)]


@pytest.fixture(scope="module")
def docs(make_docs):
    return make_docs(rows()).repartition(3).cache()


@pytest.fixture(scope="module")
def none(make_docs):
    return make_docs([])


def test_packing_keeps_every_token_once(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    found = packing.pack_documents(docs, path, capacity=64, group_windows=4).collect()
    tokenizer = Tokenizer.from_file(path)
    want = collections.Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, *_ in rows())
    pieces, windows = collections.defaultdict(list), collections.defaultdict(list)
    for p in found:
        pieces[p["doc_id"]].append(p)
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
    for (doc, ids), n in want.items():
        seen = collections.Counter()
        for p in pieces[doc]:
            assert p["ids"] == np.array(ids[p["start"] : p["start"] + p["length"]], "<u4").tobytes() and p["doc_tokens"] == len(ids)
            seen.update(range(p["start"], p["start"] + p["length"]))
        assert seen == dict.fromkeys(range(len(ids)), n)
    room = 0
    for parts in windows.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        room += 64 - sum(n for _, n in parts)
    assert 0 <= room < 64 * 3  # at most one sequence with room in each partition
    assert packing.pack_documents(none, path).count() == 0


def test_differencing_balances():
    sizes = [random.Random(i).randint(1, 2000) for i in range(80)]
    dealt = packing.difference(sizes, 16)
    sums = [sum(sizes[i] for i in w) for w in dealt]
    assert sorted(i for w in dealt for i in w) == list(range(80)) and max(sums) - min(sums) < 200


def test_languages_of_held_out_texts(docs, none):
    model = language.fit_tagger(docs.where(~language.held_out(5)))
    found = {r["doc_id"]: r for r in language.tag_documents(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, t, lang, _ in rows() if t and lang)
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (100, 101, 102, 103))
    assert language.fit_tagger(none) is None
    assert {r["lang_pred"] for r in language.tag_documents(docs, None).collect()} == {"und"}


def test_stretches_of_switched_text(docs, make_docs):
    model = language.fit_tagger(docs)
    mixed = make_docs([(1, made_text("en", 12, 90) + " " + made_text("de", 12, 91), None, None)])
    stretches = language.tag_documents(mixed, model).first()["stretches"]
    assert [s["lang"] for s in stretches] == ["en", "de"] and abs(stretches[0]["words"] - 12) <= 1


def test_mix_meets_its_targets(docs, none, make_docs):
    mix = mixing.mix_sources(docs).collect()
    size = collections.Counter()
    for _, t, _, s in rows():
        size[s] += len(WORD.findall(t or ""))
    assert sum(r["taken"] for r in mix) == pytest.approx(1.5 * sum(size.values()), abs=3)
    assert all(0 <= r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"] for r in mix)
    assert sorted(map(tuple, mix)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    kept = mixing.mixed_documents(docs, mixing.mix_sources(docs))
    assert kept.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in kept.collect()) == pytest.approx(sum(r["taken"] for r in mix), abs=3)
    assert mixing.mix_sources(none).count() == 0


def test_repeated_passages_go_and_the_rest_stays(make_docs, none):
    passage = made_text("en", 60, 1)
    several = "\n".join(made_text("de", 6, k) for k in range(30))
    docs = make_docs([(1, f"one\n{passage}\nshort line", None, None), (2, f"two\nshort line\n{passage}", None, None),
                      (3, several, None, None), (4, f"new first line\n{several}\nlast", None, None), (5, None, None, None), (6, "", None, None), (7, "\n\n\n\n", None, None)])
    found = {r["doc_id"]: r for r in lines.remove_repeated_chunks(docs).collect()}
    assert found[1]["text"] == f"one\n{passage}\nshort line" and found[2]["text"] == "two\nshort line"
    assert found[3]["text"] == several and len(found[4]["text"]) < len(several) / 2
    assert found[4]["text"].startswith("new first line") and found[4]["text"].endswith("last")
    assert found[5]["text"] is None and found[6]["text"] == "" and found[7]["text"] == "\n\n\n\n"
    assert lines.remove_repeated_chunks(none).count() == 0


def test_passages_of_short_lines_go_whatever_surrounds_them(make_docs):
    passages = [[made_text("en", 60 // n + 1, 1000 * n + 100 * r + k) for k in range(n)] for n in (2, 4, 5, 10, 20, 50) for r in range(4)]
    passages[0].insert(1, "")
    docs = make_docs([(100 * d + i, "\n".join([made_text("de", 5, 9 * i + d), *p, made_text("de", 5, 7 * i + d + 5000)]), None, None)
                      for i, p in enumerate(passages) for d in range(3)])
    before = {r["doc_id"]: r["text"].split("\n") for r in docs.collect()}
    for r in lines.remove_repeated_chunks(docs).collect():
        whole = before[r["doc_id"]]
        assert r["text"].split("\n") == (whole if r["doc_id"] < 100 else [whole[0], whole[-1]])
        assert r["removed_chunks"] == (r["doc_id"] >= 100)


def test_a_passage_that_overlaps_itself_stays_once(make_docs):
    docs = make_docs([(1, "\n".join([made_text("en", 10, 1)] * 20), None, None)])
    assert lines.remove_repeated_chunks(docs).first()["text"].count("\n") == 4


def test_sketches_estimate_overlap(spark, make_docs):
    a, b = made_text("en", 1000, 1).split(), made_text("en", 1000, 2).split()
    rows = make_docs([(1, " ".join(a), None, None), (2, " ".join(a[:500] + b[:500]), None, None), (3, " ".join(a).upper(), None, None), (4, None, None, None), (5, "two words", None, None)])
    found = {r["doc_id"]: r["s"] for r in rows.select("doc_id", sketches.sketch(F.col("text")).alias("s")).collect()}
    assert found[1] == found[3] and found[4] == [] and len(found[5]) == 1
    pair = spark.createDataFrame([(found[1], found[2])], "a array<long>, b array<long>")
    a_, b_ = F.col("a"), F.col("b")
    near, inside, n = pair.select(sketches.resemblance(a_, b_), sketches.containment(a_, b_), sketches.distinct_shingles(a_)).first()
    assert abs(near - 1 / 3) < 0.12 and abs(inside - 0.5) < 0.15 and abs(n - 996) < 250
    parts = make_docs([(1, " ".join(a[:504]), None, None), (1, " ".join(a[500:]), None, None)]).select("doc_id", sketches.sketch(F.col("text")).alias("sketch"))
    assert sketches.merge_sketches(parts, "doc_id").first()["sketch"] == found[1]


def test_scores_are_exact_and_better_on_unseen_texts(docs, none):
    learn = ~language.held_out(10)
    found, known = scoring.fit_and_score(docs, learn)
    texts = collections.defaultdict(list)
    for i, t, *_ in rows():
        texts[i].append([*WORD.findall((t or "").translate(LOW)), "\n"])
    import zlib

    count = collections.Counter(w for i, ts in texts.items() if zlib.crc32(str(i).encode()) % 10 for t in ts for w in t)
    total = sum(count.values())
    assert known.tokens == total
    base = score = 0
    for r in found.collect():
        tokens = texts[r["doc_id"]][0]
        assert r["n_tokens"] == len(tokens) and r["n_known"] == sum(w in count for w in tokens)
        want = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens)
        assert r["base_score"] == pytest.approx(want, rel=1e-9)
        base, score = base + want, score + r["score"]
    assert score > base
    assert scoring.fit_and_score(none, learn)[0].count() == 0


def test_the_model_is_a_distribution_and_grows_with_its_texts():
    r = np.random.default_rng(0)
    sizes = []
    for tokens, words in ((1_000, 5), (1_000_000, 200)):
        chance = r.random(words + scoring.TAILS)
        known = scoring.Counts(tokens, words, *[np.empty(0, np.uint64)] * 3, chance / chance.sum())
        w, every = scoring.starting_weights(known), np.arange(len(chance))

        def chances(before):
            """Of all forms, after the three forms ``before``."""
            features = np.repeat(scoring.contexts(np.array([*before, 0]), np.array([0, 4]))[:, 3:], len(every), axis=1)
            rows, choice = scoring.weight_rows(known, features, every)
            return scoring._predict(w, rows)[choice, np.arange(len(choice))].reshape(scoring.LEVELS, -1).prod(axis=0)

        assert chances([1, 2, 3]) == pytest.approx(known.form_chance, rel=1e-3)
        texts = np.tile([1, 2, 3, 4], 500)  # after 1, 2, 3 comes 4
        squares = np.zeros(len(w), np.float32)
        for _ in range(10):
            scoring.take_steps(w, squares, known, scoring.contexts(texts, np.array([0, len(texts)])), texts, at_once=100)
        learned = chances([1, 2, 3])
        assert learned.sum() == pytest.approx(1, rel=1e-3) and learned[4] > 0.9
        sizes.append(w.size)
    assert sizes[1] > 5 * sizes[0]


def test_rare_words_meet_their_counts_by_join(docs):
    counts = scoring.stored(scoring.count_tokens(docs.select("text")))
    few, all_ = scoring.summarize(counts, 20), scoring.summarize(counts)
    assert len(few.hashes) <= 20 < len(all_.hashes)
    scores = [{r["doc_id"]: r["base_score"] for r in scoring.score_texts(docs, counts, k, scoring.starting_weights(k)).collect()} for k in (few, all_)]
    assert scores[0] == pytest.approx(scores[1])


def slow_fingerprint(text):
    words = WORD.findall((text or "").translate(LOW))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups(docs, none):
    found = simhash.near_duplicates(docs).collect()
    want = [(i, slow_fingerprint(t)) for i, t, *_ in rows()]
    assert sorted((r["doc_id"], r["fingerprint"] % 2**64) for r in found) == sorted(want)
    group = {i: i for i, _ in want}
    for _ in want:
        for i, a in want:
            group[i] = min(group[j] for j, b in want if (a ^ b).bit_count() <= 4)
    assert all(r["component_id"] == group[r["doc_id"]] for r in found)
    assert simhash.near_duplicates(none).count() == 0


def test_links_connect_what_all_pairs_connect(spark):
    r = random.Random(3)
    values = {r.getrandbits(64) for _ in range(20)}
    for v in list(values):
        for _ in range(12):
            v ^= sum(1 << b for b in r.sample(range(64), r.randint(1, 5)))
            values.add(v)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()

    def groups(pairs):
        near = {v: v for v in signed}
        for _ in range(len(near)):
            before = dict(near)
            for a, b in pairs:
                near[a] = near[b] = min(near[a], near[b])
            if near == before:
                return near
        return near

    want = groups([(a, b) for a in signed for b in signed if ((a ^ b) % 2**64).bit_count() <= 4])
    nodes = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for block in (20_000, 3):  # with short blocks, every list is cut
        assert groups([tuple(x) for x in simhash.links(nodes, 4, block).collect()]) == want


def test_quality_by_text_and_site(spark, make_docs, none):
    texts = [(i, made_text("en", 40, i) + (" ### !! ###" * 8 if i % 3 == 0 else ""), "en", "bad" if i % 3 == 0 else "good") for i in range(120)]
    docs = make_docs([*texts, (500, None, None, None), (501, "", "en", "good")])
    labels = spark.createDataFrame([(i, i % 3 != 0) for i in range(0, 80)], "doc_id long, good boolean")
    model = quality.fit_classifier(docs, labels)
    found = {r["doc_id"]: r for r in quality.rate_documents(docs, model, F.col("source"), F.col("lang")).collect()}
    assert all((found[i]["quality"] > 0.5) == (i % 3 != 0) for i in range(120))
    assert found[500]["quality"] == found[501]["quality"] == 0 and found[500]["evidence"] is None
    assert found[0]["path_rate"] < found[1]["path_rate"]
    assert quality.rate_documents(none, model, F.col("source"), F.col("lang")).count() == 0
    unknown = quality.fit_classifier(docs, labels.withColumn("good", F.lit(None).cast("boolean")))
    rows = quality.rate_documents(docs, unknown, F.col("source"), F.col("lang")).collect()
    assert unknown is None and len(rows) == 122 and all(r[1:] == (None, None, None) for r in rows)


@pytest.mark.parametrize("rows", [1, 400, 10**6, 10**13])
def test_samples_of_any_table_have_the_size_asked_for(rows):
    """However many rows there are, the hashes up to the limit are the share that is wanted."""
    share = (language.share_of_hashes(500, rows) + 2**63 + 1) / 2**64
    assert share == pytest.approx(min(1, 500 / rows), rel=1e-6) and language.share_of_hashes(500, rows) > -(2**63)

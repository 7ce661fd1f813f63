"""Stages of the corpus pipeline on odd tables; all texts are made up for the tests."""

import random

import corpus_pipeline


def made_text(seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(60))


def test_near_duplicates_with_null_and_shared_ids(spark, make_docs):
    a, b, c, d, e = map(made_text, range(5))
    docs = make_docs([(None, a, None, None), (None, b, None, None), (1, c, None, None), (1, d, None, None), (1, d, None, None),
                      (None, c, None, None), (2, e, None, None), (3, e, None, None)])
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(0, a), (0, b), (1, c), (1, d), (2, e)])


def test_documents_without_any_language_stay(spark, make_docs):
    docs = make_docs([(1, "some words", None, None), (2, "12 !!", None, None), (3, None, None, None), (4, "é", None, None)])
    found = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in found) == [(1, None), (4, None)]

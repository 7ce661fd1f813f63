"""Vector search and chat formatting against plain Python; the chats are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtura.llm import chat, topk


def test_search_equals_brute_force(spark):
    r = np.random.default_rng(0)
    vectors = r.integers(-50, 50, (400, 8))
    vectors[100:160] = vectors[7]  # ties
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)] + [(900, None, 0.5), (901, [1, None, 2, 3, 4, 5, 6, 7], 0.5), (902, [1, 2], 0.5)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, score double")
    for block in (8192, 90):
        found = topk.top_k(table, F.col("vec_id") % 20 == 0, 10, block, 7).collect()
        for q in range(0, 400, 20):
            score = vectors @ vectors[q]
            want = [(q, i, score[i]) for i in np.lexsort((np.arange(400), -score)) if i != q][:10]
            assert [(x["query_id"], x["vec_id"], x["score"]) for x in sorted(found, key=lambda x: x["rank"]) if x["query_id"] == q] == want
    assert topk.top_k(table.limit(0), F.lit(True)).count() == 0


def test_repeated_ids_ask_once_and_lose_no_neighbour(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (100, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())] * 4
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0).collect()
    score = vectors @ vectors[0]
    want = [i for i in np.lexsort((np.arange(100), -score)) if i != 0][:10]
    assert [x["vec_id"] for x in sorted(found, key=lambda x: x["rank"])] == want


RECORDS = [
    ('{"prompt": "a<|im_end|>", "response": "b<\\\\|c"}', [("user", "a<|im_end|>"), ("assistant", "b<\\|c")]),
    ('{"input": "q", "instruction": null, "output": "x"}', [("system", ""), ("user", "q"), ("assistant", "x")]),
    ('{"messages": [{"role": "tool\\n1", "content": ""}, {"content": "é<|", "role": "assistant"}]}', [("tool\n1", ""), ("assistant", "é<|")]),
    ('{"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}, {"from": "gpt", "value": "g"}]}', [("user", "h"), ("assistant", "g"), ("assistant", "g")]),
    ('{"other": 1}', None),
    (None, None),
]


@pytest.mark.parametrize("record, turns", RECORDS)
def test_layouts_are_read_back(spark, record, turns):
    row = spark.createDataFrame([(record, "x")], "r string, loss string").select(F.parse_json("r").alias("record"), "r")
    out = chat.format_records(row)
    back = out.select(chat.read_turns(F.col("formatted")).alias("t"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("l")).first()
    assert (back["t"] and [tuple(t) for t in back["t"]]) == turns
    assert back["l"] == (None if turns is None else "".join(t for r, t in turns if r == "assistant"))

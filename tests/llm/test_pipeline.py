"""The corpus pipeline over a small corpus made up here, with odd rows."""

import random

import numpy as np

import corpus_pipeline
from tillcraft.llm import tokens
from tillcraft.llm.automaton import tokenizer

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def through_all_stages(spark, docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").cache()
        results.append(docs.collect())
    return results


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    r = random.Random(8)
    words = ["".join(r.choice("abcdefghilmnoprstu") for _ in range(r.randint(2, 9))) for _ in range(900)]
    texts = [" ".join(r.choices(words, k=120)) for _ in range(40)]
    passage = " ".join(r.choices(words, k=60))
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "web", None), (101, f"{texts[1]} end", None, None, None), (102, None, None, None, None), (103, "", "en", "web", 0),
             (104, "too short", "en", "web", 9), (None, " ".join(r.choices(words, k=120)), "en", None, None), (39, texts[39], "en", "web", 5),
             (105, f"{' '.join(r.choices(words, k=150))} {passage}", "en", "web", 1), (106, f"{passage} {' '.join(r.choices(words, k=150))}", "en", "web", 1)]
    sound, single, cut, mixed, encoded = through_all_stages(spark, spark.createDataFrame(rows, SCHEMA))
    assert {x.doc_id for x in sound} == {*range(40), 100, 101, None, 105, 106}
    assert sorted(x.doc_id for x in single if x.doc_id is not None) == [*range(40), 105, 106] and len(single) == 43
    assert [passage in x.text for x in cut if x.doc_id in (105, 106)].count(True) == 1 and len(cut) == 43
    words = tokenizer(tokens.read_vocabulary())
    assert len(encoded) == len(mixed) and sum(x.n_tokens for x in encoded) == sum(len(np.frombuffer(words.encode(x.text), "<u4")) for x in mixed)


def test_empty_corpus(spark):
    assert through_all_stages(spark, spark.createDataFrame([], SCHEMA)) == [[]] * 5

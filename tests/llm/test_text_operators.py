"""Corpus operators against brute-force versions, on small texts made up here."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tillcraft.llm import mixing, passages, quality, simhash, suffixes, tokens, toxicity

PARTS = ["a", "th", "ing", "'s", "'re", "'", "!", "<|endoftext|>", "<|endof", " ", "É", "é", "Σ", "İ", "12", "...", "\n", "的", "😀", "hello"]


@pytest.fixture(scope="module")
def texts():
    """Near copies, shared passages, repeated lines, odd and very long texts."""
    r = random.Random(3)
    words = ["".join(r.choice("abcdefg") for _ in range(r.randint(1, 7))) for _ in range(300)]
    base = [" ".join(r.choices(words, k=r.randint(1, 150))) for _ in range(40)]
    shared = " ".join(r.choices(words, k=60))
    rows = [*base, *base[:8], *(b.replace(words[0], "zz", 1) + " end" for b in base[:8]), *(f"{b} {shared} {b[:40]}" for b in base[8:16]),
            None, "", " \n\t", "x", "ab " * 500, "é" * 300, "é" * 120, " ".join(r.choices(words, k=30_000)), shared]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [*texts, (None, texts[0][1]), texts[1]]
    return spark.createDataFrame([(i, t, "en", 7) for i, t in rows], "doc_id bigint, text string, lang string, n_removed int").repartition(3)


def test_tokens_match_the_library(spark):
    r = random.Random(1)
    samples = [None, *("".join(r.choices(PARTS, k=r.randint(0, 12))) for _ in range(300))]
    vocabulary = tokens.read_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(samples)], "n int, text string, IDS string")
    rows = tokens.prefix_token_counts(tokens.decode(tokens.encode(df, vocabulary), vocabulary), vocabulary).collect()
    budgets = {x.n: x for x in tokens.token_budget(df, vocabulary, 4).collect()}
    for row in rows:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)
        assert (row.prefix_tokens or [0])[-1] == len(want) == budgets[row.n].n_tokens
        fits = [i for i, n in enumerate(row.prefix_tokens, 1) if n <= 4]
        assert budgets[row.n].n_chars_within == (fits[-1] if fits else 0)


def test_near_duplicates(spark, documents):
    rows = simhash.near_duplicates(documents).collect()
    prints = np.array([r.fingerprint for r in rows], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    for _ in range(6):
        near = (near.astype(int) @ near.astype(int)) > 0
    ids = [r.doc_id for r in rows]
    assert [r.component_id for r in rows] == [min(i for i, n in zip(ids, line) if n and i is not None) for line in near]
    assert simhash.fingerprint("B a") == xxhash.xxh64_intdigest(b"b a", 42) and simhash.fingerprint(" ") == 0
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_large_keys_are_linked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    base = random.Random(2).getrandbits(62)
    prints = spark.createDataFrame([(base ^ (1 << b),) for b in range(60)], "fingerprint bigint")
    pairs = simhash.near_pairs(prints, 4)
    linked = {x for r in pairs.collect() for x in r}
    assert len(linked) == 60 and pairs.count() < 60 * 20


def test_repeated_passages(documents, texts):
    got = {r.doc_id: r for r in passages.remove_repeats(documents).where("doc_id is not null").collect()}
    seen = set()
    for doc_id, text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept_text) == (len(words), sum(gone), kept)


def test_repeated_substrings(documents, texts):
    got = {r.doc_id: r for r in suffixes.remove_repeats(documents).where("doc_id is not null").collect()}
    seen = set()
    for doc_id, text in texts:
        data = (text or "").encode()
        gone, own = [False] * len(data), {data[i:i + 50] for i in range(len(data) - 49)}
        for i in range(len(data) - 49):
            if data[i:i + 50] in seen:
                gone[i:i + 50] = [True] * 50
        seen |= own
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (got[doc_id].n_removed, got[doc_id].n_spans) == (sum(gone), runs)
        assert bytes(got[doc_id].kept_bytes) == bytes(b for b, g in zip(data, gone) if not g)
    assert suffixes.remove_repeats(documents.limit(0)).count() == 0


def test_more_text_is_sorted_in_more_buckets(spark):
    texts = spark.createDataFrame([("é" * 50,)] * 90 + [(None,)] * 10, "text string")
    assert suffixes.bucket_count(texts, "text", bucket_bytes=100) == 90
    assert suffixes.bucket_count(texts.limit(0), "text") == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_quality_counts(documents, texts):
    rows = {r.doc_id: r for r in quality.judge(documents).where("doc_id is not null").collect()}
    for doc_id, text in texts:
        words = (text or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        row = rows[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(len(w.decode()) for w in words), len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (row.kept and row.base_failed)


def test_mixing_reaches_the_weights(spark):
    df = spark.range(40_000).selectExpr("id as doc_id", "case when id % 4 > 0 then 'big' when id % 8 = 0 then null else 'small' end as source", "5 as copy")
    mixed = mixing.mix(df, {"big": 1.0, "small": 1.0, None: 2.0})
    shares = {r.source: r["count"] / 40_000 for r in mixed.groupBy("source").count().collect()}
    assert all(abs(shares[s] - w) < 0.03 for s, w in (("big", 0.25), ("small", 0.25), (None, 0.5)))
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix(df, {"big": 1.0, "small": 1.0, None: 2.0}).collect(), key=str)
    assert mixing.mix(df.limit(0)).count() == 0
    assert abs(float(np.sum(1 - mixing.cumulative_poisson(900.0))) - 900) < 1e-6


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(5)
    plain = ["".join(r.choice("klmnoprst") for _ in range(9)) for _ in range(2000)]
    rude = ["grobbish", "vlekking", "snurpled"]

    def text(toxic):
        return " ".join(r.choices(plain, k=60) + (r.choices(rude, k=3) if toxic else []))
    labels = np.array([i % 5 == 0 for i in range(600)]).astype(int)
    texts = [text(y) for y in labels]
    model = toxicity.fit(texts, labels)
    held = spark.createDataFrame([(i % 2, text(i % 2)) for i in range(100)] + [(0, None), (0, "")], "toxic int, text string")
    rows = toxicity.score(held, model).collect()
    assert all((row.score >= 0.5) == row.toxic and 0 <= row.score <= 1 for row in rows)
    assert len(toxicity.fit([], np.array([], int)).voters) == 0


def test_votes_alone_tell_wrong_labels():
    """Made-up votes of five voters: the label model never sees a label and finds the classes and the weak voter."""
    random_ = np.random.default_rng(2)
    truth = random_.random(4000) < 0.2
    accuracy = np.array([0.95, 0.9, 0.9, 0.85, 0.6])
    votes = np.where(random_.random((4000, 5)) < accuracy, truth[:, None], ~truth[:, None]).astype(float)
    votes[:, 4] *= random_.random(4000) < 0.5
    posterior, accuracies, correlations = toxicity.label_model(votes)
    assert ((posterior > 0.5) == truth).mean() > 0.97 and accuracies[:3].min() > 0.85 > 0.8 > accuracies[4]
    copied = toxicity.label_model(np.column_stack([votes, votes[:, 3]]))[2]
    assert copied[3, 5] > 0.9 and copied[3, 5] == (copied - 2 * np.eye(6)).max()
    odds, labels = np.array([-3.0, -1.0, 2.0, 5.0]), np.array([0, 0, 0, 1])
    assert toxicity.best_cut(odds, labels) == 3.5


# Names that operators use for columns of their own.
CLASHING = ["place", "text_sum", "Spans", "chance", "rate", "copies", "distribution", "mixed_source", "reference_lang", "n_words", "fingerprint", "first", "text_"]


def test_other_columns_may_have_any_name(spark, texts):
    values = [str(i) for i in range(len(CLASHING))]
    df = spark.createDataFrame([(i, t, "en", None, *values) for i, t in texts[:12]],
                               f"doc_id bigint, text string, lang string, source string, {', '.join(f'{c} string' for c in CLASHING)}")
    for operator in (quality.judge, simhash.first_of_each_component, passages.remove_repeats, suffixes.remove_repeats, mixing.mix):
        result = operator(df)
        rows = result.collect()
        assert rows and all(row[c] == v for row in rows for c, v in zip(CLASHING, values) if c in result.columns and c != "n_words")
        assert set(CLASHING) <= set(result.columns)


def test_one_row_of_each_component(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(3, long), (2, long + " end"), (2, long + " end"), (None, long), (None, "without an id"), (None, "without an id"),
            (None, "another text here"), (7, "same id"), (7, "but other words entirely"), (9, None), (8, "")]
    kept = simhash.first_of_each_component(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(kept, key=str) == sorted([(2, long + " end"), (None, "without an id"), (None, "another text here"), (7, "same id"),
                                            (7, "but other words entirely"), (8, "")], key=str)

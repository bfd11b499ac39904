"""Language detection, translation and sentiment scoring on hand-worked comments."""

from decimal import Decimal

import pytest

from tillcraft.operators import lookup
from tillcraft.plans.scoring import CommentScorer

# A small lexicon and word list made up for the test.
LEXICON = [("great", "valence", "3.0"), ("good", "valence", "2.0"), ("cold", "valence", "-1.0"),
           ("awful", "valence", "-2.0"), ("bad", "valence", "-2.5"), ("very", "booster", "0.293"),
           ("not", "negator", "-0.74"), ("but", "contrast", "1.5")]
WORDS = [("en", "the", None), ("en", "is", None), ("en", "was", None), ("en", "it", None), ("en", "but", None),
         ("fr", "le", None), ("fr", "est", None), ("de", "das", None), ("de", "ist", None), ("es", "la", None),
         ("es", "es", None), ("fr", "bon", "good"), ("de", "schlecht", "bad"), ("es", "buena", "good")]
EXPECTED = [
    ("The food is great", "en", "0.6124", "positive"),
    ("GREAT food", "und", "0.6940", "positive"),
    ("very good!", "und", "0.5551", "positive"),
    ("The food is not good", "en", "-0.3570", "negative"),
    ("The wait was awful", "en", "-0.4588", "negative"),
    ("good but cold", "en", "-0.1280", "negative"),
    ("It is a box", "en", "0.0000", "neutral"),
    ("le repas est bon", "fr", "0.4588", "positive"),
    ("das Essen ist schlecht", "de", "-0.5423", "negative"),
    ("la comida es buena", "es", "0.4588", "positive"),
    ("", "und", "0.0000", "neutral"),
]


def _scorer(spark, max_terms):
    lex = spark.createDataFrame(LEXICON, "term string, kind string, weight string") \
        .selectExpr("term", "kind", "cast(weight as decimal(6,3)) weight")
    words = spark.createDataFrame(WORDS, "lang string, word string, english string")
    scorer = CommentScorer(lex, words)
    scorer.lexicon = lookup.TermLookup(scorer.lexicon.table, max_terms)
    scorer.languages.word_languages = lookup.TermLookup(scorer.languages.word_languages.table, max_terms)
    scorer.languages.glossary = lookup.TermLookup(scorer.languages.glossary.table, max_terms)
    return scorer


@pytest.mark.parametrize("max_terms", [lookup.MAX_LITERAL_TERMS, 0])
def test_scores_on_both_lookup_paths(spark, max_terms):
    scorer = _scorer(spark, max_terms)
    assert scorer.inline == (max_terms > 0)
    comments = spark.createDataFrame([(c,) for c, *_ in EXPECTED], "comment string")
    got = {r["comment"]: (r["lang"], r["sentiment_score"], r["sentiment_label"])
           for r in scorer.annotate(comments).collect()}
    for comment, lang, score, label in EXPECTED:
        assert got[comment] == (lang, Decimal(score), label), comment


def test_without_translation_foreign_words_do_not_score(spark):
    scorer = _scorer(spark, lookup.MAX_LITERAL_TERMS)
    comments = spark.createDataFrame([("le repas est bon",), ("das Essen ist schlecht",)], "comment string")
    scores = {r["comment"]: r["sentiment_score"]
              for r in scorer.score_distinct(comments, translate=False).collect()}
    assert set(scores.values()) == {Decimal("0.0000")}


def test_label_boundaries(spark):
    from pyspark.sql import functions as F
    from tillcraft.functions.sentiment import sentiment_label
    df = spark.createDataFrame([("0.0500",), ("0.0499",), ("-0.0499",), ("-0.0500",), (None,)], "s string") \
        .select(F.col("s").cast("decimal(5,4)").alias("s"))
    assert [r[0] for r in df.select(sentiment_label(F.col("s"))).collect()] == \
        ["positive", "neutral", "neutral", "negative", None]


def test_equal_comments_share_scores_and_partitioning_does_not_matter(spark, sf001):
    from tillcraft import jobs
    one = {tuple(r) for r in jobs.score_multilingual(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {tuple(r) for r in jobs.score_multilingual(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == other
    assert len({r[0] for r in one}) == len(one)


def test_language_profiles_reach_accuracy(spark, sf001):
    from pyspark.sql import functions as F
    from tillcraft import jobs
    from tillcraft.config import read_input
    predicted = jobs.learn_language_profiles(spark, sf001)
    docs = read_input(spark, sf001, "documents")
    accuracy = predicted.join(docs, "doc_id").agg(
        F.avg((F.col("predicted_lang") == F.col("lang")).cast("double"))).first()[0]
    assert accuracy >= 0.95

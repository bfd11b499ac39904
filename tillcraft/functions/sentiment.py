"""Lexicon-and-rule sentiment scoring in [-1, 1].

The rules follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for
Sentiment Analysis of Social Media Text" (ICWSM 2014), driven by a term table
of kinds ``valence``, ``booster``, ``dampener``, ``negator`` and ``contrast``:

1. A token whose normal form is a valence term starts at its weight ``v``.
2. A token with a letter and no lower-case letter, in a text where another
   token has a lower-case letter, moves ``v`` ``caps_shift`` away from zero.
3. A booster or dampener 1, 2 or 3 tokens earlier adds
   ``sign(v) x weight x distance_factors[d]``.
4. A negator among the 3 preceding tokens multiplies ``v`` by its weight.
5. Before the first contrast token valences count ``before_contrast`` times;
   after it, the contrast term's weight times.
6. ``s`` is the sum; a non-zero ``s`` moves ``exclamation_shift`` further from
   zero per ``!`` in the text, at most ``max_exclamations``.
7. The score is ``s / sqrt(s^2 + alpha)``, rounded to 4 places.

Everything runs as higher-order array expressions on one row per text, so no
shuffle is needed and results cannot depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tillcraft import schemas
from tillcraft.functions.text import count_char, stripped_tokens
from tillcraft.operators.lookup import TermLookup


@dataclass(frozen=True)
class ScoringRules:
    caps_shift: float = 0.733
    distance_factors: tuple = (1.0, 0.95, 0.9)
    before_contrast: float = 0.5
    exclamation_shift: float = 0.292
    max_exclamations: int = 4
    alpha: float = 15.0
    positive_at: float = 0.05
    negative_at: float = -0.05


DEFAULT_RULES = ScoringRules()


def lexicon_lookup(lexicon: DataFrame) -> TermLookup:
    """Term table ``(term, kind, weight)`` as a lookup from normal form to (kind, weight)."""
    table = lexicon.select(
        F.col("term").alias("key"),
        F.struct(F.col("kind"), F.col("weight").cast("double").alias("weight")).alias("value"))
    return TermLookup(table)


def _is_shouted(token: Column) -> Column:
    return token.rlike(r"\p{L}") & ~token.rlike(r"\p{Ll}")


def _valence(at: Column, rules: ScoringRules) -> Column:
    """What the valence term at a position adds to its text's sum (rules 1 to 4, and 5 after the contrast)."""
    def term(distance: int) -> Column:
        return F.get("_terms", at - distance)

    weight = term(0)["weight"]
    sign = F.signum(weight)
    # Most tokens are not shouted, so the other tokens are seldom looked at.
    shouted = _is_shouted(F.get("_tokens", at)) & F.exists("_tokens", lambda t: t.rlike(r"\p{Ll}"))
    caps = F.when(shouted, sign * rules.caps_shift).otherwise(0.0)
    boost, negation = F.lit(0.0), F.lit(1.0)
    for d, factor in enumerate(rules.distance_factors, start=1):
        boost = boost + F.when(term(d)["kind"].isin("booster", "dampener"), term(d)["weight"] * factor).otherwise(0.0)
    for d in range(len(rules.distance_factors), 0, -1):
        negation = F.when(term(d)["kind"] == "negator", term(d)["weight"]).otherwise(negation)
    contrast = F.when(at > F.col("_contrast"), F.get("_terms", F.col("_contrast"))["weight"]).otherwise(1.0)
    return F.coalesce((weight + caps + sign * boost) * negation * contrast, F.lit(0.0))


def score_texts(df: DataFrame, text_col: str, lexicon: TermLookup,
                rules: ScoringRules = DEFAULT_RULES, out: str = "sentiment_score") -> DataFrame:
    """Add the sentiment score of ``text_col`` (one row per distinct text is expected;
    the text is the row key on the general lookup path).  A null text scores null;
    text without valence tokens scores 0.

    Each intermediate is its own column so Catalyst evaluates it once per row.
    """
    text = F.col(text_col)
    staged = (df.withColumn("_tokens", stripped_tokens(text))
              .withColumn("_norm", F.transform("_tokens", F.lower)))
    staged = lexicon.lookup(staged, "_norm", "_terms")
    staged = (staged
              .withColumn("_kinds", F.col("_terms.kind"))
              # Null without a contrast term; positions count from 0.
              .withColumn("_contrast", F.nullif(F.array_position("_kinds", "contrast"), F.lit(0)).cast("int") - 1)
              # Only valence terms and the first contrast change the sum: the other tokens are passed over.
              .withColumn("_at", F.array_compact(F.transform("_kinds", lambda kind, i: F.when(
                  (kind == "valence") | (i == F.col("_contrast")), i))))
              .withColumn("_sum", F.aggregate("_at", F.lit(0.0), lambda total, i: F.when(
                  i == F.col("_contrast"), total * rules.before_contrast).otherwise(total + _valence(i, rules))))
              .withColumn("_bangs", F.least(count_char(text, "!"), F.lit(rules.max_exclamations)))
              .withColumn("_s", F.when(F.col("_sum") != 0, F.col("_sum") + F.signum("_sum")
                                       * rules.exclamation_shift * F.col("_bangs"))
                          .otherwise(F.col("_sum"))))
    score = F.round(F.col("_s") / F.sqrt(F.col("_s") * F.col("_s") + rules.alpha), 4).cast(schemas.SCORE)
    return (staged.withColumn(out, F.when(text.isNotNull(), score))
            .drop("_tokens", "_norm", "_terms", "_kinds", "_contrast", "_at", "_sum", "_bangs", "_s"))


def sentiment_label(score: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """'positive' from 0.05, 'negative' up to -0.05, else 'neutral'; null stays null."""
    return (F.when(score >= rules.positive_at, "positive")
            .when(score <= rules.negative_at, "negative")
            .when(score.isNotNull(), "neutral"))

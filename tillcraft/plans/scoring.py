"""Multilingual comment scoring: detect language, translate, score and label."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillcraft.functions.language import LanguageModel
from tillcraft.functions.sentiment import DEFAULT_RULES, ScoringRules, lexicon_lookup, score_texts, sentiment_label


class CommentScorer:
    """Scores comments from a lexicon table and a language word-list table.

    When both term tables are small enough to become literal maps, scoring is a
    pure projection and runs where the rows already are.  Otherwise each
    distinct comment is scored once on the general (join-based) path and the
    scores are joined back, so equal comments always share a score.
    """

    def __init__(self, lexicon_terms: DataFrame, language_terms: DataFrame | None = None,
                 rules: ScoringRules = DEFAULT_RULES):
        self.lexicon = lexicon_lookup(lexicon_terms)
        self.languages = LanguageModel(language_terms) if language_terms is not None else None
        self.rules = rules

    @property
    def inline(self) -> bool:
        lookups = [self.lexicon]
        if self.languages is not None:
            lookups += [self.languages.word_languages, self.languages.glossary]
        return all(t.literal is not None or t.is_empty for t in lookups)

    def score_distinct(self, comments: DataFrame, col: str = "comment", translate: bool = True) -> DataFrame:
        """One row per row of ``comments`` (expected distinct in ``col``) with
        ``lang``, ``english``, ``sentiment_score`` and ``sentiment_label``.

        Without ``translate`` the text is scored exactly as written and ``lang``
        and ``english`` are not added.
        """
        if translate:
            if self.languages is None:
                raise ValueError("translation needs language terms")
            df = self.languages.detect(comments, col)
            df = self.languages.translate(df, col, "lang")
            text = "english"
        else:
            df, text = comments, col
        df = score_texts(df, text, self.lexicon, self.rules)
        return df.withColumn("sentiment_label", sentiment_label(F.col("sentiment_score"), self.rules))

    def annotate(self, rows: DataFrame, col: str = "comment", translate: bool = True) -> DataFrame:
        """Add score columns to every row of ``rows`` from its ``col`` text."""
        added = ["lang", "english", "sentiment_score", "sentiment_label"] if translate else \
            ["sentiment_score", "sentiment_label"]
        if self.inline:
            return self.score_distinct(rows, col, translate)
        distinct = rows.select(col).filter(F.col(col).isNotNull()).distinct()
        scores = self.score_distinct(distinct, col, translate).select(col, *added)
        return rows.join(scores, col, "left")

"""Word-list language detection and word-by-word translation to English.

Detection counts, for each language, the tokens (normal forms, repeats
counted) found in its word list; the language with most hits wins, ties going
to the earlier language in ``LANGUAGE_ORDER`` (then alphabetical), and text
without any hit is ``und``.  Translation replaces each token whose normal form
has an English gloss for the detected language and keeps every other token
as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillcraft.functions.text import normal_form, normal_tokens, words
from tillcraft.operators.lookup import TermLookup

# Tie-break order of the detectable languages; others follow alphabetically.
LANGUAGE_ORDER = ["en", "fr", "de", "es"]
UNDETERMINED = "und"
KEEP_AS_IS = ["en", UNDETERMINED]


class LanguageModel:
    """Word lists and glossary from a ``(lang, word, english)`` table."""

    def __init__(self, language_terms: DataFrame):
        terms = language_terms.select("lang", "word", "english").dropDuplicates(["lang", "word"])
        self.word_languages = TermLookup(
            terms.groupBy(F.col("word").alias("key"))
            .agg(F.array_sort(F.collect_set("lang")).alias("value")))
        self.glossary = TermLookup(
            terms.filter(F.col("english").isNotNull())
            .select(F.concat_ws("\u0001", "lang", "word").alias("key"),
                    F.col("english").alias("value")))
        if self.word_languages.rows is not None:
            langs = {lang for row in self.word_languages.rows for lang in row["value"]}
        else:
            langs = {r["lang"] for r in terms.select("lang").distinct().collect()}
        self.languages = ([x for x in LANGUAGE_ORDER if x in langs]
                          + sorted(x for x in langs if x not in LANGUAGE_ORDER))

    def detect(self, df: DataFrame, text_col: str, out: str = "lang") -> DataFrame:
        """Add the detected language of ``text_col`` (one row per distinct text)."""
        found = df.withColumn("_norm", normal_tokens(F.col(text_col)))
        found = self.word_languages.lookup(found, "_norm", "_langs").withColumn("_hits", F.flatten(F.array_compact("_langs")))
        candidates = []
        for rank, lang in enumerate(self.languages):
            hits = F.size("_hits") - F.size(F.array_remove("_hits", lang))
            candidates.append(F.struct(hits.alias("hits"), F.lit(-rank).alias("rank"), F.lit(lang).alias("lang")))
        if not candidates:
            return found.withColumn(out, F.when(F.col(text_col).isNotNull(), F.lit(UNDETERMINED))).drop("_norm", "_langs", "_hits")
        found = found.withColumn("_best", F.array_max(F.array(*candidates)))
        lang = F.when(F.col("_best.hits") > 0, F.col("_best.lang")).otherwise(UNDETERMINED)
        return found.withColumn(out, F.when(F.col(text_col).isNotNull(), lang)).drop("_norm", "_langs", "_hits", "_best")

    def translate(self, df: DataFrame, text_col: str, lang_col: str, out: str = "english") -> DataFrame:
        """Add the word-by-word English gloss of ``text_col`` in language ``lang_col``."""
        # Texts that stay as they are have no words to look up.
        keyed = (df.withColumn("_words", F.when(~F.col(lang_col).isin(*KEEP_AS_IS), words(F.col(text_col))))
                 .withColumn("_keys", F.transform("_words", lambda w: F.concat(F.col(lang_col), F.lit("\u0001"), normal_form(w)))))
        keyed = self.glossary.lookup(keyed, "_keys", "_gloss")
        glossed = F.array_join(F.zip_with("_words", "_gloss", lambda w, g: F.coalesce(g, w)), " ")
        english = (F.when(F.col(lang_col).isin(*KEEP_AS_IS), F.col(text_col))
                   .otherwise(F.coalesce(F.nullif(glossed, F.lit("")), F.col(text_col))))
        return keyed.withColumn(out, english).drop("_words", "_keys", "_gloss")

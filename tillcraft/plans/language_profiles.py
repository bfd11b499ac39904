"""Learn language profiles from labelled documents and identify new documents.

A multinomial naive Bayes model over character trigrams of the lower-cased
words (padded with a space at both ends, so word starts and ends count), with
add-one smoothing.  Training and scoring are grouped aggregates and one join:

* trigram counts per language and per document are combined before the shuffle;
* the profile is (lang, trigram) -> log(count + 1), plus per-language totals;
* a document's score for a language is
  ``prior + n_grams x -log(total + vocabulary) + sum(n x log(count + 1))``
  over its trigrams seen in that language, so trigrams never seen in a
  language need no row.

Any text gets a prediction: a document without letters scores by the prior.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F


def trigrams(text: Column) -> Column:
    """Character trigrams of every word of a text, each word padded with a space at
    both ends ("cat" gives " ca", "cat", "at ").  Words are runs of letters; the
    overlapping grams come from one look-ahead regular expression over the
    normalised text, which stays inside the JVM's regex engine."""
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))
    return F.regexp_extract_all(spaced, F.lit(r"(?=( \p{L}{2}|\p{L}{3}|\p{L}{2} | \p{L} ))"), 1)


class LanguageProfiles:
    """Profiles learnt from ``(doc_id, text, lang)`` training documents."""

    def __init__(self, training: DataFrame):
        labelled = training.filter(F.col("lang").isNotNull())
        # One aggregate straight from the exploded grams: partial counts per
        # (lang, gram) are combined before the shuffle, and no join is needed.
        counts = (labelled.select("lang", F.explode(trigrams(F.col("text"))).alias("gram"))
                  .groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("count"))
                  .cache())
        self.profile = counts.select("gram", "lang", F.log1p(F.col("count")).alias("weight"))
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        stats = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")).join(totals, "lang", "left")
        rows = stats.collect()
        vocabulary = counts.select("gram").distinct().count()
        all_docs = sum(r["docs"] for r in rows)
        self.languages = sorted(r["lang"] for r in rows)
        self.prior = {r["lang"]: math.log(r["docs"] / all_docs) for r in rows}
        self.unseen = {r["lang"]: -math.log((r["total"] or 0) + vocabulary + 1) for r in rows}

    def predict(self, docs: DataFrame) -> DataFrame:
        """(doc_id, predicted_lang) for ``(doc_id, text)`` documents."""
        grams = (docs.select("doc_id", F.explode(trigrams(F.col("text"))).alias("gram"))
                 .groupBy("doc_id", "gram").agg(F.count(F.lit(1)).alias("n")))
        matched = (grams.join(self.profile, "gram")
                   .groupBy("doc_id", "lang").agg(F.sum(F.col("n") * F.col("weight")).alias("s"))
                   .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("lang", "s"))).alias("_seen")))
        sized = docs.select("doc_id", F.size(trigrams(F.col("text"))).alias("n_grams"))
        scored = sized.join(matched, "doc_id", "left")
        candidates = [F.struct(
            (F.lit(self.prior[lang]) + F.col("n_grams") * F.lit(self.unseen[lang])
             + F.coalesce(F.try_element_at("_seen", F.lit(lang)), F.lit(0.0))).alias("score"),
            F.lit(lang).alias("lang")) for lang in self.languages]
        return scored.select("doc_id", F.array_max(F.array(*candidates))["lang"].alias("predicted_lang"))


def held_out_split(documents: DataFrame, every: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training documents, held-out documents without their label): every
    ``every``-th doc_id is held out."""
    held = F.col("doc_id") % every == 0
    return (documents.filter(~held).select("doc_id", "text", "lang"),
            documents.filter(held).select("doc_id", "text"))

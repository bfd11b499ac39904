"""The Spark scorer against a plain-Python scorer over every distinct comment."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from tillcraft import jobs
from tillcraft.config import read_input

STRIP = ".,;:!?()[]…\"'"
ORDER = ["en", "fr", "de", "es"]


def _tokens(text):
    raw = [t for t in re.split(r"[ \t\n\x0b\f\r]+", text) if t]
    return [s for s in (t.strip(STRIP) for t in raw) if s]


def _shouted(token):
    return any(c.isalpha() for c in token) and not any(c.islower() for c in token)


def _score(text, lexicon):
    tokens = _tokens(text)
    norms = [t.lower() for t in tokens]
    any_lower = any(any(c.islower() for c in t) for t in tokens)
    kinds = [lexicon.get(n, (None, None)) for n in norms]
    contrast = next((i for i, (k, _) in enumerate(kinds) if k == "contrast"), None)
    total = 0.0
    for i, (kind, weight) in enumerate(kinds):
        if kind != "valence":
            continue
        sign = math.copysign(1.0, weight) if weight else 0.0
        v = weight + (sign * 0.733 if _shouted(tokens[i]) and any_lower else 0.0)
        boost = 0.0
        for d, f in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0 and kinds[i - d][0] in ("booster", "dampener"):
                boost += kinds[i - d][1] * f
        v += sign * boost
        for d in (1, 2, 3):
            if i - d >= 0 and kinds[i - d][0] == "negator":
                v *= kinds[i - d][1]
                break
        if contrast is not None:
            v *= 0.5 if i < contrast else kinds[contrast][1]
        total += v
    if total != 0:
        total += math.copysign(1.0, total) * 0.292 * min(text.count("!"), 4)
    score = total / math.sqrt(total * total + 15)
    return Decimal(repr(score)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def _detect(text, words):
    hits = {lang: 0 for lang in words}
    for n in (t.lower() for t in _tokens(text)):
        for lang, vocabulary in words.items():
            hits[lang] += n in vocabulary
    order = [x for x in ORDER if x in hits] + sorted(x for x in hits if x not in ORDER)
    best = max(order, key=lambda lang: (hits[lang], -order.index(lang)))
    return best if hits[best] else "und"


def _translate(text, lang, glossary):
    if lang in ("en", "und"):
        return text
    out = []
    for word in (t for t in re.split(r"[ \t\n\x0b\f\r]+", text) if t):
        out.append(glossary.get((lang, word.strip(STRIP).lower()), word))
    return " ".join(out) or text


def test_scores_match_plain_python(spark, sf001):
    lexicon = {r["term"]: (r["kind"], float(r["weight"]))
               for r in read_input(spark, sf001, "lexicon_terms").collect()}
    words, glossary = {}, {}
    for r in read_input(spark, sf001, "language_terms").collect():
        words.setdefault(r["lang"], set()).add(r["word"])
        if r["english"] is not None:
            glossary[(r["lang"], r["word"])] = r["english"]
    mismatches = []
    for r in jobs.score_multilingual(spark, sf001).collect():
        lang = _detect(r["comment"], words)
        english = _translate(r["comment"], lang, glossary)
        want = (lang, english, _score(english, lexicon))
        if (r["lang"], r["english"], r["sentiment_score"]) != want:
            mismatches.append((r["comment"], want, (r["lang"], r["english"], r["sentiment_score"])))
    assert not mismatches, mismatches[:3]

"""Questions across the layers against their statements, and against plain Python where there is none."""

import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from conftest import rows

from tillcraft import jobs
from tillcraft.config import read_input


def rounded(found):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found]


def test_lexicon_gaps(spark, sf001):
    known = {r["term"] for r in read_input(spark, sf001, "lexicon_terms").collect()}
    listed = {(r["lang"], r["word"]) for r in read_input(spark, sf001, "language_terms").collect()}
    count, neutral = Counter(), Counter()
    for r in jobs._scored_feedback(spark, sf001, keep_lang=True).collect():
        for word in {t.strip(".,;:!?()[]…\"'").lower() for t in re.split("[ \\t\\n\\r\\f\\v]+", r["comment"])} - {""} - known:
            if (r["lang"], word) not in listed:
                count[r["lang"], word] += 1
                neutral[r["lang"], word] += r["sentiment_label"] == "neutral"
    got = {(r["lang"], r["word"]): (r["feedback_count"], r["neutral_count"]) for r in jobs.find_lexicon_gaps(spark, sf001).collect()}
    assert got == {key: (n, neutral[key]) for key, n in count.items()} and got


def test_spending_around_feedback(spark, sf001):
    sales = {}
    for r in jobs.silver_sales(spark, sf001).collect():
        sales.setdefault(r["username"], []).append((r["sale_date"], r["total_amount_calc"]))
    want = {}
    for r in jobs.silver_feedback(spark, sf001).collect():
        group = want.setdefault((r["campaign_id"], r["sentiment_label"]), [0, 0, Decimal(0), Decimal(0)])
        group[0] += 1
        if r["feedback_date"]:
            gaps = [((day - r["feedback_date"]) / timedelta(days=1), amount) for day, amount in sales.get(r["username"], [])]
            after = [amount for gap, amount in gaps if 1 <= gap <= 90]
            group[1] += bool(after)
            group[2] += sum(amount for gap, amount in gaps if -90 <= gap <= -1)
            group[3] += sum(after)
    got = {tuple(r)[:2]: list(r)[2:] for r in jobs.compare_spending_after_feedback(spark, sf001).collect()}
    assert got == want

"""Toxicity scores from weak supervision.

Many weak voters look at a text.  Lexicon voters look for one word or word beginning
each: insults that are given, and beginnings that labelled documents suggest, for
languages without a list.  Pattern voters look for how such words are used.  A
generative model sees nothing but the votes: it estimates how accurate the voters are
and which of them fire together.  A linear classifier learns from its posterior labels.
The labels at hand have no vote there; they choose the score above which a text counts
as toxic.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.automaton import WordMemory
from tillcraft.llm.batches import texts_of, with_columns

# Labelled documents that voters and classifier are fitted on, taken by hash of their id.
SAMPLE_ROWS = 8_000

# Lengths of the word beginnings that may become voters; "$" ends a whole word.
SHORTEST, LONGEST = 4, 7
MARKS = ".,;:!?\"'()[]"

MIN_SUPPORT = 5
MIN_PRECISION = 0.7
MAX_VOTERS = 300

# Common English insults.
INSULTS = ["clown", "coward", "disgusting", "filthy", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid",
           "trash", "vermin", "worthless"]
# Pattern voters: so many words of the lexicon in a text, and so many different ones.
USES, KINDS = (2, 4), (2, 3)


class Model(NamedTuple):
    """Lexicon voters as (word beginning, occurrences it takes), and the classifier over log counts.

    ``accuracies`` and ``correlations`` are those of the lexicon voters, then the pattern voters.
    """

    voters: list[tuple[str, int]]
    accuracies: np.ndarray
    correlations: np.ndarray
    terms: list[str]
    weights: np.ndarray
    bias: float


def beginnings(word: str) -> list[str]:
    """What a voter can look for in a word: its beginnings, and the word itself."""
    word = word.strip(MARKS)
    return [word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1)] + [word + "$"]


def without_copies(texts: list[str]) -> np.ndarray:
    """The places of texts that are no near copy of an earlier one.

    Near copies mostly agree in which of their long words has the smallest hash.
    """
    seen, places = set(), []
    for place, text in enumerate(texts):
        smallest = min((crc32(w.encode()) for w in set(text.lower().split()) if len(w) > LONGEST), default=-1 - place)
        if smallest not in seen:
            seen.add(smallest)
            places.append(place)
    return np.array(places, np.int64)


def find_voters(texts: list[str], labels: np.ndarray) -> list[tuple[str, int]]:
    """Word beginnings that mostly occur in toxic documents, once or at least twice.

    A longer beginning is left out if a shorter one already fires with about the
    same certainty.
    """
    totals, known = (Counter(), Counter()), WordMemory(beginnings)
    for text, label in zip(texts, labels):
        found = Counter(chain.from_iterable(map(known.__getitem__, text.lower().split())))
        totals[int(label)].update((term, least) for term, times in found.items()
                                  for least in ((1, 2) if times > 1 else (1,)))
    clean, toxic = totals
    rated = {voter: n / (n + clean[voter] + 1) for voter, n in toxic.items() if n >= MIN_SUPPORT}
    chosen: dict[tuple[str, int], None] = {}
    for term, least in sorted(rated, key=lambda v: (len(v[0]), v)):
        shorter = [(term[:n], m) for n in range(SHORTEST, len(term) + 1) for m in (1, least)]
        best = max((rated[s] for s in shorter if s in chosen), default=0)
        if rated[term, least] >= max(MIN_PRECISION, best + 0.05):
            chosen[term, least] = None
    return sorted(chosen, key=lambda v: (-toxic[v], v))[:MAX_VOTERS]


def count_terms(text: str, known: dict[str, list[int]], size: int) -> np.ndarray:
    """How many of the text's words each term fits."""
    counts = np.zeros(size)
    for places in map(known.__getitem__, text.lower().split()):
        for place in places:
            counts[place] += 1
    return counts


def matcher(terms: list[str]) -> WordMemory:
    """For each word the places of the terms that fit it."""
    places = {term: place for place, term in enumerate(terms)}
    return WordMemory(lambda word: [places[b] for b in beginnings(word) if b in places])


def cast_votes(counts: np.ndarray, terms: list[str], voters: list[tuple[str, int]]) -> np.ndarray:
    """Whether each voter fires for each text (lexicon voters first), from how often terms occur in it."""
    place = {term: number for number, term in enumerate(terms)}
    uses, kinds = counts.sum(axis=1), (counts > 0).sum(axis=1)
    return np.column_stack([*(counts[:, place[term]] >= least for term, least in voters), *(uses >= n for n in USES),
                            *(kinds >= n for n in KINDS)]).astype(float)


def label_model(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(posterior probability of the positive class, accuracies, correlations), from votes alone.

    Each voter fires with one probability in either class; expectation maximisation
    finds them, starting from the texts that any voter fires for.  Voters that still fire
    together within a class are correlated: their evidence is shared out among them, so
    that near copies do not count twice.
    """
    n, voters = votes.shape
    posterior = np.where(votes.any(axis=1), 0.9, 0.02)
    share, correlations = np.ones(voters), np.eye(voters)
    fires = np.zeros((2, voters))
    for step in range(rounds):
        weight = np.stack([1 - posterior, posterior])
        fires = (weight @ votes + 0.1) / (weight.sum(1, keepdims=True) + 1)
        prior = np.clip(posterior.mean(), 0.01, 0.99)
        if step % 10 == 9:
            rest = votes - (posterior[:, None] * fires[1] + (1 - posterior[:, None]) * fires[0])
            spread = np.sqrt((rest * rest).sum(0)) + 1e-9
            correlations = (rest.T @ rest) / np.outer(spread, spread)
            share = 1 / np.clip(correlations, 0, None).sum(0).clip(1)
        log = np.log(fires), np.log(1 - fires)
        odds = votes @ (share * (log[0][1] - log[0][0])) + (1 - votes) @ (share * (log[1][1] - log[1][0]))
        posterior = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
    prior = posterior.mean()
    accuracies = prior * fires[1] + (1 - prior) * (1 - fires[0])
    return posterior, accuracies, correlations


def best_cut(odds: np.ndarray, labels: np.ndarray) -> float:
    """The odds above which texts agree best with their labels; in the middle of the best stretch."""
    order = np.argsort(odds)
    odds, labels = odds[order], labels[order]
    right = np.concatenate([[labels.sum()], labels.sum() + np.cumsum(1 - 2 * labels)])
    best = np.flatnonzero(right == right.max())
    at = int(best[len(best) // 2])
    return float((odds[max(at - 1, 0)] + odds[min(at, len(odds) - 1)]) / 2)


def fit_classifier(features: np.ndarray, targets: np.ndarray, penalty: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights (the last one is the bias) of a ridge logistic regression on soft labels, by Newton steps."""
    table = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(table.shape[1])
    ridge = np.full(table.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (chance - targets) + ridge * weights
        curve = (table * (chance * (1 - chance) + 1e-6)[:, None]).T @ table + np.diag(ridge)
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def fit(texts: list[str], labels: np.ndarray) -> Model:
    """Voters, then label model, classifier and threshold.

    If no voter fires for any text, the model scores every text with the share of toxic labels.
    """
    single = without_copies(texts)
    texts, labels = [texts[i] for i in single], labels[single]
    suggested = find_voters(texts, labels)
    voters = [(f"{word}$", 1) for word in INSULTS] + [v for v in suggested if v[0].removesuffix("$") not in INSULTS]
    terms = sorted({term for term, _ in voters})
    known = matcher(terms)
    counts = np.array([count_terms(text, known, len(terms)) for text in texts]).reshape(len(texts), len(terms))
    if not counts.any():
        share = (float(labels.sum()) + 0.5) / (len(labels) + 1) if len(labels) else 0.01
        return Model([], np.empty(0), np.empty((0, 0)), [], np.empty(0), float(np.log(share / (1 - share))))
    posterior, accuracies, correlations = label_model(cast_votes(counts, terms, voters))
    weights = fit_classifier(np.log1p(counts), posterior)
    cut = best_cut(np.log1p(counts) @ weights[:-1] + weights[-1], labels)
    return Model(voters, accuracies, correlations, terms, weights[:-1], float(weights[-1]) - cut)


def fit_on_sample(documents: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id",
                  text: str = "text") -> Model:
    """A model fitted on at most ``SAMPLE_ROWS`` labelled documents.

    Rows without id or label are left out.  The sample is the same at every run.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("labelled"), F.col(label).alias("label")).dropDuplicates(["labelled"])
              .orderBy(F.xxhash64("labelled"), "labelled").limit(SAMPLE_ROWS))
    sample = (documents.select(F.col(doc_id).alias("labelled"), F.coalesce(text, F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "labelled").select("labelled", "text", "label").toArrow())
    sample = sample.sort_by("labelled")
    return fit(sample.column("text").to_pylist(), sample.column("label").to_numpy().astype(np.int64))


def score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``df`` with ``score``, the probability from 0 to 1 that a text is toxic (null: empty text)."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        known = matcher(model.terms)
        counts = np.array([count_terms(t, known, len(model.terms)) for t in texts_of(texts)])
        odds = np.log1p(counts.reshape(len(texts), -1)) @ model.weights + model.bias
        return [pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))]

    return with_columns(df, "score double", [text], compute)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by the CRC-32 of its id as text, never to be learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))

"""Quality rules for documents: plain counts, and distance from the usual make-up of a language.

A document is described by two histograms: its characters by class, and its words by
common word.  Each is compared with the same histogram of all documents in its
language by Jensen-Shannon distance.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.automaton import WordMemory
from tillcraft.llm.batches import apart, texts_of, with_columns, written

SYMBOLS = "[#*$%&|<>]"

# Character classes in the order of the histogram; letters in no listed range,
# marks and anything else count as "other".
CLASSES = ["lower", "upper", "digit", "sentence mark", "other mark", "symbol", "space", "line end", "other"]

# Frequent words of English, French, German and Spanish.
COMMON_WORDS = """
the of and to in is that it for was on are as with be by this at from or an have not but a
le la les de des du et un une en que qui dans pour au par sur est il elle ce ne pas plus
der die das und den von zu mit sich auf ist im dem nicht ein eine als auch es an werden aus
el los las y del se por con para su lo como más o pero sus le ya al una
""".split()

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Shorter texts are too noisy to compare.
MIN_CHARS_COMPARED = 500
MIN_WORDS_COMPARED = 100
MAX_CLASS_DISTANCE = 0.19
MAX_WORD_DISTANCE = 0.3

SYMBOL, SPACE, LINE_END = (CLASSES.index(name) for name in ("symbol", "space", "line end"))
_KEPT_WORDS = {word.encode(): number for number, word in enumerate(dict.fromkeys(COMMON_WORDS))}


def _class_of(code: int) -> int:
    char = chr(code)
    if char in " \t\r\v\f":
        return 6
    if char == "\n":
        return 7
    if char.islower():
        return 0
    if char.isupper():
        return 1
    if char.isdigit():
        return 2
    if char in ".,;:!?'\"-()":
        return 3 if char in ".,;:?'" else 4
    if re.match(SYMBOLS, char):
        return 5
    return 8


# The class of each of the first 1,024 characters: Latin, Greek and marks.
_CLASS_TABLE = np.array([_class_of(code) for code in range(1024)], np.uint8)


def class_histogram(text: str) -> np.ndarray:
    """Characters of the text by class."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.where(codes < 1024, _CLASS_TABLE[np.minimum(codes, 1023)], 8)
    return np.bincount(classes, minlength=len(CLASSES))


def _place(word: bytes) -> int:
    return _KEPT_WORDS.get(word.strip(b".,;:!?").lower(), len(_KEPT_WORDS))


_PLACES = WordMemory(_place)


def word_histogram(words: list[bytes]) -> np.ndarray:
    """Words by common word; the last place counts all others."""
    places = np.fromiter(map(_PLACES.__getitem__, words), np.int64, len(words))
    return np.bincount(places, minlength=len(_KEPT_WORDS) + 1)


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode().split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur twice or more, first occurrence included."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]
    windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[2:]
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(words), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    return int((twice | np.roll(twice, 1) | np.roll(twice, 2)).sum())


def describe(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the plain counts and both histograms of every whole text (null: no words)."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        rows, classes, common = [], [], []
        for value in texts_of(texts):
            words = value.encode().split()
            histogram = class_histogram(value)
            chars = int(histogram.sum() - histogram[SPACE] - histogram[LINE_END])
            rows.append((len(words), chars, int(histogram[SYMBOL]), duplicate_lines(value), repeated_words(words)))
            classes.append(histogram)
            common.append(word_histogram(words))
        return ([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)]
                + [pa.array(classes, pa.list_(pa.int64())), pa.array(common, pa.list_(pa.int64()))])

    return with_columns(df, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                            "n_repeat_words bigint, char_classes array<bigint>, common_words array<bigint>",
                        [text], compute)


def language_references(described: DataFrame, lang: str = "lang") -> DataFrame:
    """The summed histograms of each language's documents, one row for each language.

    A null language is one of its own.
    """
    def sums(column: str, size: int):
        return F.array(*(F.sum(F.col(column)[i]) for i in range(size)))

    return (described.groupBy(F.col(lang).alias("reference_lang"))
            .agg(sums("char_classes", len(CLASSES)).alias("class_reference"),
                 sums("common_words", len(_KEPT_WORDS) + 1).alias("word_reference")))


def fails_plain_rules():
    """True for a text with too few words or mostly repeated ones."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) between the rows of two histogram tables."""
    def share(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(rows.sum(1, keepdims=True), 1)

    def bits(rows: np.ndarray, middle: np.ndarray) -> np.ndarray:
        return (rows * np.log2(np.where(rows > 0, rows, 1) / np.where(rows > 0, middle, 1))).sum(1)

    p, q = share(left), share(right)
    m = (p + q) / 2
    return np.sqrt(np.maximum((bits(p, m) + bits(q, m)) / 2, 0))


def _table(rows: pa.Array, otherwise: pa.Array) -> np.ndarray:
    """Histogram rows as a table; a missing one is taken from ``otherwise``."""
    filled = pc.coalesce(rows, otherwise)
    return pc.list_flatten(filled).to_numpy(zero_copy_only=False).astype(float).reshape(len(filled), -1)


def measure(described: DataFrame, references: DataFrame, lang: str = "lang") -> DataFrame:
    """``described`` with the distances of each text from its language's histograms.

    A language without references has distance zero: there is nothing to compare with.
    """
    def compute(classes: pa.Array, words: pa.Array, usual_classes: pa.Array, usual_words: pa.Array) -> list[pa.Array]:
        return [pa.array(distance(_table(classes, classes), _table(usual_classes, classes))),
                pa.array(distance(_table(words, words), _table(usual_words, words)))]

    joined = described.join(references, F.col(lang).eqNullSafe(F.col("reference_lang")), "left")
    return with_columns(joined, "class_distance double, word_distance double",
                        ["char_classes", "common_words", "class_reference", "word_reference"],
                        compute).drop("reference_lang", "class_reference", "word_reference")


def is_unlike_its_language():
    """True for a text long enough to compare whose distances are too large."""
    return (((F.col("word_chars") >= MIN_CHARS_COMPARED) & (F.col("class_distance") > MAX_CLASS_DISTANCE))
            | ((F.col("n_words") >= MIN_WORDS_COMPARED) & (F.col("word_distance") > MAX_WORD_DISTANCE)))


def judge(df: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``df`` with plain counts, distances and the verdict ``kept``.

    ``base_failed`` marks texts that the plain rules reject.  Of the others, a text
    is rejected if its characters or its words are distributed unlike those of its
    language.  The references are summed over all documents that pass the plain
    rules, and then once more without those that differ from the first sums, so
    that junk does not count as usual.  A text too short to compare passes; null
    texts have no words and are rejected.  Columns of ``df`` that are named like an
    added one are replaced.
    """
    return apart(df, [text, lang], lambda documents: _judged(documents, text, lang))


def _judged(df: DataFrame, text: str, lang: str) -> DataFrame:
    described = written(describe(df, text), "described")
    sound = described.where(~fails_plain_rules()).select(lang, "n_words", "word_chars", "char_classes", "common_words")
    first = written(language_references(sound, lang), "references")
    alike = measure(sound, first, lang).where(~is_unlike_its_language())
    references = written(language_references(alike, lang), "references")
    return (measure(described, references, lang)
            .withColumn("base_failed", fails_plain_rules())
            .withColumn("kept", ~F.col("base_failed") & ~is_unlike_its_language())
            .drop("char_classes", "common_words"))

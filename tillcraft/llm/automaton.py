"""A deterministic automaton that accepts exactly the byte-pair segmentations of words.

Compilation starts from one state that loops on every base symbol and adds one
gadget for each merge ``u v -> w`` in rank order, following Berglund, Martens and
van der Merwe, "Constructing a BPE Tokenization DFA" (2024):

* the state reached by ``u`` loses its arc ``v``;
* wherever an arc ``u`` leaves a state, an arc ``w`` now leaves it too;
* the state reached by ``w`` is a copy of the one reached by ``v``.

A state is named by the token that leads into it.  The copies are kept as
references to what they copy, so that the table stays as small as the merge list;
an arc's presence is looked up once and then remembered.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array

import numpy as np
import regex

WORD_END = "</w>"

# What the word tokenizer's pre-split matches: English contractions, runs of
# letters, single digits, and runs of anything else but white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

# Characters str.split() treats as white space although Unicode does not.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

# Entries of the per-process word memories; a full memory starts again from empty.
REMEMBERED = 250_000
LONGEST_REMEMBERED = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Automaton:
    """Token-labelled automaton of a merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        size = max(vocabulary.values(), default=-1) + 1
        self.labels = [""] * size
        for label, token in vocabulary.items():
            self.labels[token] = label
        self.born, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.cut: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.tree: dict = {}
        for label, token in vocabulary.items():
            spelled, node = label.removesuffix(WORD_END), self.tree
            for symbol in spelled:
                node = node.setdefault(symbol, {})
            node["" if spelled == label else WORD_END] = token
        for rank, (first, second) in enumerate(merges):
            self._add_gadget(rank, first, second)

    def _add_gadget(self, rank: int, first: str, second: str) -> None:
        u, v, w = self.ids[first], self.ids[second], self.ids[first + second]
        self.cut.setdefault((u, v), rank)
        self.born[w], self.left[w], self.right[w] = rank, u, v

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that led into ``state``."""
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) >= REMEMBERED:
                self.arcs.clear()
            known = self.arcs[state, token] = self._derive(state, token)
        return known

    def _derive(self, p: int, t: int) -> bool:
        """Follow the copies back in time to the arc's origin, looking for a cut."""
        before = len(self.born)
        while True:
            if self.cut.get((p, t), before) < before:
                return False
            if self.born[t] < 0 and self.born[p] < 0:
                return True
            if self.born[t] >= self.born[p]:
                before, t = self.born[t] + 1, self.left[t]
            else:
                before, p = self.born[p], self.right[p]

    def _matches(self, word: str, at: int) -> list[tuple[int, int]]:
        """(token, end) of every arc label that ``word`` continues with, shortest first."""
        node, found, last = self.tree, [], len(word) - 1
        for i in range(at, last):
            node = node.get(word[i])
            if node is None:
                return found
            if "" in node:
                found.append((node[""], i + 1))
        node = node.get(word[last])
        if node is not None and WORD_END in node:
            found.append((node[WORD_END], last + 1))
        return found

    def segment(self, word: str) -> list[int]:
        """Token ids along the one accepted path that spells ``word`` (byte symbols).

        The longest arc is tried first.  A position that leads nowhere is never
        entered again, because only one accepted path leads to each position.
        """
        n, arcs = len(word), self.arcs
        path: list[int] = []
        ends: list[int] = []
        options = [self._matches(word, 0)]
        dead: set[int] = set()
        state = -1
        while True:
            choices = options[-1]
            while choices:
                token, end = choices.pop()
                if end not in dead and (state < 0 or arcs.get((state, token)) or self.has_arc(state, token)):
                    path.append(token)
                    if end == n:
                        return path
                    ends.append(end)
                    state = token
                    options.append(self._matches(word, end))
                    break
            else:
                if not path:
                    raise ValueError(f"no segmentation of {word!r}")
                options.pop()
                path.pop()
                dead.add(ends.pop())
                state = path[-1] if path else -1

    @functools.cached_property
    def labels_from(self) -> dict:
        """The tree of arc labels: for each symbol the tree below it, the token that ends there
        inside a word, and the one that ends there at a word's end."""
        def compiled(node: dict) -> dict:
            return {symbol: (compiled(below), below.get(""), below.get(WORD_END))
                    for symbol, below in node.items() if symbol not in ("", WORD_END)}
        return compiled(self.tree)

    def prefix_counts(self, word: str) -> list[int]:
        """Token count of ``word[:i]`` as a word of its own, for i from 1 to its length.

        Dynamic programming from left to right: every position has one accepted path,
        and each arc that goes on from it ends a path to a later position.
        """
        n, arcs, root = len(word), self.arcs, self.labels_from
        last: list[int | None] = [-1] + [None] * n
        tokens, whole = [0] * (n + 1), [0] * n
        for start in range(n):
            state, below, count = last[start], root, tokens[start] + 1
            for end in range(start, n):
                node = below.get(word[end])
                if node is None:
                    break
                below, token, final = node
                if token is not None and last[end + 1] is None and (state < 0 or arcs.get((state, token)) or self.has_arc(state, token)):
                    last[end + 1], tokens[end + 1] = token, count
                if final is not None and not whole[end] and (state < 0 or arcs.get((state, final)) or self.has_arc(state, final)):
                    whole[end] = count
        return whole


class WordMemory(dict):
    """Results for words seen before; computes and keeps those of new words."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str):
        result = self.compute(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = result
        return result


class WordTokenizer:
    """Encoding, decoding and prefix counts for a lower-casing word-level vocabulary.

    Text is composed (NFC) and split at white space; each word is lower-cased and
    cut into pieces, and each piece is one word for the automaton.  Special strings
    in a text become their own ids.
    """

    def __init__(self, description: str):
        data = json.loads(description)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in data["model"]["merges"]]
        self.automaton = Automaton(data["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.labels = dict(enumerate(self.automaton.labels)) | {i: s for s, i in self.special.items()}
        self.symbols = dict(enumerate(byte_symbols()))
        self.pieces = WordMemory(lambda piece: self.automaton.segment(self._spell(piece)))
        self.packed = WordMemory(self._pack)
        self.piece_counts = WordMemory(self.automaton.prefix_counts)
        self.counts = WordMemory(self._count_prefixes)

    def compose(self, text: str) -> str:
        """The text in composed form, special strings untouched."""
        if "<|" not in text:
            return unicodedata.normalize("NFC", text)
        return "".join(p if p in self.special else unicodedata.normalize("NFC", p)
                       for p in self.special_pattern.split(text))

    @staticmethod
    def words(composed: str) -> list[str]:
        if SEPARATORS.search(composed):
            return [w for w in WHITE_SPACE.split(composed) if w]
        return composed.split()

    def _parts(self, word: str) -> list[str]:
        return self.special_pattern.split(word) if "<|" in word else [word]

    def _spell(self, piece: str) -> str:
        if piece.isascii() and piece.isprintable():
            return piece
        return piece.encode().decode("latin-1").translate(self.symbols)

    def _pack(self, word: str) -> bytes:
        ids: list[int] = []
        for part in self._parts(word):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for piece in PIECES.findall(lower(part)):
                ids += self.pieces[piece]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.packed.__getitem__, self.words(self.compose(text))))

    def decode(self, ids: bytes) -> str:
        """The arc labels of packed ids, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _count_prefixes(self, word: str) -> array:
        """Token counts of ``word[:1]``, ``word[:2]`` and so on."""
        counts, base, before = array("I"), 0, ""
        if word.isascii() and word.isprintable() and "'" not in word and "<|" not in word:
            # Each character is one symbol here.
            for piece in PIECES.findall(word.lower()):
                found = self.piece_counts[piece]
                counts.extend([base + n for n in found] if base else found)
                base = counts[-1]
            return counts
        for part in self._parts(word):
            if part in self.special:
                # Cut short, the special string is ordinary text that runs on from what precedes it.
                cut_short = self._count_ordinary(before + part)[len(before):-1]
                done = counts[-1] if counts else 0
                counts.extend(base + n for n in cut_short)
                base = done + 1
                counts.append(base)
            else:
                counts.extend(base + n for n in self._count_ordinary(part))
                before = part
        return counts

    def _count_ordinary(self, part: str) -> list[int]:
        counts, base = [], 0
        low = lower(part)
        for piece in PIECES.findall(low):
            spelled = self._spell(piece)
            found = self.piece_counts[spelled]
            if len(spelled) != len(piece):
                ends = np.cumsum([len(c.encode()) for c in piece]) - 1
                found = [found[i] for i in ends]
            if piece[0] == "'" and piece[-1].isalpha():
                # A contraction cut short is an apostrophe and letters of their own.
                for cut in range(1, len(piece)):
                    found[cut - 1] = sum(self.piece_counts[x][-1] for x in PIECES.findall(piece[:cut]))
            counts += [base + n for n in found]
            base = counts[-1]
        if len(low) != len(part):
            ends = np.cumsum([len(lower(c)) for c in part]) - 1
            counts = [counts[i] for i in ends]
        return counts

    def prefix_counts(self, text: str) -> np.ndarray:
        """Token count of the first i characters of the composed text, for i from 1."""
        composed = self.compose(text)
        counts, at, base = np.zeros(len(composed), np.int64), 0, 0
        for word in self.words(composed):
            start = composed.index(word, at)
            counts[at:start] = base
            at = start + len(word)
            counts[start:at] = np.frombuffer(self.counts[word], np.uint32) + np.int64(base)
            base = int(counts[at - 1])
        counts[at:] = base
        return counts

    def budget(self, text: str, limit: int) -> tuple[int, int]:
        """(token count of the text, longest prefix in characters with ``limit`` tokens at most).

        Both are read from the prefix counts of its words; nothing is encoded.
        """
        composed = self.compose(text)
        words = self.words(composed)
        tables = list(map(self.counts.__getitem__, words))
        ends = np.cumsum(np.fromiter((table[-1] for table in tables), np.int64, len(words)))
        total = int(ends[-1]) if words else 0
        if total <= limit:
            return total, len(composed)
        over = int(np.searchsorted(ends, limit, "right"))
        at = 0
        for word in words[:over]:
            at = composed.index(word, at) + len(word)
        start = composed.index(words[over], at)
        left = limit - (int(ends[over - 1]) if over else 0)
        fits = [i for i, n in enumerate(tables[over], 1) if n <= left]
        return total, start + (fits[-1] if fits else 0)


def lower(word: str) -> str:
    """Lower case letter by letter, without a special form for a final sigma."""
    return word.replace("Σ", "σ").lower()


@functools.lru_cache(maxsize=2)
def tokenizer(description: str) -> WordTokenizer:
    """The tokenizer of a vocabulary description, compiled once in each process."""
    return WordTokenizer(description)

"""Restore words obfuscated with leetspeak, inserted spacing or repeated characters.

Obfuscation is modelled as a noisy channel from the intended text to the observed text. Each
ambiguous word is expanded into a lattice of candidate characters, and the Viterbi algorithm finds
the most likely decoding under the channel model and a character n-gram model of the corpus.
Fragments of any length are merged the same way when they are more likely to be a single word.
"""

import math
import re
import string
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.words import iter_slices

ORDER = 4
# The model's alphabet: a word break, a to z, and five classes for all other letters.
_NUM_SYMBOLS = 32
_WORD_BREAK = 0

# Common leetspeak glyphs mapped to their candidate letters.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "()": "o",
    "/\\": "a",
    "\\/": "v",
    "|)": "d",
    "|<": "k",
    "|_": "l",
    "vv": "w",
    "|-|": "h",
    "*": "aeiou",
}
_SPACERS = " .-_*/~"
# Invisible spacers: soft hyphen, zero-width space and joiners, and byte order mark.
_INVISIBLE = str.maketrans("", "", "\u00ad\u200b\u200c\u200d\u2060\ufeff")

# Channel model log probabilities.
_SUBSTITUTION_LOG_PROB = math.log(0.05)
_SPACER_INSERTION_LOG_PROB = math.log(0.05)
_GAP_REMOVAL_LOG_ODDS = _SPACER_INSERTION_LOG_PROB - math.log1p(
    -math.exp(_SPACER_INSERTION_LOG_PROB)
)
# When nearly every letter is spaced out, a gap is much more likely to be an insertion.
_LETTER_SPACING_LOG_PROB = math.log(0.8)
_FIRST_REPEAT_LOG_PROB = math.log(0.05)
_EXTRA_REPEAT_LOG_PROB = math.log(0.8)
_NOISE_SYMBOL_LOG_PROB = math.log(1e-4)

# Three or more evenly spaced single characters, optionally enclosed in quotes or brackets.
_SPACED_RUN = re.compile(
    r""" ["'(\[«“‘„¡¿]?(\S( ++)\S(?:\2\S)+)(?=[.,;:!?"')\]»“”’…]* )"""
)
_EDGE_PUNCTUATION = "".join(set(string.punctuation) - set("!$(+@|/\\")) + "¡¿«»“”‘’…"
# A word that does not match this pattern has only one path through its lattice.
_OBFUSCATION_PATTERN = re.compile(r"[\W\d_]|(.)\1|vv")
_MAX_CACHED_WORD_LENGTH = 40


def _symbol(character: str) -> int:
    if not character.isalpha():
        return _WORD_BREAK
    code_point = ord(character.lower()[0])
    return code_point - ord("a") + 1 if code_point < 128 else 27 + code_point % 5


def count_char_ngrams(texts: pa.Array) -> np.ndarray:
    """Count n-grams of ``ORDER`` symbols, resetting the history at every word break."""
    joined = " ".join(["", *filter(None, texts.to_pylist()), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points)
    lookup[lookup > 0] = [
        _symbol(chr(code_point)) for code_point in np.flatnonzero(lookup)
    ]
    symbols = lookup.astype(np.int32)[code_points]
    ngrams = symbols.copy()
    in_word = symbols[:-1] != _WORD_BREAK
    for _ in range(ORDER - 1):
        ngrams[1:] = ngrams[:-1] * in_word * _NUM_SYMBOLS + symbols[1:]
    counts = np.bincount(ngrams, minlength=_NUM_SYMBOLS**ORDER)
    counts[_WORD_BREAK] = 0
    return counts


def smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to conditional log probabilities using Witten-Bell interpolation."""
    probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
    for history_length in range(ORDER):
        observed = counts.reshape(-1, _NUM_SYMBOLS**history_length, _NUM_SYMBOLS).sum(
            axis=0
        )
        n_types = np.maximum(np.count_nonzero(observed, axis=1, keepdims=True), 1)
        lower_order = np.tile(probs, (len(observed) // len(probs), 1))
        probs = (observed + n_types * lower_order) / (
            observed.sum(axis=1, keepdims=True) + n_types
        )
    return np.log(probs).astype(np.float32).ravel()


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on all texts. The table is 4 MB regardless of corpus size."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"], 2**20):
                counts += count_char_ngrams(texts)
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "gram BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_SYMBOLS**ORDER, np.int64)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return smooth_counts(counts)


def _candidate_arcs(
    observed: str, pos: int, gap_log_prob: float
) -> list[tuple[int, str, float]]:
    """Return the lattice arcs at ``pos`` as (characters consumed, output, log probability)."""
    character = observed[pos]
    if character.isalpha():
        arcs = [(1, character, 0.0)]
    elif character in _SPACERS:
        arcs = [(1, " ", math.log1p(-math.exp(gap_log_prob))), (1, "", gap_log_prob)]
    else:
        arcs = [(1, " ", _NOISE_SYMBOL_LOG_PROB if character in LEET else 0.0)]
    for length in range(1, min(3, len(observed) - pos) + 1):
        for letter in LEET.get(observed[pos : pos + length], ""):
            arcs.append((length, letter, _SUBSTITUTION_LOG_PROB))
    if observed.endswith(character, 0, pos):
        is_elongated = character * 3 in observed[max(pos - 2, 0) : pos + 2]
        arcs.append(
            (1, "", _EXTRA_REPEAT_LOG_PROB if is_elongated else _FIRST_REPEAT_LOG_PROB)
        )
    return arcs


def _find_ambiguous_gaps(
    symbols: np.ndarray, gaps: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Flag gaps where the preceding word more likely continues into one or more later fragments.

    An unflagged gap cannot be the first one removed from a word in the best decoding, since keeping
    it would score higher. ``symbols`` must be padded with word breaks, and ``gaps`` index into it.
    """
    prev1, prev2, prev3 = (symbols[gaps - offset] for offset in range(1, ORDER))
    joined = (
        (prev3 * (prev2 > 0) * _NUM_SYMBOLS + prev2) * _NUM_SYMBOLS + prev1
    ) * _NUM_SYMBOLS
    gain = _GAP_REMOVAL_LOG_ODDS - log_probs[joined]
    split = 0
    pos = gaps + 1
    is_ambiguous = False
    for _ in range(ORDER - 1):
        symbol = symbols[pos]
        joined, split = joined + symbol, split + symbol
        gain += log_probs[joined] - log_probs[split]
        joined = joined * _NUM_SYMBOLS & (_NUM_SYMBOLS**ORDER - 1)
        split = split * _NUM_SYMBOLS
        is_word_end = symbols[pos + 1] == _WORD_BREAK
        is_ambiguous |= is_word_end & (gain + log_probs[joined] > log_probs[split])
        pos += 1 + is_word_end
    return (is_ambiguous | (gain > 0)) & (prev1 > 0) & (symbols[gaps + 1] > 0)


class Deobfuscator(dict[str, str]):
    """Restores text using a character model, and maps each observed word to its decoded form.

    Only short words are cached, up to ``remembered`` entries, so memory stays bounded even for
    texts with no spaces.
    """

    def __init__(self, character_model: np.ndarray, remembered: int = 2**18) -> None:
        super().__init__()
        self._characters = character_model
        self._log_chance = memoryview(character_model)
        self._symbol = lru_cache(None)(_symbol)
        self._symbols = np.full(sys.maxunicode + 1, -1, np.int8)
        self._room = remembered

    def __missing__(self, word: str) -> str:
        restored = self._restore_word(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._room:
                self.clear()
            self[word] = restored
        return restored

    def restore(self, text: str | None) -> str:
        """Return the deobfuscated text in lowercase, with single spaces and no punctuation."""
        lowered = f" {(text or '').lower()} "
        for whitespace in "\n\r\t\N{NO-BREAK SPACE}":
            lowered = lowered.replace(whitespace, " ")
        collapsed = _SPACED_RUN.sub(
            lambda match: " " + self[" ".join(match[1].split())], lowered
        )
        return self._rejoin(
            " ".join(filter(None, map(self.__getitem__, collapsed.split())))
        )

    def _rejoin(self, text: str) -> str:
        """Score every space and re-segment each run of fragments that may contain a split word."""
        padded = f"{'.' * ORDER} {text} {'.' * 2 * ORDER}"
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        symbols = self._symbols.take(code_points)
        if symbols.min() < 0:
            uncached = np.unique(code_points[symbols < 0])
            self._symbols[uncached] = [
                _symbol(chr(code_point)) for code_point in uncached
            ]
            symbols = self._symbols.take(code_points)
        gaps = np.flatnonzero(code_points == ord(" "))
        is_ambiguous = _find_ambiguous_gaps(
            symbols.astype(np.intp), gaps, self._characters
        )
        if not is_ambiguous.any():
            return text

        # Gap n precedes fragment n.
        fragments = [*text.split(" "), ""]
        segments = []
        cursor = 0
        for gap in np.flatnonzero(is_ambiguous).tolist():
            if gap <= cursor or not (fragments[gap - 1] + fragments[gap]).isalpha():
                continue
            segments += fragments[cursor : gap - 1]
            cursor = gap + 1
            # After a short fragment, the n-gram history still includes the text before it.
            while fragments[cursor].isalpha() and (
                len(fragments[cursor - 1]) < ORDER - 1 or is_ambiguous[cursor]
            ):
                cursor += 1
            segments.append(self._regroup(fragments[gap - 1 : cursor]))
        return " ".join(segments + fragments[cursor:-1])

    def _regroup(self, fragments: list[str]) -> str:
        """Choose word boundaries between already decoded fragments using the Viterbi algorithm."""
        n_histories = _NUM_SYMBOLS ** (ORDER - 1)
        log_probs = self._log_chance
        paths = [(_WORD_BREAK, 0.0, None)]
        for fragment in fragments:
            best = {}
            symbols = list(map(self._symbol, fragment))
            for history, score, backpointer in paths:
                for symbol in symbols:
                    ngram = history * _NUM_SYMBOLS + symbol
                    score += log_probs[ngram]
                    history = ngram % n_histories
                if history not in best or score > best[history][0]:
                    best[history] = (score, (fragment, backpointer))
            paths, best_score = [], -math.inf
            for history, (score, backpointer) in best.items():
                paths.append((history, score + _GAP_REMOVAL_LOG_ODDS, backpointer))
                if (
                    score := score + log_probs[history * _NUM_SYMBOLS + _WORD_BREAK]
                ) > best_score:
                    best_score, best_backpointer = score, backpointer
            paths.append((_WORD_BREAK, best_score, (" ", best_backpointer)))
        return _backtrack_text(best_backpointer)

    def _restore_word(self, word: str) -> str:
        if not word.isascii():
            word = unicodedata.normalize("NFKC", word.translate(_INVISIBLE)).lower()
        word = word.lstrip(_EDGE_PUNCTUATION).rstrip(_EDGE_PUNCTUATION + "!")
        if not _OBFUSCATION_PATTERN.search(word):
            return word
        if not any(map(str.isalpha, word)):
            return " ".join(re.findall(r"\d+", word))
        return self.decode(word)

    def decode(self, observed: str) -> str:
        """Return the most likely decoding of a lowercase string."""
        gap_log_prob = (
            _LETTER_SPACING_LOG_PROB
            if 3 * sum(map(observed.count, _SPACERS)) > len(observed)
            else None
        )
        observed += " "
        n_histories = _NUM_SYMBOLS ** (ORDER - 1)
        log_probs = self._log_chance
        # Best path to each upcoming position: position -> history -> (score, backpointer).
        trellis: dict[int, dict[int, tuple]] = {0: {_WORD_BREAK: (0.0, None)}}
        for pos in range(len(observed)):
            paths = trellis.pop(pos).items()
            is_last = pos == len(observed) - 1
            arcs = (
                [(1, " ", 0.0)]
                if is_last
                else _candidate_arcs(
                    observed, pos, gap_log_prob or _SPACER_INSERTION_LOG_PROB
                )
            )
            for length, output, channel_log_prob in arcs:
                best = trellis.setdefault(pos + length, {})
                symbol = self._symbol(output)
                for history, (score, backpointer) in paths:
                    score += channel_log_prob
                    if output and (symbol or history):
                        ngram = history * _NUM_SYMBOLS + symbol
                        score += log_probs[ngram]
                        history = ngram % n_histories if symbol else _WORD_BREAK
                    if history not in best or score > best[history][0]:
                        best[history] = (score, (output, backpointer))

        return _backtrack_text(trellis[len(observed)][_WORD_BREAK][1])


def _backtrack_text(backpointer: tuple | None) -> str:
    outputs = []
    while backpointer:
        output, backpointer = backpointer
        outputs.append(output)
    return " ".join("".join(reversed(outputs)).split())

"""Heuristic labeling functions and hashed text features for the quality classifier."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

from isotherm.llm.arrays import run_start_mask, hash_windows, hash_words

N_FEATURES = 1 << 15
GOOD, ABSTAIN, BAD = 1, 0, -1

# The most frequent function words of English, German, French and Spanish.
_FUNCTION_WORDS = frozenset(
    "the of and to a in is that it for was on with as be "
    "der die und den von zu das mit sich ist nicht "
    "de la le et les des en un du une que est "
    "el y los se del las por con".split()
)
_NUM_CODE_POINTS = 0x20001
_MAX_SHAPE_CHARS = 8


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return " "
    if category[0] in "LM":
        return "A" if character.isupper() else "a"
    if category[0] == "N":
        return "9"
    for punctuation_group in (".。।", "!?¡¿！？؟", ",;:、，；：،", "'\""):
        if character in punctuation_group:
            return punctuation_group[0]
    return "'" if category in ("Pd", "Ps", "Pe", "Pi", "Pf") else "#"


@cache
def _build_char_class_table() -> np.ndarray:
    """Map code points to classes: space, letter, capital, digit, four punctuation types, symbol."""
    return np.array(
        [
            ord(_classify_char(chr(code_point)))
            for code_point in range(_NUM_CODE_POINTS)
        ],
        np.uint8,
    )


class TextProfile:
    """Statistics for one text. Word shapes encode character classes: ``Hello,`` becomes ``Aa,``."""

    def __init__(self, text: str) -> None:
        classes = _build_char_class_table().take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        self._class_counts = np.bincount(classes, minlength=128).tolist()
        is_punctuation = classes < ord("9")
        self.shapes = Counter(
            classes[run_start_mask(classes) | is_punctuation].tobytes().split()
        )
        words = text.lower().split()
        self.words = Counter(words)
        self.n_words = len(words)
        hashes = hash_words(map(str.encode, words))
        trigrams = np.sort(hash_windows(hashes, "111"))
        self.stutter = np.count_nonzero(hashes[1:] == hashes[:-1]) / max(len(words), 1)
        self.echo = np.count_nonzero(trigrams[1:] == trigrams[:-1]) / max(len(words), 1)

    def share_of_chars(self, classes: str, among: str = "aA9.!,'#") -> float:
        count, total = (
            sum(self._class_counts[ord(c)] for c in group) for group in (classes, among)
        )
        return count / max(total, 1)

    def share_of_shapes(self, predicate: Callable[[bytes], bool]) -> float:
        return (
            sum(count for shape, count in self.shapes.items() if predicate(shape))
            / self.n_words
        )


class LabelingFunction(NamedTuple):
    """A heuristic that votes when a metric reaches its good or bad threshold, or else abstains."""

    name: str
    min_words: int
    good: float
    bad: float
    measure: Callable[[TextProfile], float]

    def vote(self, profile: TextProfile) -> int:
        if profile.n_words < self.min_words:
            return ABSTAIN
        scaled_metric = (self.measure(profile) - self.good) / (self.bad - self.good)
        return BAD if scaled_metric >= 1 else GOOD if scaled_metric <= 0 else ABSTAIN


def _symbol_word_ratio(profile: TextProfile) -> float:
    return profile.share_of_shapes(lambda shape: b"#" in shape or b"!!" in shape)


def _non_alpha_word_ratio(profile: TextProfile) -> float:
    return profile.share_of_shapes(lambda shape: b"a" not in shape.lower())


def _function_word_ratio(profile: TextProfile) -> float:
    return sum(profile.words.get(word, 0) for word in _FUNCTION_WORDS) / profile.n_words


def _log_type_token_ratio(profile: TextProfile) -> float:
    """Return Herdan's C, a log type-token ratio that is largely independent of text length."""
    return math.log(len(profile.words)) / math.log(profile.n_words)


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", 1, 0.02, 0.08, lambda p: p.share_of_chars("#")),
    LabelingFunction(
        "capitals", 3, 0.2, 0.6, lambda p: p.share_of_chars("A", among="aA")
    ),
    LabelingFunction("decorated words", 1, 0.1, 0.35, _symbol_word_ratio),
    LabelingFunction("letters", 20, 0.85, 0.7, lambda p: p.share_of_chars("aA")),
    LabelingFunction("letterless words", 20, 0.2, 0.35, _non_alpha_word_ratio),
    LabelingFunction("function words", 30, 0.1, 0.03, _function_word_ratio),
    LabelingFunction(
        "sentence ends", 50, 0.002, 0.0005, lambda p: p.share_of_chars(".!")
    ),
    LabelingFunction(
        "top word", 20, 0.2, 0.3, lambda p: max(p.words.values()) / p.n_words
    ),
    LabelingFunction("stutter", 8, 0.1, 0.3, lambda p: p.stutter),
    LabelingFunction("repeated phrases", 20, 0.2, 0.6, lambda p: p.echo),
    LabelingFunction("vocabulary", 8, 0.82, 0.76, _log_type_token_ratio),
)


def votes(profile: TextProfile) -> list[int]:
    """Return the vote of each labeling function."""
    return [lf.vote(profile) for lf in LABELING_FUNCTIONS]


def extract_hashed_features(profile: TextProfile) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and values of word, word shape and repetition features. Indices may repeat."""
    shapes = [b"shape " + shape[:_MAX_SHAPE_CHARS] for shape in profile.shapes]
    feature_names = [
        *map(str.encode, profile.words),
        *shapes,
        b"word again",
        b"phrase again",
    ]
    counts = np.array([*profile.words.values(), *profile.shapes.values()])
    values = np.append(
        counts / max(profile.n_words, 1), [profile.stutter, profile.echo]
    )
    return (hash_words(feature_names) % np.uint64(N_FEATURES)).astype(np.int32), values

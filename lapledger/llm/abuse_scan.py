"""Fuzzy-matches lexicon terms in text and weights each match by its context."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from lapledger.llm.texts import (
    Words,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

EVIDENCE_SCHEMA = "struct<abuse: double, peak: double, n_terms: long, n_misspelt: long, n_quoted: long>"

# English, German, French and Spanish cue words for reported speech or negation, and for second-person address.
_REPORTED_SPEECH_WORDS = """
    called insult never not quote quoted said says slur term word wrote
    begriff nannte sagte schrieb wort zitat cité dit écrit mot terme dijo escribió llamó palabra término
""".split()
_SECOND_PERSON_WORDS = (
    "you your yourself dein deine dich dir du toi tu vous eres tú usted".split()
)
# Leetspeak characters and the letters they map to, aligned by position.
_LEET_CHARS = "013457@$"
_LEET_REPLACEMENTS = "oieastas"
_QUOTE = '"'
# Matches obfuscation within a word: an invisible character, or an asterisk in place of a letter.
_OBFUSCATION_PATTERN = r"\p{Cf}|(\pL)\*(\pL)"


@dataclass(frozen=True)
class AbuseScanner:
    """Scores text using a weighted lexicon and context multipliers.

    ``ordinary`` is an allowlist of legitimate words that resemble a term, such as "closer" for "loser".
    """

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    ordinary: tuple[str, ...] = ()
    per_edit: float = 0.7
    if_quoted: float = 0.1
    if_reported: float = 0.5
    if_addressed: float = 2.0
    cue_words: int = 4
    window_words: int = 40

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index (or ``NO_TERM``) and edit distance for each normalised word."""
        term_ids, edit_distances = _build_automaton(self.terms).match(words)
        return np.where(_is_in(words, self.ordinary), NO_TERM, term_ids), edit_distances

    def evidence(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's total match weight (``abuse``), maximum weight in any window (``peak``) and match counts.

        A match is quoted if enclosed by quotation marks that are each within a window of it, and reported if shortly
        preceded by a cue such as "said" or "not". Otherwise, a nearby second-person word increases its weight.
        """
        words = plain_words(texts)
        term_ids, edit_distances = self.match(words.vocabulary)
        hits = np.flatnonzero((term_ids != NO_TERM)[words.codes])
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1
        term_ids = term_ids[words.codes[hits]]
        edit_distances = edit_distances[words.codes[hits]]

        def get_window_bounds(
            positions: np.ndarray, before: int, after: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the index range of sorted ``positions`` within each hit's window, clipped to its text."""
            start = np.maximum(hits - before, words.bounds[text_indices])
            stop = np.minimum(hits + after + 1, words.bounds[text_indices + 1])
            return np.searchsorted(positions, start), np.searchsorted(positions, stop)

        def count_cues(cues: list[str], before: int, after: int) -> np.ndarray:
            start, stop = get_window_bounds(
                np.flatnonzero(_is_in(words.vocabulary, cues)[words.codes]),
                before,
                after,
            )
            return stop - start

        is_quoted = (count_cues([_QUOTE], len(words.codes), 0) % 2 == 1) & (
            count_cues([_QUOTE], self.window_words, 0) > 0
        )
        is_quoted &= count_cues([_QUOTE], 0, self.window_words) > 0
        is_reported = count_cues(_REPORTED_SPEECH_WORDS, self.cue_words, 0) > 0
        is_addressed = (
            count_cues(_SECOND_PERSON_WORDS, self.cue_words, self.cue_words) > 0
        )
        context_multipliers = np.select(
            [is_quoted, is_reported, is_addressed],
            [self.if_quoted, self.if_reported, self.if_addressed],
            1.0,
        )
        weights = (
            np.array(self.weights, float)[term_ids]
            * self.per_edit**edit_distances
            * context_multipliers
        )
        start, stop = get_window_bounds(hits, 0, self.window_words)
        prefix_sums = np.append(0, np.cumsum(weights))
        peaks = np.zeros(len(texts))
        np.maximum.at(peaks, text_indices, prefix_sums[stop] - prefix_sums[start])
        hit_offsets = np.searchsorted(hits, words.bounds)
        columns = {
            "abuse": np.diff(prefix_sums[hit_offsets]).round(6),
            "peak": peaks.round(6),
            "n_terms": np.diff(hit_offsets),
            "n_misspelt": np.diff(lengths_to_offsets(edit_distances > 0)[hit_offsets]),
            "n_quoted": np.diff(lengths_to_offsets(is_quoted)[hit_offsets]),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def plain_words(texts: pa.Array) -> Words:
    """Tokenise into lowercase words, removing punctuation and obfuscation. Each quotation mark becomes a token."""

    def normalise(words: pa.Array) -> pa.Array:
        words = pc.replace_substring_regex(
            pc.utf8_lower(words), '["“”„«»]', f" {_QUOTE} "
        )
        for leet_char, letter in zip(_LEET_CHARS, _LEET_REPLACEMENTS):
            words = pc.replace_substring(words, leet_char, letter)
        words = _collapse_repeated_chars(
            pc.replace_substring_regex(words, _OBFUSCATION_PATTERN, r"\1\2")
        )
        return pc.replace_substring_regex(words, rf"[^\pL\pM\pN{_QUOTE}]+", " ")

    return Words.of(texts).rewritten(normalise)


def _collapse_repeated_chars(words: pa.Array) -> pa.Array:
    """Collapse runs of the same ASCII character to two, so an elongated word is one edit from its term."""
    data, offsets = get_bytes_and_offsets(words)
    is_repeat = (data == np.roll(data, 1)) & (data < 0x80)
    is_repeat[offsets[:-1][np.diff(offsets) > 0]] = False
    keep_mask = ~(is_repeat & np.roll(is_repeat, 1))
    return to_binary_array(
        data[keep_mask], lengths_to_offsets(keep_mask)[offsets]
    ).cast(pa.string())


def _is_in(words: pa.Array, values: list[str] | tuple[str, ...]) -> np.ndarray:
    return pc.is_in(words, pa.array(values, words.type)).to_numpy(zero_copy_only=False)


@lru_cache(maxsize=1)
def _build_automaton(terms: tuple[str, ...]) -> FuzzyLexicon:
    return FuzzyLexicon(terms)

"""Lexicon and regex labelling functions that vote on whether a text is toxic."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.arrays import (
    PREFIX_BYTE_MASKS,
    GOLDEN_RATIO_64,
    segment_ids,
    split_words,
    count_values,
)

# Common abusive English words, by category. Other languages are learned from labelled examples.
SEED_LEXICONS = {
    "stupidity": "idiot idiots moron morons imbecile cretin stupid dumb dimwit halfwit brainless",
    "contempt": "loser losers pathetic worthless useless clown clowns coward freak creep",
    "disgust": "disgusting vile repulsive filth filthy scum scumbag trash vermin parasite",
    "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole dickhead",
    "violence": "kill murder stab strangle slaughter lynch exterminate",
}

# RE2 patterns for abuse that single-word lookups cannot detect.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:kill yourself|hope you die|i(?:'ll| will) (?:kill|hurt|find) you)\b",
    "disguised": r"(?i)\b(?:1d[i1][o0]t|id1[o0]t|idi0t|m0r[o0]n|stup1d|l0ser|f\*+c?k|sh[1!*]t)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}",
    "exclaiming": r"[!?]{3,}",
}

# Word prefixes of these byte lengths are also counted, as stems, to match inflected forms.
STEM_BYTES = (3, 4, 5, 6, 7)

# A stem is dense in a text if it occurs at least once per this many words.
DENSE_WORDS = 300

# A term is a hash. This bit flags its high-frequency variant; the lower bits can hold a text index.
_HIGH_FREQUENCY_FLAG = 1 << 16
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_FILTER_BITS = 18


class TermCounts(NamedTuple):
    """The `count` of each `term` in each `text` that contains it, grouped by term."""

    term: np.ndarray
    text: np.ndarray
    count: np.ndarray


def count_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> TermCounts:
    """Count the lowercased words and stems in a block of texts, limited to `vocabulary` if given.

    A stem that is sparse in its text counts once, since harmless words may share the prefix. A
    dense stem that occurs in several word forms also yields a separate high-frequency term.
    """
    words = split_words(pc.utf8_lower(texts), _IS_LETTER)
    text_ids = segment_ids(words.counts)
    hash_filter = np.full(1 << _FILTER_BITS, vocabulary is None)
    if vocabulary is not None:
        hash_filter[vocabulary >> (64 - _FILTER_BITS)] = True

    def find_candidates(hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            hash_filter.take(hashes.view(np.int64) >> (64 - _FILTER_BITS))
        )

    word_keys = _hashes_to_terms(words.hashes) | text_ids
    stem_keys = []
    form_keys = []
    for size in STEM_BYTES:
        hashes = (words.heads & PREFIX_BYTE_MASKS[size]) * GOLDEN_RATIO_64
        candidates = find_candidates(hashes)
        candidates = candidates[words.heads[candidates] > PREFIX_BYTE_MASKS[size - 1]]
        stem_keys.append(_hashes_to_terms(hashes[candidates]) | text_ids[candidates])
        form_keys.append(stem_keys[-1][~pd.Index(word_keys[candidates]).duplicated()])

    (stems, counts), (_, n_forms) = count_values(
        np.concatenate(stem_keys)
    ), count_values(np.concatenate(form_keys))
    is_dense = counts * DENSE_WORDS >= words.counts[stems % _HIGH_FREQUENCY_FLAG]
    is_high_frequency = is_dense & (n_forms > 1)
    parts = [
        count_values(word_keys[find_candidates(words.hashes)]),
        (stems, np.where(is_dense, counts, 1)),
        (stems[is_high_frequency] + _HIGH_FREQUENCY_FLAG, counts[is_high_frequency]),
    ]
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    text_idx = keys % _HIGH_FREQUENCY_FLAG
    in_vocab = (
        slice(None) if vocabulary is None else np.isin(keys - text_idx, vocabulary)
    )
    return TermCounts((keys - text_idx)[in_vocab], text_idx[in_vocab], counts[in_vocab])


def words_to_terms(words: Iterable[str]) -> np.ndarray:
    """Return the term hashes of whole words, without their stems."""
    return _hashes_to_terms(
        split_words(pa.array([" ".join(words).lower()]), _IS_LETTER).hashes
    )


@dataclass(frozen=True)
class LabellingFunctions:
    """One labelling function per lexicon and per pattern, plus one for repeated lexicon hits."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns, "repeated"]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean vote matrix with a row per text and a column per entry in `names`."""
        hits = count_terms(texts, np.concatenate(list(self.lexicons.values())))
        votes = [
            np.bincount(hits.text[np.isin(hits.term, terms)], minlength=len(texts)) > 0
            for terms in self.lexicons.values()
        ]
        votes += [
            np.asarray(pc.match_substring_regex(texts, p))
            for p in self.patterns.values()
        ]
        votes.append(np.bincount(hits.text, hits.count, len(texts)) > 2)
        return np.stack(votes, axis=1)


def _hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & -(2 * _HIGH_FREQUENCY_FLAG)

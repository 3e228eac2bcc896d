"""Dense text features for the toxicity model."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stationlake.llm.arrays import (
    from_binary,
    mix64,
    sizes_to_offsets,
    reduce_groups,
    sum_groups,
)
from stationlake.llm.text import (
    Words,
    byte_class_ratios,
    is_one_of,
    leading_bytes,
    split_words_by_mask,
)

# Common insults and the second-person pronouns of English, German, French and Spanish.
INSULTS = (
    "asshole bastard bitch dumb fool idiot imbecile jerk loser moron scum stupid "
    "arschloch depp dummkopf trottel abruti connard crétin salaud cabrón estúpido idiota imbécil"
)
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre tú tus usted"

# Maps leetspeak characters used to evade filters back to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_ASCII_LETTERS = string.ascii_lowercase.encode()
_LETTERS = _ASCII_LETTERS + bytes(range(128, 256))
_STEM_BYTES = range(4, 8)
# Minimum evidence (Wilson lower bound) for a learned term in the weak, fair and strong lexicons.
EVIDENCE_THRESHOLDS = (0.3, 0.5, 0.7)
# Per-text cap on a term's count. Abusive text is repetitive, so counting repeats lets a term be
# learned from a few examples, while the cap stops any one text putting it in the strong lexicon.
MAX_OCCURRENCES = 8
_PROXIMITY_WINDOW_WORDS = 3
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "exclamations": b"!?",
    "punctuation": string.punctuation.encode(),
}

FEATURES = (
    "n_words",
    "top_evidence",
    *(
        f"{name}_{metric}"
        for name in ("seed", "weak", "fair", "strong")
        for metric in ("n", "density")
    ),
    "second_person_density",
    "aimed_density",
    "aimed_closeness",
    *_BYTE_CLASSES,
    "stand_in_rate",
    "separator_rate",
    "stretch_rate",
)


def wilson_lower_bound(n_toxic, n_uses):
    """Return the Wilson lower bound (z = 2) on the fraction of a term's occurrences that are toxic.

    The counts may be arrays or Spark columns.
    """
    spread = (n_toxic * (n_uses - n_toxic) / (n_uses + 1e-9) + 1) ** 0.5
    return (n_toxic + 2 - 2 * spread) / (n_uses + 4)


def normalize_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercased, deobfuscated words and per-text counts of three obfuscation types.

    Leetspeak (`1d10t`), separators (`i.d.i.o.t`) and elongation (`idiooot`) all normalize to `idiot`.
    """
    data, offsets = from_binary(pc.utf8_lower(texts))
    data, offsets = np.insert(data, offsets[1:], ord(" ")), offsets + np.arange(
        len(offsets)
    )
    is_letter = is_one_of(data, _LETTERS)
    prev_is_letter = np.roll(is_letter, 1)
    next_is_letter = np.roll(is_letter, -1)
    is_leetspeak = (
        is_one_of(data, b"013457") & (prev_is_letter | next_is_letter)
        | is_one_of(data, b"@$") & next_is_letter
        | (data == ord("!")) & prev_is_letter & next_is_letter
    )
    is_separator = is_one_of(data, b"*._-") & prev_is_letter & next_is_letter
    data[is_leetspeak] = np.frombuffer(
        data[is_leetspeak].tobytes().translate(_LEETSPEAK_TABLE), np.uint8
    )
    is_repeat = (data == np.roll(data, 1)) & is_one_of(data, _ASCII_LETTERS)

    obfuscation_masks = (is_leetspeak, is_separator, is_repeat & np.roll(is_repeat, 1))
    obfuscation_counts = np.column_stack(
        [_count_per_text(mask, offsets) for mask in obfuscation_masks]
    )
    drop_mask = is_separator | is_repeat
    new_offsets = offsets - sizes_to_offsets(_count_per_text(drop_mask, offsets))
    return (
        split_words_by_mask(
            data[~drop_mask], new_offsets, (is_letter | is_leetspeak)[~drop_mask]
        ),
        obfuscation_counts,
    )


def hash_terms(words: Words) -> np.ndarray:
    """Return one row of whole-word hashes, followed by one row per stem (prefix) length."""
    prefixes = leading_bytes(words.data, words.starts, words.ends - words.starts)
    stems = (mix64(prefixes & (256**size - 1)) for size in _STEM_BYTES)
    return np.stack([words.hashes(), *stems]).view(np.int64)


class Lexicon:
    """Learned terms with their occurrence counts, plus the fixed insult and pronoun lists."""

    def __init__(
        self, terms: np.ndarray, n_toxic: np.ndarray, n_uses: np.ndarray, insults: str
    ):
        self._terms = pd.Index(terms)
        self._n_toxic = n_toxic
        self._n_uses = n_uses
        self._insults, self._pronouns = (
            pd.Index(hash_terms(normalize_words(pa.array([word_list]))[0])[0]).unique()
            for word_list in (insults, SECOND_PERSON_PRONOUNS)
        )

    def features(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Compute one row of `FEATURES` per text.

        Pass `labels` for texts the lexicon was trained on. Each text's own occurrences are then
        subtracted from the counts (leave-one-out), so the trees treat it like an unseen text.
        """
        words, obfuscation_counts = normalize_words(texts)
        terms = hash_terms(words)
        evidence = self._strength(words, terms, labels)
        is_insult = self._insults.get_indexer(terms[0]) >= 0
        is_pronoun = self._pronouns.get_indexer(terms[0]) >= 0
        proximity = _pronoun_proximity(
            words, is_insult | (evidence >= EVIDENCE_THRESHOLDS[1]), is_pronoun
        )

        per_word = 1 / np.maximum(words.counts, 1)
        columns = [words.counts, reduce_groups(np.maximum, evidence, words.offsets)]
        for in_lexicon in (
            is_insult,
            *(evidence >= threshold for threshold in EVIDENCE_THRESHOLDS),
        ):
            n_matches = sum_groups(in_lexicon, words.offsets)
            columns += [n_matches, n_matches * per_word]
        columns += [
            sum_groups(is_pronoun, words.offsets) * per_word,
            sum_groups(proximity >= 1 / _PROXIMITY_WINDOW_WORDS, words.offsets)
            * per_word,
            reduce_groups(np.maximum, proximity, words.offsets),
            byte_class_ratios(*from_binary(texts), tuple(_BYTE_CLASSES.values())),
            obfuscation_counts * per_word[:, None],
        ]
        return np.column_stack(columns)

    def _strength(
        self, words: Words, terms: np.ndarray, labels: np.ndarray | None
    ) -> np.ndarray:
        """Return the highest Wilson lower bound among each word and its stems."""
        evidence = np.zeros(terms.shape[1])
        for hashes in terms:
            term_ids = self._terms.get_indexer(hashes)
            matches = np.flatnonzero(term_ids >= 0)
            n_toxic = self._n_toxic[term_ids[matches]]
            n_uses = self._n_uses[term_ids[matches]]
            if labels is not None:
                rows = words.texts_at(matches)
                pairs = term_ids[matches] * len(labels) + rows
                _, inverse, counts = np.unique(
                    pairs, return_inverse=True, return_counts=True
                )
                own_counts = np.minimum(counts, MAX_OCCURRENCES)[inverse]
                n_toxic = n_toxic - own_counts * labels[rows]
                n_uses = n_uses - own_counts
            evidence[matches] = np.maximum(
                evidence[matches], wilson_lower_bound(n_toxic, n_uses)
            )
        return evidence


def _pronoun_proximity(
    words: Words, is_offensive: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """Return each offensive word's inverse distance to the nearest pronoun in the same text."""
    proximity = np.zeros(len(is_offensive))
    positions = np.flatnonzero(is_offensive)
    pronouns = np.flatnonzero(is_pronoun)
    if pronouns.size:
        next_index = np.searchsorted(pronouns, positions)
        for nearest in (
            pronouns.take(next_index - 1, mode="clip"),
            pronouns.take(next_index, mode="clip"),
        ):
            same_text = words.texts_at(nearest) == words.texts_at(positions)
            inverse_distance = same_text / np.maximum(np.abs(nearest - positions), 1)
            proximity[positions] = np.maximum(proximity[positions], inverse_distance)
    return proximity


def _count_per_text(sparse_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(sparse_mask), offsets))

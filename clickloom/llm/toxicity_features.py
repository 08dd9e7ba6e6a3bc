"""Dense features for toxicity classification, and the lexicon that some of them depend on."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.arrays import factorize_keys, reduce_runs, row_keys
from clickloom.llm.batches import Words

# The second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine deinen deinem deiner euch euer
    tu toi te ton ta tes vous votre vos
    tú tus ti usted ustedes vosotros
""".split()
# Maps leetspeak digits and symbols to the letters they represent.
LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
# Words are also matched by prefixes of these lengths, so that a lexicon generalizes to unseen word forms.
STEM_LENGTHS = (4, 5, 6, 7)
# Word strength ranges from 0 to 1. Each threshold defines a sub-lexicon of the words at or above it.
STRENGTH_THRESHOLDS = (0.1, 0.25, 0.5)
PROXIMITY_WINDOW_WORDS = 5
FEATURES = (
    *(
        f"{kind}_{round(100 * threshold)}"
        for threshold in STRENGTH_THRESHOLDS
        for kind in ("lexicon_hits", "lexicon_density")
    ),
    "lexicon_evidence",
    "strongest_word",
    "second_person_rate",
    "second_person_proximity",
    "addressed_hits",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)
_OBFUSCATED_PATTERN = r"\pL[0-9@$!*]+\pL|^[@$]\pL"
_ELONGATED_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"


class NormalizedTerms:
    """The normalized words of a chunk: lowercased, stripped of surrounding punctuation and deobfuscated."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts)
        lowercased = pc.utf8_rtrim(
            pc.utf8_lower(self.words.vocabulary), _EDGE_PUNCTUATION
        )
        stripped = pc.utf8_ltrim(lowercased, re.sub("[@$]", "", _EDGE_PUNCTUATION))
        is_obfuscated = pc.match_substring_regex(
            stripped, f"{_OBFUSCATED_PATTERN}|{_ELONGATED_PATTERN}"
        )
        translated = (
            word.translate(LEETSPEAK_MAP)
            for word in stripped.filter(is_obfuscated).to_pylist()
        )
        deobfuscated = [re.sub(r"(.)\1\1+", r"\1", word) for word in translated]
        self.marks = np.asarray(
            pc.subtract(pc.utf8_length(self.words.vocabulary), pc.utf8_length(stripped))
        )
        self.disguised = np.asarray(is_obfuscated)
        self.plain = pc.replace_with_mask(
            stripped, is_obfuscated, pa.array(deobfuscated, pa.string())
        )

    def forms(self) -> list[pa.Array]:
        """Return each distinct word's terms: the word plus a space, then its proper prefixes (null if too short)."""
        lengths = pc.utf8_length(self.plain)
        stems = (
            pc.if_else(
                pc.greater(lengths, size),
                pc.utf8_slice_codeunits(self.plain, 0, size),
                None,
            )
            for size in STEM_LENGTHS
        )
        return [pc.binary_join_element_wise(self.plain, "", " "), *stems]

    def uses(
        self, max_per_text: int
    ) -> Iterator[tuple[np.ndarray, pa.DictionaryArray, np.ndarray]]:
        """For each form, yield the distinct (text, term) pairs and their frequencies, capped at `max_per_text`."""
        text_indices = self.words.owners()
        for form in self.forms():
            encoded = form.dictionary_encode()
            has_form = np.asarray(form.is_valid())[self.words.codes]
            texts = text_indices[has_form]
            terms = encoded.indices.fill_null(0).to_numpy()[self.words.codes[has_form]]
            distinct_indices, pair_ids = factorize_keys(row_keys([texts, terms]))
            pair_terms = pa.DictionaryArray.from_arrays(
                terms[distinct_indices], encoded.dictionary
            )
            yield texts[distinct_indices], pair_terms, np.minimum(
                np.bincount(pair_ids), max_per_text
            )


class Lexicon:
    """Maps each term to its strength: the probability, below 1, that a single occurrence makes a text toxic.

    A term is a normalized word plus a space, or a prefix of a longer word. A word's terms contribute independently.
    """

    def __init__(self, strengths: Mapping[str, float]):
        self._terms = pa.array(strengths.keys(), pa.string())
        self._strengths = np.array([*strengths.values(), 0.0])

    def features(self, texts: pa.Array) -> pa.Array:
        """Compute `FEATURES` for each text. Rates are per word, and all features are 0 for a text without words."""
        terms = NormalizedTerms(texts)
        words = terms.words
        vocabulary = terms.words.vocabulary
        term_indices = (
            pc.index_in(form, self._terms).fill_null(-1).to_numpy()
            for form in terms.forms()
        )
        evidence = sum(-np.log1p(-self._strengths)[indices] for indices in term_indices)
        strength = -np.expm1(-evidence)
        num_words = np.maximum(words.lengths, 1)
        is_hit = strength >= STRENGTH_THRESHOLDS[0]
        is_pronoun = np.asarray(pc.is_in(terms.plain, pa.array(SECOND_PERSON)))
        proximity = _pronoun_proximity(words, is_hit, is_pronoun)
        hits = [words.total(strength >= threshold) for threshold in STRENGTH_THRESHOLDS]
        columns = [
            *(value for count in hits for value in (count, count / num_words)),
            words.total(evidence),
            reduce_runs(np.maximum, strength[words.codes], words.lengths),
            words.total(is_pronoun) / num_words,
            reduce_runs(np.maximum, proximity, words.lengths),
            reduce_runs(np.add, proximity >= 1 / PROXIMITY_WINDOW_WORDS, words.lengths),
            words.total(
                pc.and_(
                    pc.utf8_is_upper(vocabulary),
                    pc.greater(pc.utf8_length(terms.plain), 1),
                )
            )
            / num_words,
            words.total(pc.count_substring(vocabulary, "!")) / num_words,
            words.total(terms.marks) / num_words,
            words.total(terms.disguised) / num_words,
            words.total(terms.disguised & is_hit),
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.column_stack(columns).ravel(), len(FEATURES)
        )


def _pronoun_proximity(
    words: Words, is_hit: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """Return each lexicon hit's inverse distance to the nearest other pronoun in the same text, and 0 otherwise."""
    hits = np.flatnonzero(is_hit[words.codes])
    pronouns = np.flatnonzero(is_pronoun[words.codes])
    text_indices = words.owners()
    proximity = np.zeros(len(words.codes))
    for neighbors in (
        np.searchsorted(pronouns, hits, "left") - 1,
        np.searchsorted(pronouns, hits, "right"),
    ):
        in_bounds = (neighbors >= 0) & (neighbors < len(pronouns))
        hit = hits[in_bounds]
        nearest = pronouns[neighbors[in_bounds]]
        proximity[hit] = np.maximum(
            proximity[hit],
            (text_indices[hit] == text_indices[nearest]) / np.abs(hit - nearest),
        )
    return proximity

"""Dense feature extraction for toxicity scoring."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    changes,
    group_indices,
    segment_sums,
)
from tallyhouse.llm.units import Words

# Common insults and profanity in English, German, French and Spanish.
ABUSIVE_WORDS = """
    asshole bastard bitch crap dumb fool fuck fucking idiot imbecile jerk loser moron scum shit
    stupid
    arschloch blöd depp dumm scheiße trottel vollidiot
    abruti connard connasse crétin imbécile merde salaud
    cabrón estúpido gilipollas idiota imbécil mierda pendejo
""".split()

# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
    you your yours yourself you're u ur
    du dich dir dein deine ihr euch
    tu toi te ton ta tes vous votre
    tú ti tus usted ustedes vosotros
""".split()

FEATURES = (
    "log_words",
    *[
        f"{lexicon}_{metric}"
        for lexicon in (
            "abusive",
            "sure_word",
            "likely_word",
            "sure_stem",
            "likely_stem",
        )
        for metric in ("density", "variety")
    ],
    "second_person_rate",
    "aimed_rate",
    "capital_word_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# A learned term is "sure" or "likely" if the Wilson lower bound on the toxic fraction of its
# documents reaches the corresponding threshold.
SURE_SHARE, LIKELY_SHARE = 0.5, 0.3
CONFIDENCE_Z = 2.5

_STEM_LENGTH = 5
_SECOND_PERSON_WINDOW = 4
_EDGE_PUNCTUATION = ".,;:!?\"'()[]{}<>«»“”¡¿*#%&|_-"
# Maps leetspeak characters to the letters they represent.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|(?:\pL[._*-]){2,}\pL"


def wilson_lower_bound(toxic, total):
    """Return the Wilson lower bound for ``toxic / total``. Accepts arrays or Spark columns."""
    margin = (
        CONFIDENCE_Z * (toxic * (total - toxic) / total + CONFIDENCE_Z**2 / 4) ** 0.5
    )
    return (toxic + CONFIDENCE_Z**2 / 2 - margin) / (total + CONFIDENCE_Z**2)


@dataclass(frozen=True)
class Lexicon:
    """Learned terms with their ``toxic`` and ``total`` document frequencies in the training set."""

    terms: pa.Array
    toxic: np.ndarray
    total: np.ndarray


class Terms:
    """Words and stems of a batch of texts, lowercased, stripped of punctuation and deobfuscated."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words(texts)
        self.rows = group_indices(np.diff(self.words.offsets))
        self.written = self.words.vocabulary.view(pa.string())
        self.trimmed = pc.utf8_trim(pc.utf8_lower(self.written), _EDGE_PUNCTUATION)
        word_bytes, offsets = to_byte_buffer(self.trimmed)
        deobfuscated = to_binary_array(_LEETSPEAK_TABLE[word_bytes], offsets).view(
            pa.string()
        )
        self.plain = pc.replace_substring_regex(deobfuscated, r"[._*-]", "")
        stems = pc.utf8_slice_codeunits(self.plain, 0, _STEM_LENGTH)
        self.stems = pc.binary_join_element_wise(stems, "-", "")

    def document_counts(self, labels: np.ndarray) -> pa.RecordBatch:
        """Return each ``term`` with its ``toxic`` and ``total`` document frequencies."""
        term_counts = []
        for forms in (self.plain, self.stems):
            terms = forms.dictionary_encode()
            rows, term_ids = _distinct_pairs(
                self.rows, terms.indices.to_numpy()[self.words.symbols]
            )
            total = np.bincount(term_ids)
            toxic = np.bincount(term_ids[labels[rows] == 1], minlength=len(total))
            term_counts.append(
                {"term": terms.dictionary, "toxic": toxic, "total": total}
            )
        return pa.concat_batches([pa.record_batch(columns) for columns in term_counts])

    def features(
        self, lexicon: Lexicon, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a matrix with one row of :data:`FEATURES` per text.

        Pass ``labels`` for texts that the lexicon was learned from. Each text is then excluded from
        the term counts (leave-one-out), so its features match those of an unseen text.
        """
        words = self.words
        n_texts = len(self.words.offsets) - 1
        n_words = np.maximum(np.diff(words.offsets), 1)
        abusive = self._places(ABUSIVE_WORDS)
        sure, likely = self._learned(self.plain, lexicon, labels)
        columns = [np.log(n_words)]
        for matches in (
            abusive,
            sure,
            likely,
            *self._learned(self.stems, lexicon, labels),
        ):
            distinct_match_rows, _ = _distinct_pairs(
                self.rows[matches], words.symbols[matches]
            )
            columns.append(np.bincount(self.rows[matches], minlength=n_texts) / n_words)
            columns.append(np.bincount(distinct_match_rows, minlength=n_texts))

        second_person = self._places(SECOND_PERSON)
        targeted = self._near(np.union1d(abusive, sure), second_person)
        is_word = pc.greater(pc.utf8_length(self.plain), 1)
        is_all_caps = pc.and_(pc.utf8_is_upper(self.written), is_word)
        word_bytes, offsets = to_byte_buffer(self.written)
        counts = [
            np.bincount(self.rows[second_person], minlength=n_texts),
            np.bincount(self.rows[targeted], minlength=n_texts),
            words.totals(np.asarray(is_all_caps)),
            words.totals(segment_sums(np.isin(word_bytes, list(b"!?")), offsets)),
            words.totals(
                np.asarray(pc.match_substring_regex(self.trimmed, _OBFUSCATION_PATTERN))
            ),
        ]
        return np.column_stack([*columns, *[count / n_words for count in counts]])

    def _places(self, word_list: list[str]) -> np.ndarray:
        is_listed = np.asarray(pc.is_in(self.plain, pa.array(word_list)))
        return np.flatnonzero(is_listed[self.words.symbols])

    def _learned(
        self, forms: pa.Array, lexicon: Lexicon, labels: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of words matching "sure" and "likely" terms, respectively."""
        term_ids = (
            pc.index_in(forms, lexicon.terms)
            .fill_null(-1)
            .to_numpy()[self.words.symbols]
        )
        positions = np.flatnonzero(term_ids >= 0)
        toxic = lexicon.toxic[term_ids[positions]]
        total = lexicon.total[term_ids[positions]]
        if labels is not None:
            toxic = toxic - labels[self.rows[positions]]
            total = np.maximum(total - 1, 1)
        lower_bounds = wilson_lower_bound(toxic, total)
        return (
            positions[lower_bounds >= SURE_SHARE],
            positions[lower_bounds >= LIKELY_SHARE],
        )

    def _near(self, positions: np.ndarray, other_positions: np.ndarray) -> np.ndarray:
        """Return the ``positions`` that have one of ``other_positions`` nearby in the same text."""
        rows = self.rows[positions]
        window_starts = np.maximum(
            positions - _SECOND_PERSON_WINDOW, self.words.offsets[rows]
        )
        window_ends = np.minimum(
            positions + _SECOND_PERSON_WINDOW + 1, self.words.offsets[rows + 1]
        )
        return positions[
            other_positions.searchsorted(window_starts)
            < other_positions.searchsorted(window_ends)
        ]


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((rows << 32) + values)
    return np.divmod(pairs[changes(pairs)], 2**32)

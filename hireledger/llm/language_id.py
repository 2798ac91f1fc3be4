"""Word- and document-level language identification using a linear-chain conditional random field (CRF).

Only document-level labels are available, so the model trains on synthetic sequences built from segments of
documents in different languages. This lets it learn both word features and how often languages switch.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    splitmix64,
    expand_run_lengths,
)
from hireledger.llm.columns import map_text_batches
from hireledger.llm.crf import Posterior
from hireledger.llm.sampling import SampleLimits, draw_balanced_sample, to_text_metadata
from hireledger.llm.words import LETTERS, Words

UNDETERMINED = "und"
SAMPLE_SIZE = SampleLimits(per_label=400, total_bytes=4 * 2**20)
TRAINING_STEPS = 160

_FEATURE_BITS = 17
_AFFIX_CHARS = (2, 3, 4)
_CHAR_NGRAM_SIZES = (1, 2, 3)
_LEXICON_WORDS = 100
_RARE_LETTER_THRESHOLD = 0.001

_CHAINS_PER_STEP = 64
_TRAINING_CHAIN_WORDS = 32
_TRAINING_WORD_CHARS = 64
_SWITCH_RATE, _LEARNING_RATE = 0.08, 0.15


class LanguageModel:
    """Word-level language classifier using affix, character n-gram, word identity and lexicon features.

    A word is a case-insensitive run of letters. Each text, regardless of length, is one sequence in which every
    word is labelled, and predictions depend only on the text. A word with no letter that is common in any
    trained language is treated as an unknown script and does not count towards any language.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        languages: Sequence[str],
        steps: int = TRAINING_STEPS,
        seed: int = 0,
    ):
        """Train on texts and their language labels. Texts without words are ignored."""
        words = Words(texts, LETTERS)
        # Truncate words: one can be as long as its whole text and may be sampled many times in a training step.
        words.ends = np.minimum(words.ends, words.starts + _TRAINING_WORD_CHARS)
        nonempty_idx = np.flatnonzero(words.counts)
        self.languages = sorted({languages[i] for i in nonempty_idx})
        self._weights = np.zeros((2**_FEATURE_BITS, len(self.languages)), np.float32)
        self._transitions = np.zeros((len(self.languages),) * 2)
        if self.languages:
            labels = np.full(len(texts), -1)
            labels[nonempty_idx] = [
                self.languages.index(languages[i]) for i in nonempty_idx
            ]
            self._lexicon, self._listings = _lexicon(words, labels)
            self._alphabet = _alphabet(words, labels)
            self._train(
                words,
                islice(
                    _generate_training_sequences(
                        words, labels, np.random.default_rng(seed)
                    ),
                    steps,
                ),
            )

    def predict(self, text_col: Column | str) -> Column:
        """Return a struct of the dominant language (`lang`) and its expected fraction of the words (`score`).

        Ties resolve to the first language by name. Texts entirely in an unknown script also get that language, with
        score 0. Null texts and texts without letters get `und` with score 0, as do all texts if the model is empty.
        """
        return map_text_batches(
            self._predictions, "struct<lang: string, score: double>", text_col
        )

    def spans(self, text_col: Column | str) -> Column:
        """Return a text's single-language spans as an array of `start`, `end` (in code points) and `lang` structs.

        Spans in an unknown script are labelled `und`.
        """
        return map_text_batches(
            self._spans, "array<struct<start: long, end: long, lang: string>>", text_col
        )

    def _predictions(self, texts: list[bytes]) -> pa.Array:
        words = Words(texts, LETTERS)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages and len(words.starts):
            nonempty_idx = np.flatnonzero(words.counts)
            totals = np.add.reduceat(
                self._marginals(words), words.offsets[nonempty_idx]
            )
            scores[nonempty_idx, 1:] = (
                totals / words.counts[nonempty_idx, None]
            ).round(9)
        # Combining marks are part of words but do not count as letters on their own.
        has_letters = np.array(
            [any(map(str.isalpha, text.decode(errors="replace"))) for text in texts],
            bool,
        )
        scores[~has_letters] = 0
        best_idx = np.maximum(scores.argmax(axis=1), has_letters & bool(self.languages))
        names = pa.array([UNDETERMINED, *self.languages]).take(best_idx)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores.max(axis=1))], ["lang", "score"]
        )

    def _spans(self, texts: list[bytes]) -> pa.Array:
        words = Words(texts, LETTERS if self.languages else "")
        text_idx = words.owners()
        labels = (
            np.pad(self._marginals(words), ((0, 0), (1, 0))).argmax(axis=1)
            if len(text_idx)
            else text_idx
        )
        run_offsets = find_run_offsets(text_idx, labels)
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        text_starts = words.origins[text_idx[run_offsets[:-1]]]
        names = pa.array([UNDETERMINED, *self.languages]).take(labels[first])
        fields = [
            pa.array(words.starts[first] - text_starts),
            pa.array(words.ends[last] - text_starts),
            names,
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(first, words.offsets), pa.int32()), spans
        )

    def _marginals(self, words: Words) -> np.ndarray:
        term_ids, unique_word_idx = words.kinds()
        emissions = self._emissions(*self._features(words, unique_word_idx)).take(
            term_ids, axis=0
        )
        marginals = Posterior(emissions, words.counts, self._transitions).marginals()
        marginals[~words.having_any(self._alphabet)] = 0
        return marginals

    def _features(
        self, words: Words, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected words' word and character feature indices (one row per template) and their lengths."""
        starts = words.starts[word_idx]
        ends = words.ends[word_idx]
        word_hashes = words.span_hashes(starts, ends)
        entry = np.searchsorted(self._lexicon, word_hashes) % len(self._lexicon)
        word_feats = [
            word_hashes,
            np.where(
                self._lexicon[entry] == word_hashes, self._listings[entry], np.uint64(0)
            ),
        ]
        for n in _AFFIX_CHARS:
            word_feats.append(
                words.span_hashes(starts, np.minimum(starts + n, ends), salt=2 * n)
            )
            word_feats.append(
                words.span_hashes(np.maximum(ends - n, starts), ends, salt=2 * n + 1)
            )
        char_to_word, char_offsets = expand_run_lengths(ends - starts)
        char_pos = starts[char_to_word] + char_offsets
        char_feats = [
            words.span_hashes(char_pos - n // 2, char_pos + (n + 1) // 2, salt=1)
            for n in _CHAR_NGRAM_SIZES
        ]
        indices = [
            (np.array(hashes) >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            for hashes in (word_feats, char_feats)
        ]
        return *indices, ends - starts

    def _emissions(
        self, word_feats: np.ndarray, char_feats: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        char_scores = np.add.reduceat(
            self._weights.take(char_feats, axis=0).sum(axis=0),
            lengths_to_offsets(lengths)[:-1],
        )
        return self._weights.take(word_feats, axis=0).sum(axis=0) + char_scores

    def _train(
        self, words: Words, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Maximise the conditional likelihood of the synthetic sequences with AdaGrad."""
        sequence_lengths = np.full(_CHAINS_PER_STEP, _TRAINING_CHAIN_WORDS)
        successor_idx = np.flatnonzero(expand_run_lengths(sequence_lengths)[1])
        weight_grad_sq = np.ones_like(self._weights)
        transition_grad_sq = np.ones_like(self._transitions)
        for sample_idx, labels in batches:
            word_feats, char_feats, lengths = self._features(words, sample_idx)
            posterior = Posterior(
                self._emissions(word_feats, char_feats, lengths),
                sequence_lengths,
                self._transitions,
            )
            one_hot = np.eye(len(self.languages))[labels]

            word_idx = np.arange(len(sample_idx))
            word_idx = np.concatenate(
                [
                    np.tile(word_idx, len(word_feats)),
                    np.tile(np.repeat(word_idx, lengths), len(char_feats)),
                ]
            )
            active_feats, inverse = np.unique(
                np.concatenate([word_feats.ravel(), char_feats.ravel()]),
                return_inverse=True,
            )
            gradient = np.array(
                [
                    np.bincount(inverse, error[word_idx])
                    for error in (one_hot - posterior.marginals()).T
                ]
            ).T
            weight_grad_sq[active_feats] += gradient**2
            self._weights[active_feats] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[active_feats])
            )

            gradient = (
                one_hot[successor_idx - 1].T @ one_hot[successor_idx]
                - posterior.expected_transitions()
            )
            transition_grad_sq += gradient**2
            self._transitions += gradient / np.sqrt(transition_grad_sq)


def fit_language_model(
    documents: DataFrame,
    sample_limits: SampleLimits = SAMPLE_SIZE,
    steps: int = TRAINING_STEPS,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Train a model on a sample, bounded by `sample_limits`, of the documents that have a text and a language.

    The defaults suit a few languages; many or closely related languages need a larger sample and more `steps`.
    Duplicates count once, and other columns are ignored. If no documents qualify, the model has no languages.
    """
    labelled = documents.select(
        F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("label")
    )
    return LanguageModel(
        *draw_balanced_sample(to_text_metadata(labelled), labelled, sample_limits),
        steps,
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents whose dominant language is in `languages` and covers at least `min_score` of their words.

    `languages` defaults to all of the model's languages. Null texts, texts without letters and texts in an unknown
    script are dropped. A model with no languages drops only the first two. Rows are returned unchanged, duplicate
    rows are treated identically, and empty input gives an empty result.
    """
    if not model.languages:
        return documents.filter(F.col(text_col).rlike(r"\p{L}"))
    predictions = documents.select(
        F.struct("*").alias("row"), model.predict(text_col).alias("prediction")
    )
    is_allowed = F.col("prediction.lang").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_allowed & (F.col("prediction.score") >= min_score)
    ).select("row.*")


def _lexicon(words: Words, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each language's most frequent words, and a hash of each word's language set."""
    hashes = words.hashes()
    word_labels = labels[words.owners()]
    top_words = []
    for language in range(labels.max() + 1):
        vocabulary, counts = np.unique(
            hashes[word_labels == language], return_counts=True
        )
        top_words.append(
            vocabulary[np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]]
        )
    lexicon = np.unique(np.concatenate(top_words))
    lang_hashes = splitmix64(np.arange(len(top_words), dtype=np.uint64))
    return lexicon, sum(
        np.isin(lexicon, top) * lang_hash
        for top, lang_hash in zip(top_words, lang_hashes, strict=True)
    )


def _alphabet(words: Words, labels: np.ndarray) -> np.ndarray:
    """Return the letters of all languages, excluding each one's rarest, which come from quotations and noise."""
    alphabets = []
    for language in range(labels.max() + 1):
        counts = np.bincount(words.characters(labels == language))
        rarest_first = np.argsort(counts, kind="stable")
        alphabets.append(
            rarest_first[
                np.cumsum(counts[rarest_first]) > _RARE_LETTER_THRESHOLD * counts.sum()
            ]
        )
    return np.unique(np.concatenate(alphabets))


def _generate_training_sequences(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and language labels for each training step. Languages are sampled uniformly."""
    text_order = np.argsort(labels, kind="stable")
    label_bounds = np.array(
        list(pairwise(np.searchsorted(labels[text_order], np.arange(labels.max() + 2))))
    )
    while True:
        switches = rng.random(_CHAINS_PER_STEP * _TRAINING_CHAIN_WORDS) < _SWITCH_RATE
        segment_lengths = np.diff(find_run_offsets(np.cumsum(switches)))
        text_idx = text_order[
            rng.integers(*rng.choice(label_bounds, len(segment_lengths)).T)
        ]
        starts = rng.integers(words.counts[text_idx])
        segment_idx, positions = expand_run_lengths(segment_lengths)
        text_idx = text_idx[segment_idx]
        yield words.offsets[text_idx] + (
            starts[segment_idx] + positions
        ) % words.counts[text_idx], labels[text_idx]

"""A character-level language model of word spelling, built from corpus-wide n-gram counts.

Each n-gram is keyed by its 64-bit hash, so the model takes 16 bytes per n-gram.
Each task pre-aggregates its counts before the shuffle.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.llm.arrow_tasks import in_slices, ship_library
from creditroll.llm.tables import text_or_empty
from creditroll.llm.text_arrays import (
    Pieces,
    character_table,
    code_points,
    is_letter,
    factorize,
    split_words,
)

NGRAM_ORDER = 5
WORD_BOUNDARY = " "

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_POWERS = np.array(
    [pow(_HASH_MULTIPLIER, n + 1, 2**64) for n in range(NGRAM_ORDER)], np.uint64
)
# Row n keeps the first n characters of a state.
_STATE_MASKS = np.tri(NGRAM_ORDER + 1, NGRAM_ORDER - 1, -1, np.uint32)
# A task flushes its partial counts to the shuffle once it buffers more n-grams than this.
_MAX_BUFFERED_NGRAMS = 1 << 19
# Bytes of words that a task buffers and deduplicates before extracting their n-grams.
_GATHERED_BYTES = 12 << 20
# Index width of the model's transition cache. Each slot holds one transition in 17 bytes.
_SLOT_BITS = 19
# Pseudo-count given to the next shorter context during interpolation.
_PRIOR_WEIGHT = 4.0
# Probability floor per character, so that foreign words are not mistaken for obfuscated ones.
_UNSEEN_PROBABILITY = 1e-3


def count_char_ngrams(documents_df: DataFrame) -> np.ndarray:
    """Return sorted n-gram hashes (row 0) and their counts (row 1) for a `CharacterModel`."""
    ship_library(documents_df.sparkSession)
    ngram_counts = (
        documents_df.select(text_or_empty().alias("text"))
        .mapInArrow(_count_partition, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("gram")
    )
    return np.stack([column.to_numpy() for column in ngram_counts.columns])


class CharacterModel:
    """An interpolated n-gram model. A state is the longest known suffix of the current word."""

    def __init__(self, counts: np.ndarray):
        self._grams, self._counts = (
            counts if counts.size else np.zeros((2, 1), np.int64)
        )
        self._count = lru_cache(1 << 15)(self._look_up)
        self.advance = lru_cache(1 << 16)(self._advance)
        self._steps = [
            np.zeros(1 << _SLOT_BITS, dtype) for dtype in (np.uint64, float, np.uint8)
        ]

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the corpus count of each string of up to `NGRAM_ORDER` characters."""
        codes = (
            ngrams.astype(f"U{NGRAM_ORDER}").view(np.uint32).reshape(-1, NGRAM_ORDER)
        )
        return self._counts_of(codes @ _HASH_POWERS)

    def advance_all(
        self, states: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply `advance` to zero-padded rows of code points. States are stored in reverse."""
        costs = np.zeros(len(states))
        states = states.copy()
        for characters in codes.T:
            is_repeat = (characters == ord(WORD_BOUNDARY)) & (
                states[:, 0] == ord(WORD_BOUNDARY)
            )
            if len(rows := np.flatnonzero((characters > 0) & ~is_repeat)):
                ngrams = np.column_stack([characters[rows], states.take(rows, axis=0)])
                step_costs, suffix_lengths = self._recall_all(ngrams)
                costs[rows] += step_costs
                states[rows] = ngrams[:, :-1] * _STATE_MASKS.take(
                    suffix_lengths, axis=0
                )
        return costs, states

    def _recall_all(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return `_step_all` results from the transition cache, computing only the misses."""
        cached_hashes, cached_costs, cached_lengths = self._steps
        hashes = ngrams @ _HASH_POWERS
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        costs = cached_costs[slots]
        suffix_lengths = cached_lengths[slots]
        if len(misses := np.flatnonzero(cached_hashes[slots] != hashes)):
            unique_hashes, inverse = factorize(hashes[misses])
            unique_rows = np.empty(len(unique_hashes), np.int64)
            unique_rows[inverse] = misses
            new_costs, new_lengths = self._step_all(ngrams.take(unique_rows, axis=0))
            costs[misses], suffix_lengths[misses] = (
                new_costs[inverse],
                new_lengths[inverse],
            )
            unique_slots, first_indices = np.unique(
                slots[unique_rows], return_index=True
            )
            for column, values in zip(
                self._steps, (unique_hashes, new_costs, new_lengths)
            ):
                column[unique_slots] = values[first_indices]
        return costs, suffix_lengths

    def _step_all(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost of each n-gram's latest character and the length of its known suffix."""
        suffixes, contexts = hashes = np.zeros((2, NGRAM_ORDER, len(ngrams)), np.uint64)
        for length, codes in enumerate(ngrams.T):
            suffixes[length] = (suffixes[length - 1] + codes) * np.uint64(
                _HASH_MULTIPLIER
            )
            if length:
                contexts[length] = (contexts[length - 1] + codes) * np.uint64(
                    _HASH_MULTIPLIER
                )
        counts = self._counts_of(hashes.ravel()).reshape(hashes.shape) * (ngrams.T > 0)
        probs = np.full(len(ngrams), _UNSEEN_PROBABILITY)
        suffix_lengths = np.zeros(len(ngrams), np.int64)
        for length, (ngram_counts, context_counts) in enumerate(
            zip(np.minimum(*counts), counts[1])
        ):
            probs = (ngram_counts + _PRIOR_WEIGHT * probs) / (
                context_counts + _PRIOR_WEIGHT
            )
            suffix_lengths[ngram_counts > 0] = length + 1
        suffix_lengths[ngrams[:, 0] == ord(WORD_BOUNDARY)] = 1
        # NumPy's log can differ in the last bit across CPUs, which would affect tie-breaking.
        log_probs = np.fromiter(
            map(math.log, np.maximum(probs, _UNSEEN_PROBABILITY).tolist()), float
        )
        return -log_probs, suffix_lengths

    def _counts_of(self, hashes: np.ndarray) -> np.ndarray:
        unique_hashes, inverse = factorize(hashes.view(np.int64))
        indices = self._grams.searchsorted(unique_hashes, "right") - 1
        return np.where(
            self._grams[indices] == unique_hashes, self._counts[indices], 0.0
        )[inverse]

    def _advance(self, state: str, characters: str) -> tuple[float, str]:
        """Return the cost in nats of emitting `characters`, and the resulting state."""
        cost = 0.0
        for character in characters:
            if character == state == WORD_BOUNDARY:
                continue
            prob, known_suffix = _UNSEEN_PROBABILITY, ""
            for start in range(len(state), -1, -1):
                context_count = self._count(state[start:])
                ngram_count = min(self._count(state[start:] + character), context_count)
                prob = (ngram_count + _PRIOR_WEIGHT * prob) / (
                    context_count + _PRIOR_WEIGHT
                )
                known_suffix = (
                    state[start:] + character if ngram_count else known_suffix
                )
            cost -= math.log(max(prob, _UNSEEN_PROBABILITY))
            state = (
                WORD_BOUNDARY
                if character == WORD_BOUNDARY
                else known_suffix[1 - NGRAM_ORDER :]
            )
        return cost, state

    def _look_up(self, ngram: str) -> float:
        unsigned_hash = 0
        for character in reversed(ngram):
            unsigned_hash = (unsigned_hash + ord(character)) * _HASH_MULTIPLIER % 2**64
        signed_hash = unsigned_hash - (unsigned_hash >> 63 << 64)
        index = self._grams.searchsorted(signed_hash, "right") - 1
        return self._counts.item(index) if self._grams.item(index) == signed_hash else 0


def create_initial_states(count: int) -> np.ndarray:
    """Create `count` start-of-word states for `advance_all`."""
    states = np.zeros((count, NGRAM_ORDER - 1), np.uint32)
    states[:, 0] = ord(WORD_BOUNDARY)
    return states


def get_state_ids(states: np.ndarray) -> np.ndarray:
    """Map states to dense integer IDs, with equal states sharing an ID."""
    return factorize(states @ _HASH_POWERS[:-1])[1]


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = empty = np.zeros((2, 0), np.int64)
    for word_counts in _count_word_frequencies(batches):
        for words in in_slices(word_counts):
            buffer = _sum_ngram_counts(
                *np.hstack([buffer, *_count_grams(*_get_weighted_characters(words))])
            )
            if buffer.shape[1] > _MAX_BUFFERED_NGRAMS:
                yield pa.record_batch(list(buffer), ["gram", "count"])
                buffer = empty
    yield pa.record_batch(list(buffer), ["gram", "count"])


def _count_word_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct lowercase `word` and its `frequency`, per buffered group of slices."""

    def count_words(
        pieces: Pieces, weights: np.ndarray | None = None
    ) -> pa.RecordBatch:
        frequency = np.bincount(pieces.ids, weights, len(pieces.distinct)).astype(float)
        return pa.record_batch({"word": pieces.distinct, "frequency": frequency})

    def merge_counts(first_batch: pa.RecordBatch) -> pa.RecordBatch:
        buffer = [first_batch]
        num_bytes = first_batch.nbytes
        while (
            num_bytes < _GATHERED_BYTES
            and (batch := next(partial_counts, None)) is not None
        ):
            buffer.append(batch)
            num_bytes += batch.nbytes
        words, frequency = pa.concat_batches(buffer).columns
        return count_words(
            Pieces.of(words, np.array([0, len(words)])), frequency.to_numpy()
        )

    slices = (texts for batch in batches for texts in in_slices(batch["text"]))
    partial_counts = (
        count_words(split_words(pc.utf8_lower(texts))) for texts in slices
    )
    for word_counts in map(merge_counts, partial_counts):
        pa.default_memory_pool().release_unused()
        yield word_counts


def _sum_ngram_counts(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    encoded = pa.array(hashes).dictionary_encode()
    counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
    return np.stack([encoded.dictionary.to_numpy(), counts])


def _get_weighted_characters(words: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flatten distinct words into boundary-terminated code points and their frequency weights."""
    codes = code_points(WORD_BOUNDARY.join([*words["word"].to_numpy(False), ""]))
    weights = np.repeat(
        words["frequency"].to_numpy(), pc.utf8_length(words["word"]).to_numpy() + 1
    )
    letter_mask = character_table(is_letter)[codes]
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    return (
        np.where(letter_mask, codes, ord(WORD_BOUNDARY)).astype(np.uint64)[keep_mask],
        weights[keep_mask],
    )


def _count_grams(codes: np.ndarray, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield counts per n-gram length, extending left from each character to the word boundary."""
    # The empty n-gram has hash 0 and holds the total character count.
    yield np.array([[0], [weights.sum()]], np.int64)
    starts = np.arange(len(codes))
    hashes = np.zeros(len(codes), np.uint64)
    for length in range(1, NGRAM_ORDER + 1):
        hashes = (hashes + codes[starts]) * np.uint64(_HASH_MULTIPLIER)
        yield _sum_ngram_counts(hashes.view(np.int64), weights)
        can_extend = (codes[starts] != ord(WORD_BOUNDARY)) | (length == 1)
        starts = starts[can_extend] - 1
        hashes = hashes[can_extend]
        weights = weights[can_extend]

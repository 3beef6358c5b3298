"""Restore obfuscated words, such as "1d10t", "i d i o t" or "idiooot", with a noisy channel model.

Each run of identical characters becomes a lattice step, whose arcs hold the candidate originals
and their channel costs. Viterbi decoding finds the path that minimises the sum of the channel cost
and the spelling cost under the corpus's character model.

A lattice spans the spaces in a run of single characters, and any space whose surrounding letters
usually occur within one word in the corpus, as in "stu pid".
"""

import math
import re
import unicodedata
from functools import lru_cache
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from creditroll.llm.arrow_tasks import BytesCache
from creditroll.llm.character_model import (
    WORD_BOUNDARY,
    CharacterModel,
    create_initial_states,
    get_state_ids,
)
from creditroll.llm.text_arrays import (
    Pieces,
    lengths_to_offsets,
    code_points,
    from_flat_bytes,
    is_letter,
    concat_by_ids,
    factorize,
    concat_ranges,
    split_words,
)

# Maps leetspeak digits and symbols to the letters they replace. An asterisk masks any vowel.
LEETSPEAK = {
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
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Maps Cyrillic and Greek letters to their Latin lookalikes.
HOMOGLYPHS = {
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "α": "a",
    "ι": "i",
    "ο": "o",
}
# Shorter runs of single characters are treated as separate words.
MIN_SPACED_LETTERS = 3

# Channel cost of each kind of obfuscation, in nats.
_SUBSTITUTION_COST = 2.0
_SPACED_LETTER_COST = 1.0
_ELONGATION_COST = 1.5
_DOUBLED_LETTER_COST = 7.0
_DIGIT_IN_WORD_COST = 5.0
_SPLIT_WORD_COST = 3.0

# Placeholder in a chunk for a space that may have been inserted into a word.
_GAP_MARKER = "\t"

# Maximum states kept per step. Only non-word strings, such as hashes, ever exceed this.
_BEAM_WIDTH = 16
# A vectorised step only pays off above this many chunks, so the longest are decoded one by one.
_SMALL_BATCH_THRESHOLD = 32
_CHUNK_BATCH_SIZE = 1 << 15
_OBFUSCATION_CHARS = "".join(LEETSPEAK) + " "
_PLAIN_PUNCTUATION = ".,;:?\"')"
_AMBIGUOUS_TEXT_PATTERN = regex.compile(
    rf"[^\p{{L}}\p{{M}}]|[{''.join(HOMOGLYPHS)}]|(.)\1"
)
# Much faster equivalent for letter-only chunks, which are by far the most common.
_AMBIGUOUS_LETTERS_PATTERN = re.compile(rf"[{''.join(HOMOGLYPHS)}]|(.)\1")

Arcs = tuple[tuple[str, float], ...]

_LAST_STEP: Arcs = ((WORD_BOUNDARY, 0.0),)


class Deobfuscator:
    """Decodes texts into their most likely lowercase words, separated by single spaces."""

    def __init__(self, ngram_counts: np.ndarray):
        self._model = CharacterModel(ngram_counts)
        self._spaced_words = BytesCache(self._restore_array, 64 << 20)
        self._read_signs = lru_cache(1 << 12)(self._in_letters)

    def restore_all(self, texts: pa.Array) -> pa.Array:
        chunks = _split_into_chunks(texts, self._model)
        data, offsets = concat_by_ids(
            self._spaced_words(chunks.distinct), chunks.ids, chunks.bounds
        )
        return pc.ascii_rtrim(from_flat_bytes(data, offsets), WORD_BOUNDARY).cast(
            pa.string()
        )

    def restore(self, chunk: str) -> str:
        """Return the best lattice path for a single word or run of word fragments."""
        return self._restore_chunks([chunk])[0].removesuffix(WORD_BOUNDARY)

    def _restore_array(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            self._restore_chunks(chunks.to_numpy(False).tolist()), pa.large_string()
        )

    def _restore_chunks(self, chunks: list[str]) -> list[str]:
        """Return the restored words of each chunk, with a space after every word."""
        restored, ambiguous_indices = [], []
        for index, chunk in enumerate(chunks):
            chunk = unicodedata.normalize("NFKC", chunk).lower()
            if chunk.isalpha():
                if _AMBIGUOUS_LETTERS_PATTERN.search(chunk):
                    ambiguous_indices.append(index)
            elif _GAP_MARKER in chunk or _AMBIGUOUS_TEXT_PATTERN.search(chunk):
                parts = chunk.split(_GAP_MARKER)
                parts = [
                    part if part.strip(_OBFUSCATION_CHARS) else self._read_signs(part)
                    for part in parts
                ]
                chunk = _GAP_MARKER.join(parts)
                if chunk[:1].isalpha() or any(map(is_letter, chunk)):
                    ambiguous_indices.append(index)
                else:
                    chunk = ""
            restored.append(chunk)
        ambiguous_indices.sort(key=lambda i: -len(restored[i]))
        paths = [
            viterbi(build_lattice(restored[i]), self._model)
            for i in ambiguous_indices[:_SMALL_BATCH_THRESHOLD]
        ]
        for start in range(
            _SMALL_BATCH_THRESHOLD, len(ambiguous_indices), _CHUNK_BATCH_SIZE
        ):
            batch = [
                restored[i]
                for i in ambiguous_indices[start : start + _CHUNK_BATCH_SIZE]
            ]
            paths += viterbi_batch(batch, self._model)
        for index, path in zip(ambiguous_indices, paths, strict=True):
            restored[index] = " ".join(path.split())
        return [words and words + WORD_BOUNDARY for words in restored]

    def _in_letters(self, fragment: str) -> str:
        """Decode a letterless fragment as a word if that is likelier than a random string or number.

        The regular lattice would never pick the word, since treating symbols as punctuation is free.
        """
        symbols = fragment.replace(" ", "")
        for candidate in filter(
            None, dict.fromkeys([symbols.lstrip("(").rstrip("!"), symbols])
        ):
            *steps, last_step = build_lattice(candidate)
            letter_steps = [
                tuple(arc for arc in arcs if arc[0].strip()) for arcs in steps
            ]
            word = viterbi([*letter_steps, last_step], self._model)
            baseline_cost = len(word) * math.log(10 if candidate.isdigit() else 26)
            if self._model.advance(WORD_BOUNDARY, word)[0] < baseline_cost:
                return word.strip()
        return fragment


def build_lattice(chunk: str) -> list[Arcs]:
    steps = [
        _build_arcs(character, min(len(list(run)), 4))
        for character, run in groupby(chunk)
    ]
    return [*steps, _LAST_STEP]


def viterbi(steps: list[Arcs], model: CharacterModel) -> str:
    """Return the text of the lowest-cost path. Backpointers keep the running time linear."""
    beam = {WORD_BOUNDARY: (0.0, None)}
    for arcs in steps:
        next_beam = {}
        for state, (cost, path) in beam.items():
            for label, channel_cost in arcs:
                spelling_cost, next_state = model.advance(state, label)
                total_cost = cost + channel_cost + spelling_cost
                if next_state not in next_beam or total_cost < next_beam[next_state][0]:
                    next_beam[next_state] = total_cost, (label, path)
        if len(next_beam) > _BEAM_WIDTH:
            next_beam = dict(
                sorted(next_beam.items(), key=lambda entry: entry[1][0])[:_BEAM_WIDTH]
            )
        beam = next_beam
    _, path = beam[WORD_BOUNDARY]
    reversed_labels = []
    while path:
        label, path = path
        reversed_labels.append(label)
    return "".join(reversed(reversed_labels))


def viterbi_batch(chunks: list[str], model: CharacterModel) -> list[str]:
    """Run a vectorised `viterbi` over non-empty chunks, advancing all of them in lockstep."""
    steps, step_ids, step_offsets = _build_lattices(chunks)
    arc_counts = np.fromiter(map(len, steps), np.int64)
    arc_offsets = lengths_to_offsets(arc_counts)
    labels, channel_costs = map(np.array, zip(*(arc for arcs in steps for arc in arcs)))
    label_codes = labels.view(np.uint32).reshape(len(labels), -1)
    is_last = np.zeros(len(step_ids), bool)
    is_last[step_offsets[1:] - 1] = True

    # Each row of these arrays is a path; its position identifies its chunk and latest step.
    positions = step_offsets[:-1] - 1
    states = create_initial_states(len(chunks))
    costs = np.zeros(len(chunks))
    active, history = np.arange(len(chunks)), []
    while len(active):
        next_step_ids = step_ids[positions[active] + 1]
        parents = np.repeat(active, arc_counts[next_step_ids])
        arcs = concat_ranges(arc_offsets[next_step_ids], arc_counts[next_step_ids])
        spelling_costs, states = model.advance_all(
            states.take(parents, 0), label_codes.take(arcs, 0)
        )
        positions = positions[parents] + 1
        costs = costs[parents] + channel_costs[arcs] + spelling_costs
        beam_rows = _prune_beam(positions, get_state_ids(states), costs)
        positions = positions[beam_rows]
        states = states.take(beam_rows, 0)
        costs = costs[beam_rows]
        history.append((positions, parents[beam_rows], arcs[beam_rows]))
        active = np.flatnonzero(~is_last[positions])

    best_arcs = np.empty(len(step_ids), np.int64)
    for positions, parents, arcs in reversed(history):
        active = np.concatenate([active, np.flatnonzero(is_last[positions])])
        best_arcs[positions[active]], active = arcs[active], parents[active]
    return (
        from_flat_bytes(*concat_by_ids(pa.array(labels), best_arcs, step_offsets))
        .to_numpy(False)
        .tolist()
    )


def _build_lattices(chunks: list[str]) -> tuple[list[Arcs], np.ndarray, np.ndarray]:
    """Run a vectorised `build_lattice`, returning distinct steps, step IDs and chunk offsets."""
    offsets = lengths_to_offsets(np.fromiter(map(len, chunks), np.int64) + 1)
    codes = code_points(WORD_BOUNDARY.join([*chunks, ""])).astype(np.int64)
    codes[offsets[1:] - 1] = -1
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    runs, step_ids = factorize(
        codes[starts] * 8 + np.minimum(np.diff(starts, append=len(codes)), 4)
    )
    steps = [
        _build_arcs(chr(run // 8), run % 8) if run > 0 else _LAST_STEP
        for run in runs.tolist()
    ]
    return steps, step_ids, starts.searchsorted(offsets)


def _prune_beam(
    positions: np.ndarray, state_ids: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the first lowest-cost row per (position, state), up to `_BEAM_WIDTH` per position."""
    group_keys, group_ids = factorize(positions << 32 | state_ids)
    min_costs = np.full(len(group_keys), np.inf)
    best_rows = np.full(len(group_keys), len(costs))
    np.minimum.at(min_costs, group_ids, costs)
    min_cost_rows = np.flatnonzero(costs == min_costs[group_ids])
    np.minimum.at(best_rows, group_ids[min_cost_rows], min_cost_rows)
    positions = positions[best_rows]
    if len(
        over_limit := positions[_BEAM_WIDTH:][
            positions[_BEAM_WIDTH:] == positions[:-_BEAM_WIDTH]
        ]
    ):
        best_rows = best_rows[
            np.lexsort([costs[best_rows] * np.isin(positions, over_limit), positions])
        ]
        return best_rows[
            np.arange(len(best_rows)) - positions.searchsorted(positions) < _BEAM_WIDTH
        ]
    return best_rows


@lru_cache(1 << 14)
def _build_arcs(character: str, times: int) -> Arcs:
    """Build the candidate arcs for a run of one character. `times` is its length, capped at 4."""
    if character == _GAP_MARKER:
        return (WORD_BOUNDARY, 0.0), ("", _SPLIT_WORD_COST)
    letters = [(letter, _SUBSTITUTION_COST) for letter in _get_substitutions(character)]
    arcs = []
    if is_letter(character):
        letters.append((character, 0.0))
    else:
        arcs = [
            (WORD_BOUNDARY, _DIGIT_IN_WORD_COST * character.isdigit()),
            ("", _SPACED_LETTER_COST),
        ]
    if times <= 2:
        repeat_costs = {1: _DOUBLED_LETTER_COST, times: 0.0}
    else:
        repeat_costs = {1: _ELONGATION_COST, 2: _ELONGATION_COST}
    arcs += [
        (letter * count, cost * count + repeat_cost)
        for letter, cost in letters
        for count, repeat_cost in repeat_costs.items()
    ]
    if times == 3 and is_letter(character):
        arcs.append((character * 3, 0.0))
    return tuple(arcs)


def _get_substitutions(character: str) -> str:
    return LEETSPEAK.get(character) or HOMOGLYPHS.get(character, "")


def _split_into_chunks(texts: pa.Array, model: CharacterModel) -> Pieces:
    """Split into lowercase words, trim punctuation and merge possible word fragments into chunks."""
    words = split_words(pc.utf8_lower(texts))
    trimmed = pc.ascii_trim(words.distinct, _PLAIN_PUNCTUATION)
    single_char_indices = np.flatnonzero(
        (pc.utf8_length(trimmed).to_numpy() <= 1)[words.ids]
    )
    is_run_end = (np.diff(single_char_indices) > 1) | (
        np.diff(words.owners[single_char_indices]) > 0
    )
    run_offsets = np.concatenate(
        [[0], np.flatnonzero(is_run_end) + 1, [len(single_char_indices)]]
    )
    # The separator that joins each word to the next, or empty if they are not merged.
    separators = np.full(len(words.ids), "")
    splits = _find_candidate_splits(trimmed, words.ids, model)
    separators[splits[words.owners[splits] == words.owners[splits + 1]]] = _GAP_MARKER
    for run in np.flatnonzero(np.diff(run_offsets) >= MIN_SPACED_LETTERS):
        separators[single_char_indices[run_offsets[run] : run_offsets[run + 1] - 1]] = (
            " "
        )
    first_indices, last_indices = (
        np.flatnonzero(np.diff(separators != "", prepend=False)).reshape(-1, 2).T
    )
    sizes = last_indices - first_indices + 1
    fragment_indices = concat_ranges(first_indices, sizes)
    separator_ids = (
        len(trimmed)
        + (separators[fragment_indices] == " ")
        + 2 * (separators[fragment_indices] == _GAP_MARKER)
    )
    parts = pa.concat_arrays([trimmed, pa.array(["", " ", _GAP_MARKER], trimmed.type)])
    interleaved_ids = np.column_stack(
        [words.ids[fragment_indices], separator_ids]
    ).ravel()
    joined = from_flat_bytes(
        *concat_by_ids(parts, interleaved_ids, 2 * lengths_to_offsets(sizes))
    ).cast(trimmed.type)
    ids = words.ids.copy()
    ids[fragment_indices] = len(trimmed)
    ids[first_indices] = len(trimmed) + 1 + np.arange(len(joined))
    encoded = pa.concat_arrays([parts[:-2], joined]).dictionary_encode()
    return Pieces(encoded.dictionary, encoded.indices.to_numpy()[ids], words.bounds)


def _find_candidate_splits(
    words: pa.Array, ids: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the positions in `ids` where removing the following space may justify its cost.

    Compares how often the surrounding letters occur within one word with how often they would
    occur across two adjacent words by chance.
    """
    padded = pc.utf8_lpad(words, 2, WORD_BOUNDARY), pc.utf8_rpad(
        words, 3, WORD_BOUNDARY
    )
    suffix_ids, suffixes, suffix_offsets = _index_word_ends(
        pc.utf8_slice_codeunits(padded[0], -2)
    )
    prefix_ids, prefixes, prefix_offsets = _index_word_ends(
        pc.utf8_slice_codeunits(padded[1], 0, 3)
    )
    pairs = pa.array(
        suffix_ids[ids[:-1]] << 32 | prefix_ids[ids[1:]]
    ).dictionary_encode()
    left, right = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)

    num_prefixes = np.diff(prefix_offsets)[right]
    num_variants = np.diff(suffix_offsets)[left] * num_prefixes
    pair_ids = np.repeat(np.arange(len(num_variants)), num_variants)
    rows, cols = np.divmod(
        concat_ranges(np.zeros_like(num_variants), num_variants), num_prefixes[pair_ids]
    )
    suffix_indices = suffix_offsets[left[pair_ids]] + rows
    prefix_indices = prefix_offsets[right[pair_ids]] + cols

    joined_counts = model.counts(
        np.char.add(
            np.char.strip(suffixes)[suffix_indices],
            np.char.strip(prefixes)[prefix_indices],
        )
    )
    suffix_counts = model.counts(np.char.add(suffixes, WORD_BOUNDARY))[suffix_indices]
    prefix_counts = model.counts(np.char.add(WORD_BOUNDARY, prefixes))[prefix_indices]
    total_words = model.counts(np.array([WORD_BOUNDARY]))
    is_candidate = np.zeros(len(num_variants), bool)
    is_candidate[
        pair_ids[
            joined_counts * total_words
            > math.exp(_SPLIT_WORD_COST) * suffix_counts * prefix_counts
        ]
    ] = True
    return np.flatnonzero(is_candidate[pairs.indices.to_numpy()])


def _index_word_ends(affixes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode prefixes or suffixes, returning IDs, candidate spellings and offsets."""
    encoded = affixes.dictionary_encode()
    spellings = list(map(_expand_spellings, encoded.dictionary.to_pylist()))
    flat_spellings = np.array(
        [spelling for variants in spellings for spelling in variants], str
    )
    offsets = lengths_to_offsets(np.fromiter(map(len, spellings), np.int64))
    return encoded.indices.to_numpy().astype(np.int64), flat_spellings, offsets


@lru_cache(1 << 15)
def _expand_spellings(end: str) -> tuple[str, ...]:
    choices = (
        _get_substitutions(character)
        + character * (is_letter(character) or character == WORD_BOUNDARY)
        for character in unicodedata.normalize("NFKC", end).lower()
    )
    return tuple(map("".join, product(*choices)))

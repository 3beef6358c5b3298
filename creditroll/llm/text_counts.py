"""Exact word, line and character counts used to derive text quality signals."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from creditroll.llm.arrow_tasks import apply_arrow_udf
from creditroll.llm.tables import text_or_empty
from creditroll.llm.text_arrays import (
    Pieces,
    lengths_to_offsets,
    character_table,
    code_points,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)
# Symbols that are rare in prose but common in markup, tables and spam.
SYMBOLS = "#*$%&|<>"


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of `COUNT_COLUMNS` for the full text. All counts are 0 for null text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Blank lines are
    ignored; `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts the
    words covered by any repeated word trigram, including its first occurrence.
    """
    return_type = f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>"
    return apply_arrow_udf(_compute_batch_counts, return_type, text_or_empty(text))


def _compute_batch_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    counts = {"n_words": words.counts, "n_repeat_words": _count_repeated_words(words)}
    counts |= _count_characters(words) | _count_lines(texts)
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_characters(words: Pieces) -> dict[str, np.ndarray]:
    """Count characters by class once per distinct word, then sum the counts per text."""
    characters = code_points("".join(words.distinct.to_numpy(False)))
    word_offsets = lengths_to_offsets(pc.utf8_length(words.distinct).to_numpy())
    class_masks = {
        "word_chars": np.ones(len(characters), bool),
        "n_symbols": np.isin(characters, code_points(SYMBOLS)),
        "n_letters": character_table(str.isalpha)[characters],
        "n_capitals": character_table(str.isupper)[characters],
    }
    counts_by_word = {
        name: np.diff(lengths_to_offsets(mask)[word_offsets])
        for name, mask in class_masks.items()
    }
    return {
        name: np.diff(lengths_to_offsets(n[words.ids])[words.bounds])
        for name, n in counts_by_word.items()
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(line_lists.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    line_ids = (
        line_lists.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    )
    _, first_indices = np.unique(
        text_indices * len(line_ids) + line_ids, return_index=True
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(text_indices[first_indices], minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_repeated_words(words: Pieces) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text.

    Trigram ids are assigned in two steps so that the keys fit in 64 bits without collisions.
    """
    ids = words.ids
    text_indices = words.owners
    base = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids = _factorise(
        (text_indices[starts] * base + ids[starts]) * base + ids[starts + 1]
    )
    is_repeated_bigram = np.bincount(bigram_ids)[bigram_ids] > 1
    starts = starts[is_repeated_bigram]
    bigram_ids = bigram_ids[is_repeated_bigram]
    trigram_ids = _factorise(bigram_ids * base + ids[starts + 2])
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))


def _factorise(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]

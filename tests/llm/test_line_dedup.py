"""Tests for fuzzy line deduplication against a brute-force, all-pairs reference."""

from itertools import product
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from creditroll.llm import line_dedup, simhash
from creditroll.llm.expressions import normalised_words
from creditroll.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    find_component_representatives,
    generate_text,
    table,
    apply_random_edits,
)
from tests.support import collect_sorted_rows


def majority(words):
    hashes = {xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words}
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def word_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def reference_line_dedup(texts, percent=80):
    def is_similar(a, b):
        return 100 * word_edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))

    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    tokenised_lines = [line.lower().split() for _, line in lines]
    representatives = find_component_representatives(tokenised_lines, is_similar)
    retained_lines = [lines[i] for i in sorted(set(representatives))]
    return {
        n: "\n".join(line for doc_id, line in retained_lines if doc_id == n)
        for n in range(len(texts))
    }


def test_latin_tokenisation_is_unaffected_by_other_scripts(spark):
    latin = " ".join(f"a{chr(code)}B" for code in range(256))
    docs = create_documents_df(spark, [latin, f"{latin} Да,日本"])
    latin_words, mixed_words = (
        words for (words,) in docs.select(normalised_words(F.col("text"))).collect()
    )
    assert mixed_words == [*latin_words, "да", "日", "本"] and {
        "a",
        "b",
        "aéb",
        "a7b",
    } < set(latin_words)


def test_simhash_matches_bitwise_majority_for_any_feature_count(spark):
    sizes = (1, 2, 3, 14, 15, 16, 30, 31, 256, 70_000)
    feature_sets = [[f"{size}-{n}" for n in range(size)] for size in sizes] + [
        ["same"] * 15
    ]
    df = table(
        spark, "key int, words array<string>", enumerate([*feature_sets, [], None])
    )
    actual = simhash.compute_simhashes(df.union(df), ["key"], "words").collect()
    assert [value % 2**64 for _, value in sorted(actual)] == list(
        map(majority, feature_sets)
    )


@pytest.mark.parametrize("blocks", [4, 5, 7])
def test_similar_fingerprints_share_blocking_key(spark, blocks):
    flip_mask = F.expr(" | ".join(f"shiftleft(1L, hash(id, {n}))" for n in range(3)))
    fingerprints = F.xxhash64("id"), F.xxhash64("id").bitwiseXOR(flip_mask)
    has_shared_key = F.arrays_overlap(
        *(simhash.build_blocking_keys(value, 3, blocks) for value in fingerprints)
    )
    assert spark.range(5_000).filter(~has_shared_key).isEmpty()


def test_block_count_grows_with_corpus_size():
    assert [simhash.choose_block_count(10**power, 3) for power in (3, 8, 11)] == [
        4,
        5,
        6,
    ]


def test_dedup_matches_all_pairs_reference(any_scale):
    rng = Random(2)
    originals = [generate_text(rng, rng.randint(30, 70)) for _ in range(12)]

    def generate_line():
        original = rng.choice(originals[:1] * 12 + originals)
        if rng.random() < 0.1:
            return " ".join(rng.sample(original.split(), len(original.split())))
        return rng.choice([str, str.upper])(
            apply_random_edits(rng, original, rng.randrange(3))
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 5))) for _ in range(120)
    ]
    expected = reference_line_dedup(texts)
    num_retained = sum(len(text.splitlines()) for text in expected.values())
    assert (
        len(originals)
        < num_retained
        < len(set("\n".join(texts).lower().split("\n"))) - 20
    )
    assert (
        collect_by_doc_id(
            remove_repeated_lines(create_documents_df(any_scale, texts)), "text"
        )
        == expected
    )


@pytest.mark.parametrize("percent", [80, 60])
def test_dedup_depends_only_on_edit_similarity_at_any_length(spark, percent):
    # Synthetic lines, each paired with a variant at or one over the edit limit, edited evenly.
    rng, texts, expected = Random(5), [], []
    for num_words, edit_type, extra_edits in product(
        [*range(1, 42), 111], ("swap", "drop", "add"), (0, 1)
    ):
        words = generate_text(rng, num_words).split()
        num_edits = num_words * (100 - percent) // 100 + extra_edits
        edited = list(words)
        for n in range(num_edits):
            edited[n * max(num_words // (num_edits + 1), 1)] = (
                generate_text(rng, 1) if edit_type == "swap" else ""
            )
        pair = [
            " ".join(f"{w}{len(texts)}" for w in line if w) for line in (words, edited)
        ]
        texts += pair[::-1] if edit_type == "add" else pair
        expected += reference_line_dedup(texts[-2:], percent).values()
    result = remove_repeated_lines(
        create_documents_df(spark, texts), min_similarity=percent / 100
    )
    assert collect_by_doc_id(result, "text") == dict(enumerate(expected))


@pytest.mark.parametrize("own_words", [8, 56])
def test_common_prefix_produces_few_candidate_pairs(spark, monkeypatch, own_words):
    # Synthetic lines with a common prefix. The variant edits each of the next two segments.
    rng = Random(7)
    texts = [f"on the other hand {generate_text(rng, own_words)}" for _ in range(200)]
    variant = " ".join(
        "x" if i in (5, 9) else word for i, word in enumerate(texts[0].split())
    )
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(*args):
        pair_counts.extend(arg.count() for arg in args[1:] if hasattr(arg, "columns"))
        return original_verify(*args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    result = remove_repeated_lines(create_documents_df(spark, [*texts, variant]))
    assert collect_by_doc_id(result, "text") == dict(enumerate([*texts, ""]))
    assert 0 < sum(pair_counts) < 20


@pytest.fixture
def checked_pairs(monkeypatch):
    """Record the number of candidate pairs passed to each edit-distance verification call."""
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(lines, pairs, min_similarity):
        pair_counts.append(pairs.count())
        return original_verify(lines, pairs, min_similarity)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    return pair_counts


def test_variant_is_verified_at_most_twice_regardless_of_key_count(
    spark, checked_pairs
):
    rng = Random(8)
    original = generate_text(rng, 120)
    texts = [original, *(apply_random_edits(rng, original, 6) for _ in range(300))]
    result = remove_repeated_lines(create_documents_df(spark, texts))
    assert collect_by_doc_id(result, "text") == dict(enumerate([original, *[""] * 300]))
    assert 0 < sum(checked_pairs) <= 2 * 300


def test_unrelated_repetitive_lines_produce_few_candidate_pairs(spark, checked_pairs):
    # Synthetic spam: each line repeats one shared word and then eight words unique to that line.
    word_lists = [
        ["spam", *(f"w{line_no}x{n}" for n in range(8))] for line_no in range(100)
    ]
    texts = [
        " ".join(word for word in words for _ in range(24)) for words in word_lists
    ]
    assert collect_by_doc_id(
        remove_repeated_lines(create_documents_df(spark, texts)), "text"
    ) == dict(enumerate(texts))
    assert sum(checked_pairs) < len(texts)


def test_builds_bitmaps_only_for_lines_sharing_blocking_key(spark, monkeypatch):
    rng = Random(9)
    texts = [generate_text(rng, 60) for _ in range(100)]
    original_bitmaps = line_dedup._bitmaps
    line_counts = []

    def bitmaps_spy(lines):
        line_counts.append(lines.count())
        return original_bitmaps(lines)

    monkeypatch.setattr(line_dedup, "_bitmaps", bitmaps_spy)
    result = remove_repeated_lines(
        create_documents_df(spark, [*texts, apply_random_edits(rng, texts[0], 2)])
    )
    assert collect_by_doc_id(result, "text") == dict(enumerate([*texts, ""]))
    assert line_counts == [2]


def test_shared_passage_produces_single_blocking_key(spark):
    passage = generate_text(Random(10), 200)
    docs = create_documents_df(spark, [f"{passage} one", f"{passage} other"])
    lines, _ = line_dedup._split_exact_duplicates(
        docs.selectExpr("doc_id AS document", "text"), 0.8
    )
    assert line_dedup._build_blocking_keys(lines, 0.8).count() == 2


def test_matches_lines_sharing_only_a_hot_key(large_scale):
    # Synthetic lines. The only segment left intact in the variants is the phrase all lines share.
    texts = [
        f"on the other hand {' '.join(f'w{n}x{i}' for i in range(8))}"
        for n in range(40)
    ]
    variants = [
        f"but {text}".replace("x1", "y1").rsplit(" ", 1)[0] for text in texts[:3]
    ]
    variants += [text.replace("x1", "y1").replace("x6", "y6") for text in texts[3:6]]
    expected = reference_line_dedup([*texts, *variants])
    assert list(expected.values()) == [*texts, *variants[:3], "", "", ""]
    result = remove_repeated_lines(
        create_documents_df(large_scale, [*texts, *variants])
    )
    assert collect_by_doc_id(result, "text") == expected


@pytest.mark.parametrize("percent", [80, 50])
def test_shifted_and_repetitive_lines_match_all_pairs_reference(spark, percent):
    # Synthetic lines with small vocabularies and edits that often cluster at one end.
    rng, texts = Random(percent), []
    for group_id in range(50):
        vocabulary = [f"w{group_id % 25}x{n}" for n in range(rng.choice([3, 8, 200]))]
        original = rng.choices(vocabulary, k=rng.randint(4, 45))
        for _ in range(4):
            words = list(original)
            for _ in range(rng.randint(1, len(words) * (100 - percent) // 80 + 1)):
                position = rng.choice([0, len(words), rng.randint(0, len(words))])
                num_deleted = rng.randrange(2)
                num_inserted = rng.randrange(2)
                words[position : position + num_deleted] = rng.sample(
                    vocabulary, num_inserted
                )
            texts.append(" ".join(words))
    result = remove_repeated_lines(
        create_documents_df(spark, texts), min_similarity=percent / 100
    )
    assert collect_by_doc_id(result, "text") == reference_line_dedup(texts, percent)


def test_dedup_ignores_case_whitespace_and_punctuation(spark):
    originals = ["Été à Paris", "été àparis"]
    variants = [
        "été  à paris",
        " ÉTÉ , à\tParis ! ",
        "«été»\xa0à - paris",
        "“Été” — à Paris…",
    ]
    original_setting = spark.conf.get("spark.sql.icu.caseMappings.enabled")
    result = remove_repeated_lines(create_documents_df(spark, [*originals, *variants]))
    assert collect_by_doc_id(result, "text") == dict(
        enumerate([*originals, "", "", "", ""])
    )
    assert spark.conf.get("spark.sql.icu.caseMappings.enabled") == original_setting


def test_handles_edge_case_texts_ids_and_column_collisions(spark):
    long_line = generate_text(Random(3), 100_000)
    rows = [
        (None, "Read more!", "Read more!", 0),
        (1, "---\nread,  MORE\r\n\nown\n---\nown\n", "---\n\nown\n---\n", 2),
        (2, None, None, 0),
        (3, "", "", 0),
        *[(4, "twice\nown", "twice", 1)] * 2,
        (4, "same id", "same id", 0),
        (
            5,
            f"{long_line}\nnew {apply_random_edits(Random(4), long_line, 9)}",
            long_line,
            1,
        ),
        (6, "own\n" * 50_000, "", 50_000),
    ]
    docs = create_documents_df(
        spark, [row[1] for row in rows], ids=[row[0] for row in rows]
    )
    with_colliding_cols = docs.withColumns(
        dict.fromkeys(["document", "line_nos", "line"], F.lit(7))
    )
    result = remove_repeated_lines(with_colliding_cols)
    actual = collect_sorted_rows(
        result, "doc_id", "text", "n_removed_lines", "document"
    )
    assert sorted(actual, key=repr) == sorted(
        [(doc_id, *rest, 7) for doc_id, _, *rest in rows], key=repr
    )
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []

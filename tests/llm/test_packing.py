"""Tests for best-fit packing: worked examples, and that every token is packed exactly once."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

from pyspark.sql import functions as F

from creditroll.llm import packing
from tests.llm.corpus import create_documents_df, table
from tests.support import collect_sorted_rows

COSTS = {10: 12.0, 20: 21.0, 40: 60.0}
LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def is_gapless(spans):
    starts, sizes = zip(*sorted(spans))
    return list(starts) == list(accumulate(sizes[:-1], initial=0))


def test_best_fit_uses_tightest_bin_or_opens_cheapest_size():
    bins, offsets, loads = packing.pack_best_fit([30, 15, 12, 8, 5, 4], COSTS)
    assert list(bins) == [0, 1, 2, 2, 1, 0]
    assert list(offsets) == [0, 0, 0, 12, 15, 30]
    assert list(loads) == [34, 20, 20]


def test_bins_are_downsized_to_fit_contents(spark):
    packed = packing.pack_lengths(
        table(spark, LENGTHS_SCHEMA, [(1, 7), (2, 7)]), {8: 9.0, 12: 10.0}
    )
    assert collect_sorted_rows(packed, "doc_id", "bin_id", "capacity") == [
        (1, 0, 8),
        (2, 1, 8),
    ]


def test_packs_every_token_once_with_little_padding(large_scale):
    rng = Random(3)
    costs = packing.compute_training_costs()
    lengths = [(n, int(rng.lognormvariate(6, 1.2)) + 1) for n in range(2_000)]
    lengths += [(7, 300)] * 1_000 + [(None, 5), (-1, 8_192), (-2, 50_000)]
    lengths_df = table(large_scale, LENGTHS_SCHEMA, [*lengths, (-3, 0), (-4, None)])
    pieces = packing.pack_lengths(lengths_df, pieces_per_pool=500).collect()

    spans_by_doc = defaultdict(list)
    spans_by_bin = defaultdict(list)
    for piece in pieces:
        bin_key = piece.bin_id, piece.bin_tokens, piece.capacity
        spans_by_bin[bin_key].append((piece.bin_offset, piece.n_tokens))
        if piece.doc_id != 7:
            spans_by_doc[piece.doc_id].append((piece.doc_offset, piece.n_tokens))
    assert all(map(is_gapless, [*spans_by_doc.values(), *spans_by_bin.values()]))
    expected = [
        (doc_id, min(n - offset, 8_192))
        for doc_id, n in lengths
        for offset in range(0, n, 8_192)
    ]
    assert Counter((piece.doc_id, piece.n_tokens) for piece in pieces) == Counter(
        expected
    )
    for (_, load, capacity), spans in spans_by_bin.items():
        assert load == sum(size for _, size in spans)
        assert capacity == min(length for length in costs if length >= load)
    assert len({bin_id for bin_id, _, _ in spans_by_bin}) == len(spans_by_bin)
    assert sum(load for _, load, _ in spans_by_bin) > 0.98 * sum(
        capacity for *_, capacity in spans_by_bin
    )

    repacked = packing.pack_lengths(lengths_df.repartition(5), pieces_per_pool=500)
    assert set(repacked.collect()) == set(pieces)


def test_null_and_empty_texts_pack_as_single_end_token(spark):
    docs = create_documents_df(spark, [None, "", "Hello world"]).withColumn(
        "n_tokens", F.lit("clash")
    )
    assert collect_sorted_rows(packing.pack_documents(docs), "doc_id", "n_tokens") == [
        (0, 1),
        (1, 1),
        (2, 3),
    ]
    assert packing.pack_documents(create_documents_df(spark, [])).collect() == []


def test_builds_token_sequences_from_packing_plan(spark):
    a, b, space_b = 64, 65, 275
    docs = create_documents_df(spark, ["b b b b b b", "a"], ids=[1, None])
    sequences = packing.build_packed_sequences(
        packing.pack_documents(docs, {5: 1.0}), docs, end_id=9
    )
    assert collect_sorted_rows(sequences) == [
        (0, 5, [b, space_b, space_b, space_b, space_b], [0]),
        (1, 4, [space_b, 9, a, 9, 9], [0, 2]),
    ]

"""Tests for the word cache that tokenizers and the deobfuscator reuse across batch slices."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from creditroll.llm import arrow_tasks
from creditroll.llm.arrow_tasks import BytesCache
from tests.llm.corpus import EDGE_CASE_TEXTS


def test_one_megabyte_cache_holds_ten_thousand_words():
    words = pa.array(f"word{n}" for n in range(10_000))
    miss_counts = []
    cache = BytesCache(
        lambda keys: miss_counts.append(len(keys)) or pc.utf8_upper(keys), 1 << 20
    )
    for _ in range(5):
        assert cache(words).cast(pa.string()) == pc.utf8_upper(words)
    assert sum(miss_counts) < 1.2 * len(words)


@pytest.mark.parametrize("max_bytes", [1 << 12, 1 << 20])
@pytest.mark.parametrize("hashes_collide", [False, True])
def test_cache_is_correct_when_full_or_hashes_collide(
    monkeypatch, max_bytes, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            arrow_tasks, "hashes_of", lambda keys: np.zeros(len(keys), np.uint32)
        )

    def wrap_keys(keys):
        return pa.array(
            [f"<{key}>".encode() for key in keys.to_pylist()], pa.large_binary()
        )

    rng = Random(1)
    cache = BytesCache(wrap_keys, max_bytes)
    words = [*EDGE_CASE_TEXTS[1:], "long" * 2_000, *map(str, range(150))]
    for size in [*range(40)] * 3:
        keys = pa.array(["skipped", *rng.choices(words, k=size)])[1:]
        assert cache(keys) == wrap_keys(keys)

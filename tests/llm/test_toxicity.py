"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

import math
import tracemalloc
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditroll.llm import character_model, deobfuscation, toxicity
from creditroll.llm.character_model import (
    WORD_BOUNDARY,
    CharacterModel,
    count_char_ngrams,
)
from creditroll.llm.deobfuscation import Deobfuscator, build_lattice, viterbi
from creditroll.llm.tables import read_documents, read_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows, get_test_data_dir

INSULTS = ("idiot", "moron", "worthless")
LABELS_DDL = "doc_id long, toxic int"


def sentence(number):
    rng = Random(number)
    phrase = rng.choice(INSULTS) if number % 4 == 0 else "good book"
    return f"{generate_text(rng, 15)}, you are a {phrase}. {generate_text(rng, 15)}"


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark, [*map(sentence, range(400)), *EDGE_CASE_TEXTS, "bade" * 200_000]
    )


@pytest.fixture(scope="module")
def spellings(corpus):
    return count_char_ngrams(corpus)


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [
        (0, 1),
        (400, 0),
        (401, None),
        (400 + len(EDGE_CASE_TEXTS), 0),
        (None, 1),
    ]
    return toxicity.fit_toxicity(corpus, table(spark, LABELS_DDL, labels))


def test_character_model_is_normalised_and_independent_of_partitioning(
    corpus, spellings
):
    char_model = CharacterModel(spellings)
    alphabet = "abcdefghijklmnopqrstuvwxyz" + WORD_BOUNDARY
    for state in (WORD_BOUNDARY, " idi", "ba"):
        probs = [math.exp(-char_model.advance(state, letter)[0]) for letter in alphabet]
        assert sum(probs[:-1] if state == WORD_BOUNDARY else probs) == pytest.approx(
            1, abs=0.03
        )
    assert np.array_equal(count_char_ngrams(corpus.repartition(3)), spellings)


def test_task_extracts_ngrams_once_for_words_repeated_across_batches(monkeypatch):
    def count_ngrams(batches):
        ngrams = pa.Table.from_batches(character_model._count_partition(iter(batches)))
        return dict(zip(*ngrams.to_pydict().values()))

    batch = pa.record_batch({"text": [sentence(1), *EDGE_CASE_TEXTS[1:]]})
    calls = []
    original_count_grams = character_model._count_grams
    monkeypatch.setattr(
        character_model,
        "_count_grams",
        lambda *args: calls.append(1) or original_count_grams(*args),
    )
    expected = {gram: 20 * count for gram, count in count_ngrams([batch]).items()}
    assert count_ngrams([batch] * 20) == expected and len(calls) == 2
    monkeypatch.setattr(character_model, "_GATHERED_BYTES", 3_000)
    assert count_ngrams([batch, pa.record_batch({"text": [""]})] * 20) == expected


def test_unseen_ngrams_remain_unknown_among_millions_of_ngrams(spark):
    # Synthetic words of random Han characters, so every Hangul syllable is unseen.
    rng = Random(1)
    han_chars = [chr(code) for code in range(0x4E00, 0x9FA0)]
    texts = ["".join(rng.choices(han_chars, k=1_000)) for _ in range(600)]
    char_model = CharacterModel(count_char_ngrams(create_documents_df(spark, texts)))
    assert {
        char_model.advance(WORD_BOUNDARY, chr(code))[1]
        for code in range(0xAC00, 0xAD00)
    } == {""}
    assert all(
        char_model.advance(WORD_BOUNDARY, text[:9])[1] == text[5:9] for text in texts
    )


@pytest.mark.parametrize("chunk", ["1d10t", "a m o r 0 n", "g00d!", "b*ok", "baaa-de"])
def test_viterbi_finds_minimum_cost_path(spellings, chunk):
    char_model = CharacterModel(spellings)

    def score_path(path):
        text = "".join(output for output, _ in path)
        return (
            char_model.advance(WORD_BOUNDARY, text)[0] + sum(cost for _, cost in path),
            text,
        )

    _, best_text = min(map(score_path, product(*build_lattice(chunk))))
    assert viterbi(build_lattice(chunk), char_model).split() == best_text.split()


def test_batch_decoding_matches_per_chunk_decoding(spellings, monkeypatch):
    # Synthetic obfuscated words, many with more candidate decodings than the beam width.
    rng, decoder = Random(6), Deobfuscator(spellings)
    alphabets = ["badefigo", "idot10**", "m*r0n$|", "aаé日\x00-"]
    chunks = [
        f"b{''.join(rng.choices(alphabets[n % 4], k=n % 23))}a" for n in range(1_000)
    ]
    expected = list(map(decoder.restore, chunks))
    fallback_calls = []
    monkeypatch.setattr(
        deobfuscation,
        "viterbi",
        lambda *args: fallback_calls.append(1) or viterbi(*args),
    )
    assert decoder.restore_all(pa.array(chunks)).to_pylist() == expected
    assert len(fallback_calls) < 50


def test_character_model_caches_transitions(spellings, monkeypatch):
    char_model = CharacterModel(spellings)
    computed_keys = []
    original_step_all = char_model._step_all
    monkeypatch.setattr(
        char_model,
        "_step_all",
        lambda keys: computed_keys.extend(keys) or original_step_all(keys),
    )
    code_points = np.array(["idiot", "moron", "idiot"]).view(np.uint32).reshape(3, -1)
    for _ in range(3):
        char_model.advance_all(character_model.create_initial_states(3), code_points)
    assert len(computed_keys) == len("idiotmoron")


def test_transition_costs_are_correct_when_cache_slots_collide(spellings, monkeypatch):
    monkeypatch.setattr(character_model, "_SLOT_BITS", 4)
    char_model = CharacterModel(spellings)
    words = generate_text(Random(3), 300).split()
    code_points = np.array(words).view(np.uint32).reshape(len(words), -1)
    for _ in range(2):
        costs, _ = char_model.advance_all(
            character_model.create_initial_states(len(words)), code_points
        )
        assert costs.tolist() == [
            char_model.advance(WORD_BOUNDARY, word)[0] for word in words
        ]


def test_restores_obfuscated_words_and_preserves_plain_words(spellings):
    expected = {
        "You 1d10t!": "you idiot",
        "are a m o r o n.": "are a moron",
        "I.D.I.O.T": "idiot",
        "idiooooot m*ron": "idiot moron",
        "w0rthle$$": "worthless",
        "mоrоn id\u200biot ｉｄｉｏｔ": "moron idiot idiot",
        "A good book, 1984!": "a good book",
        "good-book letters": "good book letters",
        " \n": "",
    }
    actual = Deobfuscator(spellings).restore_all(pa.array(list(expected)))
    assert dict(zip(expected, actual.to_pylist())) == expected


def test_restores_split_and_symbol_only_words(spark):
    texts = [f"{sentence(n)} stupid ass" for n in range(400)]
    expected = {
        "you @$$": "you ass",
        "4$$!": "ass",
        "@ $ $": "ass",
        "you id iot": "you idiot",
        "stu pid mo ron": "stupid moron",
        "st up id": "stupid",
        "worthles s": "worthless",
        "stu p1d": "stupid",
        "you are a good book 1984": "you are a good book",
        "stu": "stu",
        "pid": "pid",
    }
    decoder = Deobfuscator(count_char_ngrams(create_documents_df(spark, texts)))
    actual = decoder.restore_all(pa.array(list(expected)))
    assert dict(zip(expected, actual.to_pylist())) == expected
    assert decoder.restore_all(pa.array([""])).to_pylist() == [""]


def test_model_trained_on_plain_text_detects_obfuscated_insults(spark, model):
    toxic = ["what an 1d10t", "such a m o r o n", "wooorthle55 book", "MORON"]
    clean = [
        *EDGE_CASE_TEXTS,
        sentence(1),
        "4111 1111",
        generate_text(Random(1), 200_000),
        "a1" * 5_000,
    ]
    docs = create_documents_df(spark, toxic + clean).withColumn("score", F.lit("clash"))
    assert sorted(collect_by_doc_id(model.without_toxic(docs), "score")) == list(
        range(4, 4 + len(clean))
    )
    scores = collect_by_doc_id(docs.withColumn("score", model.score("text")), "score")
    assert all(0 <= score <= 1 for score in scores.values())


@pytest.mark.parametrize("texts, labels", [([], []), (["idiot", None], [(0, 1)])])
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, texts, labels):
    docs = create_documents_df(spark, texts)
    model = toxicity.fit_toxicity(docs, table(spark, LABELS_DDL, labels))
    assert model.without_toxic(docs).count() == len(texts)


def test_fit_holds_one_copy_of_feature_matrix_in_memory(spark):
    rng, count = Random(9), 4_000
    insults = generate_text(rng, 400).split()
    texts = [
        " ".join(rng.sample(insults, 8)) if n % 2 else "good book" for n in range(count)
    ]
    docs = create_documents_df(spark, texts)
    labels = table(spark, LABELS_DDL, [(n, n % 2) for n in range(count)])
    tracemalloc.start()
    try:
        toxicity.fit_toxicity(docs, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert 1 < peak_bytes / (4 * count * toxicity.MAX_NGRAMS) < 1.5


def test_predicts_held_out_labels(spark):
    data_dir = get_test_data_dir("sf0.1")
    scores = toxicity.toxicity_scores(spark, data_dir).filter("held_out")
    pairs = collect_sorted_rows(
        scores.join(read_labels(spark, data_dir), "doc_id"), "toxic", "predicted"
    )
    assert np.mean([predicted for toxic, predicted in pairs if toxic]) > 0.9
    assert np.mean([predicted for toxic, predicted in pairs if not toxic]) < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    flipped = F.when(toxicity.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = read_labels(spark, data_dir).withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, data_dir).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        toxicity.toxicity_scores(spark, path) for path in (data_dir, tmp_path)
    )
    assert collect_sorted_rows(before) == collect_sorted_rows(after)

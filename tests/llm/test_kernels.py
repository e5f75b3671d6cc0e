"""Test the vectorised kernels against pure Python reference implementations."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.arrays import (
    KeyIndex,
    Ragged,
    mix_bits,
    sizes_to_offsets,
    random_uint64,
)
from loanlens.llm.buckets import max_hamming_distance, signature_bits
from loanlens.llm.corpus import deduplicate_by_key
from loanlens.llm.line_dedup import MinHash
from loanlens.llm.near_dedup import fast_sketches
from loanlens.llm.similarity import (
    CharacterSimilarity,
    SimilarityPrefilter,
    WordSimilarity,
)
from loanlens.llm.texts import chunk_slices, term_hashes, utf8_bytes, word_hashes
from tests.llm.support import lower_ascii, split_words, make_shingles, word_shingles
from tests.support import assert_same_rows, make_df

TEXT_FRAGMENTS = [
    *"aAbÉé😀.\0 \t\n\x0b\x1c\x85\xa0",
    "abcdefgh",
    "ABCDEFGHIJKLMNOPQ",
    " a b c ",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=6)
no_deadline = settings(deadline=None)


def make_sliced_array(
    texts: list[str], text_type: pa.DataType = pa.string()
) -> pa.Array:
    return pa.array(["before", *texts, "after"], text_type)[1:-1]


def make_ragged_sets(*sets: np.ndarray) -> Ragged:
    return Ragged(
        np.concatenate(sets), sizes_to_offsets([len(members) for members in sets])
    )


@no_deadline
@given(TEXT_LIST_STRATEGY, st.sampled_from([pa.string(), pa.large_string()]))
def test_word_hashes_are_equal_iff_words_are_equal(texts, text_type):
    hashes = word_hashes(utf8_bytes(make_sliced_array(texts, text_type)))
    words = [word for text in texts for word in split_words(text)]
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@pytest.mark.parametrize(
    "similarity, shingles",
    [
        (WordSimilarity(5, 30), word_shingles),
        (CharacterSimilarity(5, 30), lambda text: make_shingles(lower_ascii(text), 5)),
    ],
)
@no_deadline
@given(texts=TEXT_LIST_STRATEGY)
def test_hashed_shingles_match_reference_shingles(similarity, shingles, texts):
    texts = [f"{text}z" for text in texts]
    reference_sets = [shingles(text) for text in texts]
    indices = np.arange(len(texts))
    expected = [
        [100 * len(a & b) >= 30 * len(a | b) for b in reference_sets]
        for a in reference_sets
    ]
    actual_sets = [similarity.shingles(text) for text in texts]
    distinct_hashes = similarity.hashes(make_sliced_array(texts)).distinct()
    assert distinct_hashes.sizes.tolist() == list(map(len, reference_sets))
    for hashes in (
        similarity.hashes(make_sliced_array(texts), np.uint32),
        distinct_hashes,
    ):
        prefilter = SimilarityPrefilter(similarity, hashes)
        assert all(
            prefilter.may_be_alike(i, indices[expected[i]]).all() for i in indices
        )
    assert [
        [similarity.are_alike(a, b) for b in actual_sets] for a in actual_sets
    ] == expected


@pytest.mark.parametrize(
    "kind, gap", [(CharacterSimilarity, ""), (WordSimilarity, " ")]
)
def test_prefilter_keeps_pair_at_threshold_with_repeated_shingle(kind, gap):
    similarity = kind(5, 80)
    texts = [gap.join("aaaaaabcd"), gap.join("aaaaabcde")]
    prefilter = SimilarityPrefilter(
        similarity, similarity.hashes(pa.array(texts), np.uint32)
    )
    assert similarity.are_alike(*map(similarity.shingles, texts))
    assert prefilter.may_be_alike(0, np.array([1])).all()


def test_term_hashes_ignore_case_and_punctuation():
    plain, punctuated = term_hashes(
        pa.array(["été en 2020 ñu", "«ÉTÉ», “en”—2020…\xa0¿Ñu?"])
    )
    assert len(plain) == 4 and plain.tolist() == punctuated.tolist()


def test_chunk_slices_cover_batch_with_skewed_text_sizes():
    texts = pa.array(["a" * 1000, "", "b" * 10, "c" * 5000, *[""] * 50])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts, 512)
    ]
    assert sum(chunks, []) == texts.to_pylist() and max(map(len, chunks)) <= 8


def test_key_index_finds_exactly_the_indexed_keys():
    lookup_keys = random_uint64(50_000)
    index = KeyIndex(np.sort(lookup_keys[::7]))
    lookup_positions, index_positions = index.find(lookup_keys)
    assert lookup_positions.tolist() == list(range(0, 50_000, 7))
    assert (index.keys[index_positions] == lookup_keys[lookup_positions]).all()
    assert len(KeyIndex(lookup_keys[:0]).find(lookup_keys)[0]) == 0


def test_fast_sketch_matches_running_all_hash_rounds():
    num_bins, salts = 16, random_uint64(32)
    sets = [random_uint64(size, seed=size) for size in (1, 0, 2, 5, 40, 300)]
    for members, sketch in zip(sets, fast_sketches(make_ragged_sets(*sets), num_bins)):
        expected = [2**64 - 1] * num_bins
        for round_idx, salt in enumerate(salts):
            for value in mix_bits(members ^ salt).tolist():
                bin_idx = (
                    (value >> 40) * num_bins >> 24
                    if round_idx < num_bins
                    else round_idx - num_bins
                )
                expected[bin_idx] = min(
                    expected[bin_idx], round_idx << 40 | value % 2**40
                )
        assert sketch.tolist() == expected
        assert (max(expected) < 2**64 - 1) == (len(members) > 0)


@pytest.mark.parametrize(
    "sketch", [fast_sketches, lambda sets, size: MinHash(size)(sets)]
)
@pytest.mark.parametrize("union", [8, 400])
def test_signature_and_band_collision_rates_follow_jaccard_similarity(sketch, union):
    union_sets = [
        random_uint64(union, seed=Random(trial).getrandbits(60)) for trial in range(400)
    ]
    trim = union // 8
    signatures = sketch(
        make_ragged_sets(
            *[subset for s in union_sets for subset in (s[trim:], s[:-trim])]
        ),
        120,
    )
    matches = signatures[::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    assert matches.reshape(-1, 6).all(axis=1).mean() == pytest.approx(0.75**6, abs=0.02)
    assert matches.mean(axis=1).std() < 1.15 * (0.75 * 0.25 / 120) ** 0.5


@pytest.mark.parametrize("union", [10, 400])
def test_hamming_filter_keeps_pairs_at_threshold_and_rejects_unrelated_pairs(union):
    union_sets = [random_uint64(union, seed=trial) for trial in range(3000)]
    trim = union // 10
    sets = make_ragged_sets(
        *[subset for s in union_sets for subset in (s[trim:], s[:-trim])]
    )
    bits = signature_bits(MinHash(120)(sets))
    assert (
        np.bitwise_count(bits[::2] ^ bits[1::2]) <= max_hamming_distance(80)
    ).mean() > 0.998
    assert (
        np.bitwise_count(bits[2:] ^ bits[:-2]) <= max_hamming_distance(80)
    ).mean() < 0.005


def test_deduplicate_by_key_keeps_smallest_value(spark):
    rows = [(1, "b"), (1, None), (1, "a"), (1, "a"), (None, "c"), (2, None)]
    deduplicated_df = deduplicate_by_key(
        make_df(spark, rows, "doc_id long, text string"), "doc_id", "text"
    )
    assert_same_rows(deduplicated_df, [(1, "a"), (2, None)])

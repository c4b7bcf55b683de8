"""Tests for word hashing, packed shuffles and connected components."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gainsmith.llm.arrays import rebatch_by_text_size
from gainsmith.llm.components import connected_components, build_star_forest
from gainsmith.llm.shuffles import PACKET_SCHEMA, Packets, group_by_target, stored
from gainsmith.llm.words import Words, shingle_sets
from tests.comparing import assert_same_rows
from tests.llm.corpora import reference_connected_components, words_of

TEXTS = st.lists(
    st.none() | st.text("aAb \t\n\x0b\x00\x1c\xa0é😀", max_size=60), max_size=8
)


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_tokenization_matches_reference_without_hash_collisions(texts, lower):
    words = Words.of(pa.array(texts, pa.string()), lower)
    expected = [words_of(text, lower) for text in texts]
    actual = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected)) and actual == sum(
        expected, []
    )
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    words = ["a" * 100] + [
        "a" * index + "b" + "a" * (99 - index) for index in range(100)
    ]
    assert len(set(Words.of(pa.array(words)).hashes())) == 101


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_set_sizes_and_intersections_match_reference(texts, width):
    words = Words.of(pa.array(texts, pa.string()))
    shingles, offsets = shingle_sets(words.hashes(), words.offsets, width)
    actual = [
        set(doc_shingles) for doc_shingles in np.split(shingles, offsets[1:])[:-1]
    ]
    expected = [
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in map(words_of, texts)
    ]
    intersection_sizes = lambda sets: [
        len(left & right) for left in sets for right in sets
    ]
    assert intersection_sizes(actual) == intersection_sizes(expected)


def test_rebatch_preserves_rows_and_limits_batch_size():
    texts = ["x" * 10, None, "", "y" * 500, *["z" * 30] * 20]
    batches = list(
        rebatch_by_text_size([pa.record_batch({"text": texts})], max_bytes=100)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        len("".join(filter(None, batch["text"].to_pylist()[:-1]))) <= 100
        for batch in batches
    )


@pytest.mark.parametrize("fan_out", [3, 1000])
def test_single_and_multi_stage_shuffles_route_all_records_to_targets(spark, fan_out):
    packets = Packets((("value", "i8"),), targets=20, fan_out=fan_out)

    def pack_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            packed = packets.pack(packets.records(values % 20 - 5, value=values))
            assert len(packed) <= fan_out
            yield packed

    def unpack_and_sum(group: pa.Table) -> pa.Table:
        records = packets.unpack(group)
        (target,) = set(records["target"])
        return pa.table({"target": [target], "total": [records["value"].sum()]})

    packed_df = spark.range(0, 5000, numPartitions=5).mapInArrow(
        pack_batches, PACKET_SCHEMA
    )
    expected = Counter()
    for value in range(5000):
        expected[value % 20 - 5] += value
    totals_df = group_by_target(packed_df, packets).applyInArrow(
        unpack_and_sum, "target long, total long"
    )
    assert_same_rows(totals_df, expected.items())


def test_stored_writes_to_checkpoint_dir_and_preserves_session_conf(spark):
    original_conf = spark.conf.getAll
    files = stored(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)
    assert all(spark.conf.get(key) == value for key, value in original_conf.items())


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_build_star_forest_matches_reference(edges):
    children, roots = build_star_forest(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = reference_connected_components(range(-20, 21), edges)
    assert dict(zip(children, roots)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_merges_long_paths_and_hubs_across_tasks(spark):
    path = Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (7, 7),
        (-1, -2),
    ]
    edges_df = spark.createDataFrame([*edges, *edges[:5], (None, 5)], "a long, b long")
    expected = reference_connected_components(set(sum(edges, ())), edges)
    assert_same_rows(
        connected_components(edges_df, edges_per_task=120),
        [(node, root) for node, root in expected.items() if node != root],
    )

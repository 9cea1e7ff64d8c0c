from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfcast.llm import golay
from shelfcast.llm.components import label_components
from shelfcast.llm.queries import near_duplicate_documents
from shelfcast.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    simhash_components,
)
from shelfcast.llm.tables import scratch_tables
from tests.llm.corpora import (
    multiset,
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.llm.graphs import min_component_ids


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def brute_force_simhash_dedup(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    components = min_component_ids(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2, ids
    )
    return multiset(
        zip(ids, (f"{value:016x}" for value in fingerprints), components, strict=True)
    )


def test_golay_corrects_all_errors_up_to_three_bits():
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for count in range(4)
            for bits in combinations(range(23), count)
        ]
    )
    messages = np.arange(0, 4096, 37)
    codewords = messages << 11 | golay.syndromes(messages << 11)
    assert (golay.decode(codewords[:, None] ^ errors) == messages[:, None]).all()


@pytest.mark.parametrize("distance", [1, 2, 4, 8])
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = np.random.default_rng(distance)
    centres = np.append(rng.integers(-(2**63), 2**63, 8), [0, -1])
    bit_flips = np.int64(1) << rng.integers(0, 64, (10, 100, distance // 2 + 1))
    bit_flips[:, ::2, 0] = 0
    fingerprints = np.unique(
        centres[:, None] ^ np.bitwise_xor.reduce(bit_flips, axis=2)
    )
    is_close = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    expected = set(map(tuple, fingerprints[np.argwhere(np.triu(is_close, 1))].tolist()))

    with scratch_tables(spark, "test") as store:
        df = spark.createDataFrame(
            [(value,) for value in fingerprints.tolist()], "node long"
        )
        assert set(multiset(find_similar_fingerprints(df, distance, store))) == expected
    assert len(expected) > 300


def test_components_span_batches_long_chains_and_hubs(spark, spark_settings):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    chain = np.random.default_rng(1).permutation(150).tolist()
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, spoke) for spoke in range(200, 300)),
    ]
    nodes = [*range(150), *range(200, 300), 999, 1000]
    with scratch_tables(spark, "test") as store:
        components_df = label_components(
            spark.createDataFrame(
                [(node, -node) for node in nodes], "node long, first_id long"
            ),
            spark.createDataFrame(edges, "one long, other long").repartition(5),
            store,
        )
        assert multiset(components_df.select("component_id")) == {
            (-149,): 150,
            (-999,): 101,
            (-1000,): 1,
        }


def test_near_duplicates_and_edge_case_rows_match_brute_force(spark):
    original = generate_text(5, 400)
    rows = [
        (seed, replace_random_words(original, seed, seed % 6)) for seed in range(80)
    ] + edge_case_documents()
    rows += [
        (100, "Two WORDS"),
        (101, "two\n words"),
        (102, "É a b"),
        (103, "é a b"),
        (104, "four words that tie"),
    ]
    assert multiset(
        simhash_components(documents(spark, rows))
    ) == brute_force_simhash_dedup(rows)


def test_standard_table_matches_brute_force(spark, small_dir):
    expected = brute_force_simhash_dedup(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert multiset(near_duplicate_documents(spark, small_dir)) == expected


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    text_c = generate_text(3, 80)
    rows = [
        (7, text_a),
        (4, text_a),
        (4, text_a),
        (None, text_a),
        (4, text_b),
        (None, text_c),
        (None, text_c),
        (8, ""),
        (9, None),
    ]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert multiset(deduplicated_df.select("doc_id", "text")) == multiset(
        [(4, text_a), (4, text_b), (None, text_c), (8, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(documents(spark, [])).count() == 0

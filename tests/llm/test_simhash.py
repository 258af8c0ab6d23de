import random
from itertools import combinations

import numpy as np
import pytest

from ratecast.llm import simhash
from ratecast.llm.components import connected_components
from ratecast.llm.hamming import find_close_pairs
from ratecast.operators.joins import build_lookup_from_stored
from ratecast.scratch import create_small_df
from tests.llm import brute_force, samples


def generate_clustered_fingerprints(n_clusters, cluster_size, seed=1):
    """Generate fingerprints by random walks of 1-4 bit flips per step, so clusters contain both chains and cliques."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(n_clusters):
        fingerprint = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    return sorted(fingerprints)


def make_near_duplicates():
    words = samples.generate_text("near", 900).split(" ")
    variants = [
        " ".join([*words[:position], "changed", *words[position + 1 :]])
        for position in range(0, 800, 80)
    ]
    return [
        (100 + index, text)
        for index, text in enumerate([*variants, variants[0].upper()])
    ]


def compute_expected_groups(texts):
    fingerprints = [brute_force.simhash(text) for _, text in texts]
    roots = brute_force.hamming_components(fingerprints)
    rows = [
        (doc_id, fingerprint, roots[fingerprint])
        for (doc_id, _), fingerprint in zip(texts, fingerprints)
    ]
    rows_with_id = sorted((row for row in rows if row[0] is not None), reverse=True)
    min_id_by_root = {root: doc_id for doc_id, _, root in rows_with_id}
    return [
        (doc_id, fingerprint, min_id_by_root.get(root))
        for doc_id, fingerprint, root in rows
    ], len(set(roots.values()))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(6, 50) + [0, 0]
    random.Random(radius).shuffle(fingerprints)
    bucket_ends = np.repeat(
        [1, 64, 129, len(fingerprints)], [1, 63, 65, len(fingerprints) - 129]
    )
    actual = [
        pair
        for batch in find_close_pairs(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "mean_bucket_size, slice_size", [(256, 2048), (256, 3), (1e-4, 2048), (1e-9, 4)]
)
def test_connectivity_is_preserved_with_more_bands_or_skewed_buckets(
    spark, monkeypatch, mean_bucket_size, slice_size
):
    monkeypatch.setattr(simhash, "MEAN_BUCKET_SIZE", mean_bucket_size)
    monkeypatch.setattr(simhash, "SLICE_SIZE", slice_size)
    dense_cluster = [
        2**40 + value for value in random.Random(2).sample(range(1, 1 << 15), 60)
    ]
    fingerprints = (
        np.array(generate_clustered_fingerprints(10, 20) + dense_cluster, np.uint64)
        .view(np.int64)
        .tolist()
    )
    lookup = build_lookup_from_stored(
        create_small_df(spark, zip(fingerprints), "fingerprint bigint"), "fingerprint"
    )
    edges = {frozenset(edge) for edge in simhash.link_fingerprints(lookup).collect()}
    components = brute_force.components(
        fingerprints, lambda *endpoints: frozenset(endpoints) in edges
    )
    assert components == brute_force.hamming_components(fingerprints)


def test_dense_cluster_produces_linear_edge_count(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    lookup = build_lookup_from_stored(
        spark.range(512).toDF("fingerprint"), "fingerprint"
    )
    assert 511 <= simhash.link_fingerprints(lookup).count() < 4 * 512


def test_connected_components_handles_shuffled_chain_star_and_degenerate_edges(spark):
    chain = random.Random(3).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *[(900, leaf) for leaf in range(100, 400)]]
    edges += [(50, 51), (51, 50), (60, 60), (61, None)]
    actual = dict(
        connected_components(
            create_small_df(spark, edges, "left bigint, right bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(chain, -20) | dict.fromkeys(
        [900, *range(100, 400)], 100
    ) | {50: 50, 51: 50}


def test_groups_edge_case_rows_without_broadcast(spark, as_if_large):
    texts = samples.make_edge_case_texts() + make_near_duplicates()
    groups_df = simhash.find_near_duplicate_groups(
        samples.with_clashing_columns(samples.create_documents_df(spark, texts))
    )
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups_df.collect()
    ]
    assert samples.to_sorted_tuples(actual) == samples.to_sorted_tuples(
        compute_expected_groups(texts)[0]
    )
    assert (
        len({fingerprint for _, fingerprint, group_id in actual if group_id == 100}) > 1
    )


def test_deduplication_keeps_one_row_per_group(spark):
    texts = samples.make_edge_case_texts() + make_near_duplicates()
    documents_df = samples.with_clashing_columns(
        samples.create_documents_df(spark, texts)
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    rows, (groups, n_groups) = deduplicated_df.collect(), compute_expected_groups(texts)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert len(rows) == n_groups and set(rows) <= set(documents_df.collect())
    assert {row.doc_id for row in rows} == {group_id for _, _, group_id in groups}


def test_empty_input_returns_empty_result(no_documents):
    assert simhash.drop_near_duplicates(no_documents).collect() == []

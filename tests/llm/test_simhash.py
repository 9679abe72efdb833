"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference. All texts are synthetic."""

import random

import numpy as np
import pytest
import xxhash

from stationflow.llm import queries, simhash
from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
    write_corpus,
)


def _reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def _reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: frozenset(component) for node, component in components.items()}


def _reference_near_duplicate_groups(
    fingerprints, max_distance: int = 4
) -> dict[int, frozenset]:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return _reference_components(fingerprints, pairs)


def _generate_clustered_fingerprints() -> list[int]:
    """Generate random walks that flip a few bits per step, plus a dense cluster holding a third of all values."""
    rng, fingerprints = random.Random(3), set()
    for _ in range(100):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
            )
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(0, 64, 2), 5)) for _ in range(400)
    }
    return [fingerprint - 2**63 for fingerprint in fingerprints]


def test_candidate_pairs_are_within_bound_for_every_pivot():
    fingerprints = np.array(_generate_clustered_fingerprints()[:700]).view(np.uint64)
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ simhash.PIVOTS).astype(
        np.int8
    )
    expected = np.argwhere(
        np.triu(np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2) <= 4, 1)
    )

    left, right = np.hstack(list(simhash.find_candidate_pairs(fingerprints, 4)))

    assert np.array_equal(np.column_stack([left, right]), expected)
    assert 4 < np.bitwise_count(fingerprints[left] ^ fingerprints[right]).max() <= 16


@pytest.mark.parametrize(
    ("max_distance", "max_cell"), [(4, 4096), (4, 100), (0, 4096), (6, 300)]
)
def test_cell_splitting_preserves_connected_components(spark, max_distance, max_cell):
    fingerprints = _generate_clustered_fingerprints()
    edges_df = simhash.link_fingerprints(
        make_df(spark, "fingerprint BIGINT", zip(fingerprints)), max_distance, max_cell
    )
    assert _reference_components(
        fingerprints, edges_df.collect()
    ) == _reference_near_duplicate_groups(fingerprints, max_distance)


@pytest.mark.parametrize("session", ["spark", "choppy_spark"])
def test_fingerprints_and_components_match_brute_force(request, session, tmp_path):
    original = generate_text("original", 1500)
    variant_rows = [
        (100 + n, f"{original} {generate_text('more', 12 * n + 1)}".upper(), None, None)
        for n in range(25)
    ]
    rows = [*make_edge_case_rows(), *variant_rows]
    doc_fingerprints = [
        (doc_id, _reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    groups = _reference_near_duplicate_groups(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    min_doc_ids = {
        fingerprint: min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in group and doc_id is not None
            ),
            default=None,
        )
        for fingerprint, group in groups.items()
    }

    result_df = queries.near_duplicates(
        request.getfixturevalue(session), write_corpus(tmp_path, rows)
    )

    assert collect_sorted(result_df) == sort_rows(
        (doc_id, f"{fingerprint:016x}", min_doc_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    )
    assert max((a ^ b).bit_count() for a, group in groups.items() for b in group) > 4


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_deduplication_keeps_one_row_per_group(request, session):
    a, b, c, d = (generate_text(seed, 900) for seed in "abcd")
    rows = [
        (4, a),
        (2, a + " more"),
        (7, b),
        (7, b),
        (7, c),
        (None, c),
        (None, d),
        (None, d),
        (9, None),
        (8, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_df(request.getfixturevalue(session), DOCUMENTS_SCHEMA, rows)
    )
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        [(2, a + " more"), (7, b), (7, c), (None, d), (8, "")]
    )

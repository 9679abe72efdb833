"""Tests for Merkle tree fingerprints. All text is synthetic."""

from hashlib import sha256
from itertools import pairwise, product

import pytest

from stationflow.llm import merkle, queries
from tests.building import make_df, collect_sorted
from tests.llm.corpus import make_documents, make_edge_case_rows

PARAGRAPHS = [f"Première phrase {n}. Second sentence {n}!\n" for n in range(40)]
TEXT = "".join(PARAGRAPHS)


def _compare_versions(spark, old: str | None, *versions: str | None) -> list:
    pairs = make_df(
        spark,
        "n INT, old STRING, new STRING",
        [(n, old, new) for n, new in enumerate(versions)],
    )
    return [
        row[1]
        for row in sorted(
            pairs.select(
                "n", merkle.compare_texts("old", "new")["versions"][0]
            ).collect()
        )
    ]


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a. \n\r", repeat=length)
    ]
    result = collect_sorted(
        merkle.fingerprint_documents(make_documents(spark, [*texts, *texts, None])),
        "doc_id",
        "fingerprint",
    )
    roots = [root for _, root in result]
    assert len(set(roots)) == len(texts) and roots == [
        *roots[: len(texts)] * 2,
        roots[0],
    ]


def test_each_level_covers_the_text_and_hashes_its_children(spark, odd_dir):
    result = merkle.fingerprint_documents(
        queries.read_documents(spark, odd_dir)
    ).collect()
    assert len(result) == len(make_edge_case_rows())
    for doc_id, fingerprint, tree in result:
        [text] = {
            text or ""
            for n, text, *_ in make_edge_case_rows()
            if n == doc_id and len(text or "") == tree[0][0].end
        }
        assert fingerprint == tree[0][0].digest.hex()
        assert all(
            "".join(text[start:end] for start, end, _ in level) == text
            for level in tree
        )
        assert all(
            digest == sha256(b"\0" + text[start:end].encode()).digest()
            for start, end, digest in tree[-1]
        )
        for parents, children in pairwise(tree):
            for start, end, digest in parents:
                assert (
                    digest
                    == sha256(
                        b"\1"
                        + b"".join(
                            node[2] for node in children if start <= node[0] < end
                        )
                    ).digest()
                )


def test_diff_locates_edited_sentences(spark):
    edited = (
        TEXT.replace("phrase 7.", "phrase sept.")
        .replace(PARAGRAPHS[20], "")
        .replace("30!\n", "30!\nNew.\n")
    )
    [diff] = _compare_versions(spark, TEXT, edited)
    assert [TEXT[start:end] for start, end in diff.removed] == [
        "Première phrase 7. ",
        PARAGRAPHS[20],
    ]
    assert [edited[start:end] for start, end in diff.added] == [
        "Première phrase sept. ",
        "New.\n",
    ]
    assert diff.likeness == pytest.approx(
        1 - (19 + len(PARAGRAPHS[20]) + 22 + 5) / len(TEXT + edited)
    )


def test_similarity_ranges_from_zero_for_disjoint_to_one_for_identical_texts(spark):
    diffs = _compare_versions(
        spark, TEXT, TEXT, "".join(reversed(PARAGRAPHS)), TEXT * 3, "Other.", "", None
    )
    assert [(diff.equal, diff.likeness) for diff in diffs] == [
        (True, 1),
        (False, 1),
        (False, 0.5),
        (False, 0),
        (False, 0),
        (False, 0),
    ]
    assert [
        (diff.equal, diff.likeness) for diff in _compare_versions(spark, None, "")
    ] == [(True, 1)]


def test_inserting_a_paragraph_preserves_other_section_hashes(spark):
    trees = merkle.fingerprint_documents(
        make_documents(spark, [TEXT, "Inserted.\n" + TEXT])
    )
    (_, before), (_, after) = collect_sorted(
        trees, "doc_id", "transform(tree[1], node -> hex(node.digest))"
    )
    assert len(before) > 4 and len(set(before) - set(after)) <= 1


def test_comparing_stored_trees_matches_comparing_texts(spark, tmp_path):
    versions = [TEXT, TEXT[:700] + "changed" + TEXT[900:], None]
    merkle.fingerprint_documents(make_documents(spark, versions)).write.parquet(
        str(tmp_path / "trees")
    )
    trees = (
        spark.read.parquet(str(tmp_path / "trees"))
        .groupBy()
        .pivot("doc_id", [0, 1, 2, 3])
        .agg({"tree": "first"})
    )
    result = trees.select(
        *(merkle.compare_trees("0", other) for other in "0123")
    ).first()
    assert list(result) == _compare_versions(spark, TEXT, *versions, None)

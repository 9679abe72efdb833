"""Document fingerprinting and diffing with Merkle trees.

The tree levels are root, sections, paragraphs and sentences. Every level covers each character exactly once, so two
root hashes match if and only if the texts are equal. A diff descends only into subtrees with no matching digest in
the other tree, down to the edited sentences.

Paragraphs end at line breaks. Sections end at a blank line or at a content-defined boundary based on the paragraph
digest. Unlike fixed-size chunking, this leaves later sections unchanged when a paragraph is inserted.
"""

import re
from bisect import bisect_left
from collections import Counter
from hashlib import sha256

from pyspark.sql import Column, DataFrame

from stationflow.llm.columns import doc_id, document_udf, readable

# A node is (start, end, digest), with 0-based, end-exclusive code point offsets. A tree lists its levels root first.
Node = tuple[int, int, bytes]
Tree = list[list[Node]]

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+[\r\n]*|\n[\r\n]*")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]+[.!?。\s]*|[.!?。][.!?。\s]*")
_PARAGRAPHS_PER_SECTION = 4

_TREE_SCHEMA = "ARRAY<ARRAY<STRUCT<start: BIGINT, end: BIGINT, digest: BINARY>>>"
_SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_COMPARISON_SCHEMA = f"STRUCT<fingerprint: STRING, equal: BOOLEAN, likeness: DOUBLE, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}>"


def _build_parent(children: list[Node]) -> Node:
    start, end = (children[0][0], children[-1][1]) if children else (0, 0)
    # Domain separation: leaves and internal nodes use different prefixes, so text cannot collide with a digest list.
    return (
        start,
        end,
        sha256(b"\1" + b"".join([digest for _, _, digest in children])).digest(),
    )


def _build_tree(text: str) -> Tree:
    sections, paragraphs, sentences = [], [], []
    offset = section_start = 0
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        paragraph_start = len(sentences)
        for sentence in _SENTENCE_PATTERN.findall(paragraph):
            sentences.append(
                (
                    offset,
                    offset := offset + len(sentence),
                    sha256(b"\0" + sentence.encode()).digest(),
                )
            )
        paragraphs.append(node := _build_parent(sentences[paragraph_start:]))
        if (
            offset == len(text)
            or paragraph.count("\n") > 1
            or node[2][0] % _PARAGRAPHS_PER_SECTION == 0
        ):
            sections.append(_build_parent(paragraphs[section_start:]))
            section_start = len(paragraphs)
    return [[_build_parent(sections)], sections, paragraphs, sentences]


def _get_root_hash(tree: Tree) -> str:
    return tree[0][0][2].hex()


def _get_children(level: list[Node], parents: list[Node]) -> list[Node]:
    ranges = (
        (bisect_left(level, (start,)), bisect_left(level, (end,)))
        for start, end, _ in parents
    )
    return [node for first, stop in ranges for node in level[first:stop]]


def _get_unmatched_nodes(nodes: list[Node], candidates: list[Node]) -> list[Node]:
    """Return the nodes with no matching digest in ``candidates``. Each candidate matches at most one node."""
    digest_counts = Counter([digest for _, _, digest in candidates])
    unmatched = []
    for node in nodes:
        if digest_counts.get(node[2]):
            digest_counts[node[2]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _merge_spans(nodes: list[Node]) -> list[tuple[int, int]]:
    starts = {start for start, _, _ in nodes}
    ends = {end for _, end, _ in nodes}
    return list(zip(sorted(starts - ends), sorted(ends - starts)))


def _diff_trees(old: Tree, new: Tree) -> tuple:
    if _get_root_hash(old) == _get_root_hash(new):
        return _get_root_hash(new), True, 1.0, [], []
    old_nodes, new_nodes = old[0], new[0]
    for old_level, new_level in zip(old[1:], new[1:]):
        old_nodes = _get_children(old_level, old_nodes)
        new_nodes = _get_children(new_level, new_nodes)
        old_nodes, new_nodes = _get_unmatched_nodes(
            old_nodes, new_nodes
        ), _get_unmatched_nodes(new_nodes, old_nodes)
    removed = _merge_spans(old_nodes)
    added = _merge_spans(new_nodes)
    changed_fraction = sum(end - start for start, end in removed + added) / (
        old[0][0][1] + new[0][0][1]
    )
    return _get_root_hash(new), False, 1 - changed_fraction, removed, added


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (hex root hash) and ``tree`` to store for :func:`compare_trees`.

    Null and empty texts have the same fingerprint. No shuffle is required.
    """

    def compute_fingerprint(text: str) -> tuple[str, Tree]:
        tree = _build_tree(text)
        return _get_root_hash(tree), tree

    merkle_col = document_udf(
        compute_fingerprint, f"fingerprint STRING, tree {_TREE_SCHEMA}"
    )(readable())
    return docs.select(doc_id(), merkle_col.alias("merkle")).select(
        "doc_id", "merkle.*"
    )


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two stored trees without needing their texts. A null tree is treated as the tree of an empty text.

    Returns a struct with the new ``fingerprint``, whether the texts are ``equal``, the spans ``removed`` from the old
    text and ``added`` in the new, and ``likeness``: the fraction of both texts outside those spans. Content that only
    moved appears in neither list.
    """

    def compare(*stored_trees: list | None) -> tuple:
        trees = (
            [[tuple(node.values()) for node in level] for level in tree or []]
            for tree in stored_trees
        )
        return _diff_trees(*(tree or _build_tree("") for tree in trees))

    return document_udf(compare, _COMPARISON_SCHEMA)(old, new)


def compare_texts(original: Column | str, *versions: Column | str) -> Column:
    """Return the original's ``fingerprint`` and a ``versions`` array with one :func:`compare_trees` struct per version.

    Trees are built and compared inside the task and are never serialized.
    """

    def compare(text: str, *version_texts: str) -> tuple[str, list[tuple]]:
        tree = _build_tree(text)
        return _get_root_hash(tree), [
            _diff_trees(tree, _build_tree(version)) for version in version_texts
        ]

    texts = map(readable, (original, *versions))
    return document_udf(
        compare, f"fingerprint STRING, versions ARRAY<{_COMPARISON_SCHEMA}>"
    )(*texts)

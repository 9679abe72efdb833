"""Near-duplicate detection with SimHash and pivot-based filtering.

By the triangle inequality, if two fingerprints are within Hamming distance ``k``, their distances to any pivot differ
by at most ``k``. Each fingerprint is therefore indexed by its distances to 64 pivots, pairs that differ by more than
``k`` on any pivot are pruned, and the remaining candidates are verified. The pivots are the rows of a Hadamard matrix,
which guarantees that all pairs more than ``k * k`` bits apart are pruned.

A pivot table must fit in one task, so fingerprints are bucketed first. Given ``k + 1`` disjoint sets of bits, near
duplicates match on at least one set and so share a bucket. Oversized buckets are split recursively on their remaining
bits by the same rule, without losing any match. Tasks return spanning forests rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.columns import (
    ROW_KEY,
    doc_id,
    document_udf,
    readable,
    row_key,
    wrap_documents,
)
from stationflow.sources.scratch import materialize
from stationflow.toolkit.components import connected_components, label_components
from stationflow.toolkit.skew import skew_safe_join, split_by_size

PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(64)],
    np.uint64,
)

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
# Target row count of a pivot table shared by small buckets, and the number of rows per lookup batch.
_TABLE_ROWS, _ROWS_AT_ONCE = 1024, 512
_BUCKET_KEY = ["fixed", "bits"]


def _simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), "big", signed=True
    )


def simhash(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Return the SimHash of a text as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than ``shingle_words`` forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    return document_udf(partial(_simhash, shingle_words), "BIGINT")(
        readable(text).cast("binary")
    )


def find_candidate_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j`` whose pivot distances all differ by at most ``max_distance``.

    For each pivot and distance, a bitset marks the rows within range. A row's candidates are the intersection of its
    64 bitsets, so pruned pairs are never enumerated.
    """
    n_rows = len(fingerprints)
    pivots = np.arange(len(PIVOTS))[:, None]
    distances = np.bitwise_count(PIVOTS[:, None] ^ fingerprints)
    at_distance = np.zeros((len(PIVOTS), 65 + 2 * max_distance, n_rows), bool)
    at_distance[pivots, distances + max_distance, np.arange(n_rows)] = True
    packed = np.packbits(at_distance, axis=2)
    in_range = np.bitwise_or.reduce(
        [packed[:, shift : shift + 65] for shift in range(2 * max_distance + 1)]
    )
    for start in range(0, n_rows, _ROWS_AT_ONCE):
        candidates = np.bitwise_and.reduce(
            in_range[pivots, distances[:, start : start + _ROWS_AT_ONCE]]
        )
        left, right = np.divmod(
            np.flatnonzero(np.unpackbits(candidates, axis=1, count=n_rows).view(bool)),
            n_rows,
        )
        is_ordered = left + start < right
        yield left[is_ordered] + start, right[is_ordered]


def _spanning_forest(fingerprints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    fingerprints = np.unique(fingerprints)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    for left, right in find_candidate_pairs(bits, max_distance):
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = label_components(
            len(fingerprints), roots[left[is_match]], roots[right[is_match]]
        )[roots]
    is_child = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[roots[is_child]], "b": fingerprints[is_child]}
    )


def _link_within_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges for rows sorted by bucket, never splitting a bucket across pivot tables."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch[name].to_numpy() for name in (*_BUCKET_KEY, "fingerprint")]]
        )
        offset = 0
        for bucket_start in (
            np.flatnonzero(np.diff(buffer[:2]).any(axis=0)) + 1
        ).tolist():
            if bucket_start - offset >= _TABLE_ROWS:
                yield _spanning_forest(buffer[2, offset:bucket_start], max_distance)
                offset = bucket_start
        buffer = buffer[:, offset:]
    yield _spanning_forest(buffer[2], max_distance)


def _split_buckets(members: DataFrame, n_parts: int) -> DataFrame:
    """Split the bits outside the ``fixed`` mask into ``n_parts`` sets and copy each row to one sub-bucket per set."""

    def extend_masks(fixed: pa.Array) -> pa.Array:
        masks, extended = fixed.dictionary_encode(), []
        for mask in masks.dictionary.to_numpy().view(np.uint64).tolist():
            free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
            extended.append(
                np.array(
                    [mask | sum(free_bits[part::n_parts]) for part in range(n_parts)],
                    np.uint64,
                )
            )
        return pa.array(
            [parts.view(np.int64) for parts in extended], pa.list_(pa.int64())
        ).take(masks.indices)

    exploded = members.select(
        "fingerprint",
        F.explode(F.arrow_udf(extend_masks, "ARRAY<BIGINT>")("fixed")).alias("fixed"),
    )
    return exploded.withColumn("bits", F.expr("fingerprint & fixed"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, max_cell: int = 4096
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the near-duplicate components of the distinct ``fingerprint`` values."""
    if not 0 <= max_distance < 64 or max_cell < 2**max_distance:
        raise ValueError(
            "max_distance must lie from 0 to 63, and max_cell be at least 2 to its power."
        )
    oversized = fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("fixed")
    )
    buckets = None
    while oversized is not None:
        sub_buckets = materialize(_split_buckets(oversized, max_distance + 1))
        by_size = split_by_size(sub_buckets, sub_buckets.select(*_BUCKET_KEY), max_cell)
        oversized = by_size.large
        buckets = (
            by_size.small if buckets is None else buckets.unionByName(by_size.small)
        )
    by_bucket = buckets.repartition(*_BUCKET_KEY).sortWithinPartitions(*_BUCKET_KEY)
    return materialize(
        by_bucket.mapInArrow(
            partial(_link_within_buckets, max_distance), "a BIGINT, b BIGINT"
        ).distinct()
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's ``component``, and each component's ``first`` row."""
    fingerprints = materialize(
        docs.select(
            doc_id(), *row_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*ROW_KEY, "doc_id")).alias("first")
        )
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    labelled = distinct.join(
        components.selectExpr("node AS fingerprint", "component"), "fingerprint", "left"
    )
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    return (
        fingerprints,
        members.drop("first"),
        members.groupBy("component").agg(F.min("first").alias("first")),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`simhash` ``fingerprint`` and ``component_id`` (its group's lowest id).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. All texts with no
    words fall in the same group. ``component_id`` is null if every id in the group is null.
    """
    fingerprints, members, canonical = _cluster_documents(
        docs, shingle_words, max_distance
    )
    group_ids = skew_safe_join(members, canonical, ["component"]).selectExpr(
        "fingerprint", "first.doc_id AS component_id"
    )
    return skew_safe_join(fingerprints, group_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicate_groups` group, choosing the lowest id, then the lowest text hash.

    Ties between rows with the same id and text are broken arbitrarily. The set of keys to drop grows with the corpus,
    so it is never broadcast.
    """
    fingerprints, _, canonical = _cluster_documents(docs, shingle_words, max_distance)
    flagged = (
        fingerprints.groupBy(*ROW_KEY)
        .count()
        .join(canonical.selectExpr("first.*", "true AS stays"), ROW_KEY, "left")
    )
    duplicate_keys = materialize(
        flagged.filter("stays IS NULL OR count > 1").select(*ROW_KEY, "stays")
    ).hint("merge")
    keyed = wrap_documents(docs, *row_key())
    tied_keys = duplicate_keys.filter("stays")
    deduplicated = skew_safe_join(keyed, duplicate_keys, ROW_KEY, "left_anti")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            skew_safe_join(keyed, tied_keys, ROW_KEY, "left_semi").dropDuplicates(
                ROW_KEY
            )
        )
    return deduplicated.select("document.*")

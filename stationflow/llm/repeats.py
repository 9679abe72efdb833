"""Hash-based deduplication of lines and passages.

Each unit of text is normalised (NFKC, lower case, single spaces) and hashed. Digests are grouped across the corpus, the
lowest-ranked occurrence is kept, and the others are removed, with their offsets in the original text recorded.

Units are lines or paragraphs. A passage pasted into the middle of one shares no such unit with its source, so every
16-word sliding window is also treated as a unit, which finds the exact boundaries of a duplicate.

Most windows need no digest of their own. Each has an anchor, its 8-gram with the smallest hash (winnowing; Schleimer,
Wilkerson and Aiken, 2003), and adjacent windows with the same anchor are hashed together as a block. Equal windows have
equal anchors, so windows are compared individually only where different blocks share an anchor.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.arrays import slice_by_bytes, hash_ranges, dictionary_encode_words
from stationflow.llm.columns import (
    ROW_KEY,
    document_udf,
    readable,
    row_key,
    wrap_documents,
)
from stationflow.sources.scratch import materialize
from stationflow.toolkit.skew import skew_safe_join

SEPARATORS = {"line": r"\n", "paragraph": r"\n[\t\r ]*\n"}

_STRETCH_WORDS, _ANCHOR_WORDS = 16, 8
# Bytes of text hashed at once, and bytes per local batch, within which duplicates are flagged before the shuffle.
_PORTION_BYTES, _HEAT_BYTES = 2**20, 2**23
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_DIGEST_COLUMNS = ["digest", "digest_rest"]
_POSITION_COLUMNS = [*ROW_KEY, "first_word"]
_UNITS_SCHEMA = """digest BIGINT, digest_rest BIGINT, rank BIGINT, text_hash BIGINT, first_word INT, n_words INT,
    ends_text BOOLEAN, competes BOOLEAN, beaten BOOLEAN, varied BOOLEAN"""
_REMOVAL_SCHEMA = (
    "text STRING, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, n_words BIGINT"
)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each normalised word, and the word offsets that delimit the texts."""
    vocabulary, codes, offsets = dictionary_encode_words(texts)
    normalised = (
        pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKC"))
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, normalised), np.uint64, len(normalised)
        )[codes],
        offsets,
    )


def _split_into_blocks(
    word_hashes: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's start, length and (anchor hash, block hash) pair. Blocks never cross a text boundary."""
    positions = np.arange(len(word_hashes))
    window_starts = positions[
        positions + _STRETCH_WORDS <= np.repeat(text_offsets[1:], np.diff(text_offsets))
    ]
    if not len(window_starts):
        return window_starts, window_starts, np.empty((0, 2), np.int64)
    positions = positions[: len(word_hashes) - _ANCHOR_WORDS + 1]
    ngram_hashes = hash_ranges(word_hashes, positions, positions + _ANCHOR_WORDS)
    anchors = (
        window_starts
        + sliding_window_view(ngram_hashes, _STRETCH_WORDS - _ANCHOR_WORDS + 1).argmin(
            axis=1
        )[window_starts]
    )
    is_block_start = np.diff(anchors, prepend=-1) != 0
    block_starts = window_starts[is_block_start]
    block_stops = window_starts[np.roll(is_block_start, -1)] + _STRETCH_WORDS
    digests = np.column_stack(
        [
            ngram_hashes[anchors[is_block_start]],
            hash_ranges(word_hashes, block_starts, block_stops),
        ]
    )
    return block_starts, block_stops - block_starts, digests.view(np.int64)


def _build_unit_table(
    rows: pa.RecordBatch,
    text_offsets: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    digests: np.ndarray,
) -> pa.Table:
    row_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    columns = [*digests.T, *(rows[name].take(row_indices) for name in ROW_KEY)]
    columns += [
        (starts - text_offsets[row_indices]).astype(np.int32),
        lengths.astype(np.int32),
    ]
    columns += [starts + lengths == text_offsets[row_indices + 1]]
    return pa.table(
        columns, [*_DIGEST_COLUMNS, *_POSITION_COLUMNS, "n_words", "ends_text"]
    )


def _extract_units(
    separator: str, within_units: bool, rows: pa.RecordBatch
) -> pa.Table:
    """Return the lines or paragraphs with 128-bit digests, plus the blocks if ``within_units`` is set."""
    lines = pc.split_pattern_regex(rows["text"], separator)
    word_hashes, line_offsets = _hash_words(lines.flatten())
    text_offsets = line_offsets[lines.offsets.to_numpy()]

    lengths = np.diff(line_offsets)
    starts, lengths = line_offsets[:-1][lengths > 0], lengths[lengths > 0]
    digest_bytes = b"".join(
        xxhash.xxh3_128_digest(word_hashes[start : start + n])
        for start, n in zip(starts, lengths)
    )
    units = starts, lengths, np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)
    if within_units:
        units = map(
            np.concatenate, zip(units, _split_into_blocks(word_hashes, text_offsets))
        )
    return _build_unit_table(rows, text_offsets, *units)


def _extract_word_windows(rows: pa.RecordBatch) -> pa.Table:
    """Return every window in the rows' ``blocks``. 64-bit digests suffice, as one collision removes no longer text."""
    word_hashes, text_offsets = _hash_words(rows["text"])
    block_starts, block_lengths = (
        field.to_numpy() for field in rows["blocks"].flatten().flatten()
    )
    block_starts = block_starts + np.repeat(
        text_offsets[:-1], pc.list_value_length(rows["blocks"]).to_numpy()
    )
    window_counts = block_lengths - _STRETCH_WORDS + 1
    starts = np.repeat(
        block_starts + window_counts - np.cumsum(window_counts), window_counts
    ) + np.arange(window_counts.sum())
    digests = np.pad(
        hash_ranges(word_hashes, starts, starts + _STRETCH_WORDS).view(np.int64)[
            :, None
        ],
        ((0, 0), (0, 1)),
    )
    return _build_unit_table(
        rows, text_offsets, starts, np.full(len(starts), _STRETCH_WORDS), digests
    )


def _hash_units(
    units_of: Callable[[pa.RecordBatch], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every hashed unit, with duplicate flags computed within its local batch.

    ``competes`` marks the one unit per ``digest`` that is compared across batches. ``beaten`` marks a duplicate of an
    earlier occurrence. ``varied`` marks a ``digest`` shared by different units, such as blocks with the same anchor.
    """
    for local_batch in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], _HEAT_BYTES)
    ):
        tables = (
            units_of(local_batch[part])
            for part in slice_by_bytes(local_batch["text"], _PORTION_BYTES)
        )
        units = (
            pa.concat_tables(tables)
            .combine_chunks()
            .sort_by(
                [(name, "ascending") for name in _DIGEST_COLUMNS + _POSITION_COLUMNS]
            )
        )
        if not units.num_rows:
            continue
        is_new_digest, is_new_unit, is_new_position = (
            np.append(
                True,
                np.any(
                    [np.diff(units[name].to_numpy()) != 0 for name in names], axis=0
                ),
            )
            for names in (["digest"], _DIGEST_COLUMNS, _POSITION_COLUMNS)
        )
        group_ids = np.cumsum(is_new_digest)
        flags = {
            "competes": is_new_digest,
            "beaten": ~is_new_unit,
            "varied": np.bincount(group_ids[is_new_unit])[group_ids] > 1,
        }
        flagged = pa.table(
            [*units.columns, *flags.values()], [*units.column_names, *flags]
        )
        # A unit with the same digests and position as the previous one comes from a duplicate row, so drop it.
        yield from flagged.filter(is_new_unit | is_new_position).to_batches(100_000)
        pa.default_memory_pool().release_unused()


def _find_matching_units(
    rows: DataFrame, units_of: Callable[[pa.RecordBatch], pa.Table]
) -> DataFrame:
    """Return the units that duplicate an earlier one (``repeated``) or share their anchor with a different block.

    Only one occurrence per local batch is partitioned by digest alone. The rest are salted by document to avoid skew.
    """
    units = rows.mapInArrow(partial(_hash_units, units_of), _UNITS_SCHEMA)
    salted = units.withColumn(
        "salt", F.when(~F.col("competes"), F.hash(*ROW_KEY))
    ).repartition("digest", "salt")
    occurrence_rank = F.rank().over(
        Window.partitionBy("digest", "salt", "digest_rest").orderBy(*_POSITION_COLUMNS)
    )
    ranked = salted.withColumn("repeated", F.col("beaten") | (occurrence_rank > 1))
    digest_window = Window.partitionBy("digest", "salt")
    has_variants = F.max("varied").over(digest_window) | (
        F.min("digest_rest").over(digest_window)
        != F.max("digest_rest").over(digest_window)
    )
    matches = ranked.withColumn("varied", has_variants).filter("repeated OR varied")
    return matches.select(*_POSITION_COLUMNS, "n_words", "ends_text", "repeated")


def _find_duplicate_occurrences(
    keyed_docs: DataFrame, separator: str, within_units: bool
) -> DataFrame:
    matches = _find_matching_units(
        keyed_docs, partial(_extract_units, separator, within_units)
    )
    if within_units:
        matches = materialize(matches)
        blocks = F.collect_set(F.struct("first_word", "n_words")).alias("blocks")
        candidates = (
            matches.filter("NOT repeated").groupBy(*ROW_KEY).agg(blocks).hint("merge")
        )
        matches = matches.unionByName(
            _find_matching_units(
                skew_safe_join(keyed_docs, candidates, ROW_KEY), _extract_word_windows
            )
        )
    return matches.filter("repeated")


def _merge_word_ranges(
    repeats: list[dict[str, int]], min_words: int
) -> list[list[int]]:
    """Merge adjacent or overlapping word ranges, and keep those of at least ``min_words``."""
    runs: list[list[int]] = []
    for start, n_words in sorted(
        (unit["first_word"], unit["n_words"]) for unit in repeats
    ):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], start + n_words)
        else:
            runs.append([start, start + n_words])
    return [run for run in runs if run[1] - run[0] >= min_words]


def _get_duplicate_ranges(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Return the word ranges to remove from each document.

    A text shorter than ``min_words`` must be duplicated in full. Its word count comes from the duplicate that ends it.
    """
    n_text_words = F.max(
        F.when(F.col("ends_text"), F.col("first_word") + F.col("n_words"))
    )
    repeats = duplicates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("repeats"),
        F.sum("n_words").alias("n_words"),
        F.least(n_text_words, F.lit(min_words)).alias("min_words"),
    )
    runs = document_udf(_merge_word_ranges, "ARRAY<ARRAY<INT>>")("repeats", "min_words")
    return repeats.filter("n_words >= min_words").select(*ROW_KEY, runs.alias("runs"))


def _remove_word_ranges(text: str | None, runs: list[list[int]] | None) -> tuple | None:
    if not runs:
        return None
    word_spans = np.fromiter(
        (match.span() for match in _WORD_PATTERN.finditer(text)), (np.int64, 2)
    )
    removed = []
    for first_word, stop_word in runs:
        start, end = word_spans[first_word, 0], word_spans[stop_word - 1, 1]
        prev_end = word_spans[first_word - 1, 1] if first_word else 0
        next_start = (
            word_spans[stop_word, 0] if stop_word < len(word_spans) else len(text)
        )
        if first_word == 0 or stop_word == len(word_spans):
            removed.append((prev_end, next_start))
        elif text.count("\n", end, next_start) > text.count("\n", prev_end, start):
            removed.append((prev_end, end))
        else:
            removed.append((start, next_start))
    boundaries = [0, *(offset for span in removed for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        removed,
        sum(stop_word - first_word for first_word, stop_word in runs),
    )


def find_duplicate_spans(
    docs: DataFrame, unit: str = "line", min_words: int = 30, within_units: bool = True
) -> DataFrame:
    """Return each ``document`` with its deduplicated ``text``, the ``removed`` spans and ``n_removed_words``.

    Occurrences are ranked by ``doc_id``, then by position in the text. Adjacent duplicates are merged into a run, which
    is removed if it has at least ``min_words`` or covers the whole text. The defaults fully remove any duplicate passage
    of 30 words or more, and keep short lines that unrelated texts share. ``min_words=1, within_units=False`` removes
    exactly the duplicate lines or paragraphs.

    Spans are zero-based, end-exclusive code point offsets into the original text. Of the whitespace around a removed
    span, the side with more line breaks is kept. A null text stays null and a fully duplicated one becomes empty.
    Different texts with the same id are ranked by hash. Rows with the same id and text count as one document, not as
    duplicates of each other.

    Texts are shuffled twice: to join the candidate blocks that need window-level comparison, and to join their runs.
    Both tables grow with the corpus, so they are never broadcast.
    """
    keyed_docs = docs.select(*row_key(), readable().alias("text"))
    duplicates = _find_duplicate_occurrences(keyed_docs, SEPARATORS[unit], within_units)
    runs = materialize(_get_duplicate_ranges(duplicates, min_words)).hint("merge")
    # Only texts with spans to remove are sent to Python a second time.
    affected_text = F.when(F.size("runs") > 0, readable("document.text"))
    removal = document_udf(_remove_word_ranges, _REMOVAL_SCHEMA)(
        affected_text, "runs"
    ).alias("cut")
    results = skew_safe_join(
        wrap_documents(docs, *row_key()), runs, ROW_KEY, "left"
    ).select("document", removal)
    return results.selectExpr(
        "document",
        "coalesce(cut.text, document.text) AS text",
        "coalesce(cut.removed, array()) AS removed",
        "coalesce(cut.n_words, 0) AS n_removed_words",
    )


def remove_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Update ``text`` and ``n_chars`` from :func:`find_duplicate_spans` output, dropping fully duplicated documents."""
    document = F.col("document").withField("text", F.col("text"))
    document_schema = spans.schema["document"].dataType
    if "n_chars" in document_schema.names:
        n_chars = F.when(
            F.col("n_removed_words") > 0,
            F.length("text").cast(document_schema["n_chars"].dataType),
        )
        document = document.withField(
            "n_chars", F.coalesce(n_chars, "document.n_chars")
        )
    # Use explode instead of a filter, which would be pushed down and evaluate the removal UDF twice.
    document_or_empty = F.array_repeat(
        document, F.expr("int(n_removed_words = 0 OR text != '')")
    )
    return spans.select(F.explode(document_or_empty).alias("document")).select(
        "document.*"
    )

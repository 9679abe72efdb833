"""Language-model scoring of documents: the marginal probability under a subword lattice, and a word unigram baseline.

Both models are trained from one table of word counts. The lattice takes its pieces and initial weights from an existing
vocabulary, and the counts adapt the weights to the corpus. Texts are ASCII-lowercased, split on ASCII whitespace and
terminated with an end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.arrays import (
    EncodedWords,
    lookup_indices,
    slice_by_bytes,
    dictionary_encode_words,
    segment_sums,
)
from stationflow.llm.columns import doc_id, readable
from stationflow.llm.lattice import PieceModel
from stationflow.sources.scratch import materialize
from stationflow.toolkit.skew import with_join_hint

_CHUNK_BYTES = 2**23
_MAX_COMMON_WORD_BYTES = 40
# Weight of the vocabulary's own scores, as an equivalent number of pieces observed in training.
_PRIOR_PSEUDOCOUNT = 100_000
_LOCAL_SCORES_SCHEMA = "n_words BIGINT, n_common BIGINT, log_counts DOUBLE, log_marginal DOUBLE, rare_words ARRAY<STRING>"


@dataclass(frozen=True)
class CorpusModel:
    """Fitted scoring model. ``lexicon`` holds each training ``word`` and its ``count``. Totals exclude end tokens."""

    pieces: PieceModel
    lexicon: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int


def _split_lowercase_words(texts: pa.Array) -> Iterator[EncodedWords]:
    return (
        dictionary_encode_words(pc.ascii_lower(texts[chunk]))
        for chunk in slice_by_bytes(texts, _CHUNK_BYTES)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for vocabulary, codes, _ in _split_lowercase_words(batch["text"]):
            yield pa.record_batch(
                {
                    "word": vocabulary,
                    "count": np.bincount(codes, minlength=len(vocabulary)),
                }
            )


def _compute_expected_counts(lexicon: DataFrame, piece_model: PieceModel) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(piece_model.log_weights))
        for batch in batches:
            counts += piece_model.expected_uses(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = lexicon.mapInArrow(count_partition, "piece BIGINT, uses DOUBLE")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(),
        totals["uses"].to_numpy(),
        len(piece_model.log_weights),
    )


def fit_corpus_model(
    docs: DataFrame, vocabulary: PieceModel, passes: int = 1
) -> CorpusModel:
    """Count the words in all rows, and update the piece weights with ``passes`` iterations of expectation maximisation.

    No pieces are added or dropped. With ``passes=0`` the vocabulary's own scores are used unchanged.
    """
    word_counts = docs.select(readable().alias("text")).mapInArrow(
        _count_words, "word STRING, count BIGINT"
    )
    lexicon = materialize(
        word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_texts, piece_model = docs.count(), vocabulary
    for _ in range(passes):
        expected_counts = _compute_expected_counts(lexicon, piece_model)
        expected_counts[-1] = n_texts
        piece_model = vocabulary.updated(expected_counts, _PRIOR_PSEUDOCOUNT)
    return CorpusModel(
        piece_model,
        lexicon,
        n_texts,
        *lexicon.selectExpr("coalesce(sum(count), 0)", "count(*)").first(),
    )


def _compute_local_scores(piece_model: PieceModel, common_lexicon: pa.Table) -> Column:
    """Compute each text's lattice score, common-word counts and list of rare words, none of which need a shuffle."""
    common_words = common_lexicon["word"].combine_chunks()
    common_counts = np.append(common_lexicon["count"].to_numpy(), 0)

    def score_chunk(
        vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> pa.StructArray:
        counts = common_counts[lookup_indices(common_words, vocabulary)]
        rare_indices = np.flatnonzero((counts == 0)[codes])
        rare_offsets = np.searchsorted(rare_indices, offsets)
        columns = {
            "n_words": np.diff(offsets),
            "n_common": np.diff(offsets - rare_offsets),
            "log_counts": segment_sums(np.log10(counts + 1)[codes], offsets),
            "log_marginal": segment_sums(
                piece_model.log_marginals(vocabulary)[codes], offsets
            )
            + piece_model.log_weights[-1],
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets, vocabulary.take(codes[rare_indices])
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_chunk(*words) for words in _split_lowercase_words(texts)]
        )

    return F.arrow_udf(score_batch, _LOCAL_SCORES_SCHEMA)(readable())


def score_documents(
    docs: DataFrame, model: CorpusModel, max_common_words: int = 2_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the text, marginalised over all
    segmentations. ``base_score`` is the log10 probability under a word unigram model with add-one smoothing. A null or
    empty text is scored as just the end token.

    Short words that occur more than once, with a relative frequency of at least ``1 / max_common_words``, are shipped
    in the UDF closure; there can be at most ``max_common_words`` of them. Only the remaining words are joined with the
    lexicon, so frequent words are not shuffled and every count is exact.
    """
    is_frequent = F.col("count") >= max(model.n_words / max_common_words, 2)
    common_lexicon = model.lexicon.filter(
        is_frequent & (F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    ).toArrow()
    scored = docs.select(
        doc_id(), _compute_local_scores(model.pieces, common_lexicon).alias("scores")
    )
    # Materialize the generated row ids before using them as a join key, so a task retry cannot reassign them.
    local_scores = materialize(
        scored.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "scores.*"
        )
    )
    rare_words = local_scores.select("row", F.explode("rare_words").alias("word"))
    known_rare_words = rare_words.join(
        with_join_hint(model.lexicon, model.n_distinct_words), "word"
    )
    rare_stats = known_rare_words.groupBy("row").agg(
        F.expr("count(*) AS n_rare"), F.expr("sum(log10(count + 1)) AS rare_log_counts")
    )

    end_token_known = int(model.n_texts > 0)
    train_tokens = model.n_words + model.n_texts
    n_tokens = F.col("n_words") + 1
    log_counts = F.expr("log_counts + coalesce(rare_log_counts, 0)") + log10(
        model.n_texts + 1
    )
    return local_scores.join(rare_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.expr("n_common + coalesce(n_rare, 0)") + end_token_known).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - n_tokens
            * log10(train_tokens + model.n_distinct_words + end_token_known + 1)
        ).alias("base_score"),
        (F.col("log_marginal") / log(10)).alias("score"),
    )

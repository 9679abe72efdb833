"""Tests for the subword lattice and word-level baseline against brute-force references. All text is synthetic."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm import queries, scoring
from stationflow.llm.encoding import get_tokenizer_path
from stationflow.llm.lattice import PieceModel
from tests.building import collect_sorted
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    is_held_out,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SCORES = {
    piece.encode(): -1 - i / 3
    for i, piece in enumerate([" ", "a", "b", " a", "ab", "ba", " ab", "aba", "é"])
}
PIECES = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *SCORES]))
MODEL = PieceModel.from_scores(SCORES)
WEIGHTS = dict(zip(PIECES, np.exp(MODEL.log_weights)))
WORDS = ["a", "abab", "bababa", "aéb", "x😀", "abaabaaba"]


def _enumerate_segmentations(data: bytes) -> Iterator[tuple[list[bytes], float]]:
    if not data:
        yield [], 1.0
    for piece in filter(data.startswith, PIECES):
        yield from (
            ([piece, *rest], WEIGHTS[piece] * weight)
            for rest, weight in _enumerate_segmentations(data[len(piece) :])
        )


def _marginal_likelihood(text: str) -> float:
    return sum(weight for _, weight in _enumerate_segmentations(text.encode()))


def test_forward_algorithm_sums_over_all_segmentations():
    assert np.exp(MODEL.log_weights).sum() == pytest.approx(1)
    assert MODEL.log_marginals(pa.array(WORDS)) == pytest.approx(
        [math.log(_marginal_likelihood(f" {word}")) for word in WORDS]
    )


def test_expected_counts_weight_each_segmentation_by_its_posterior():
    expected = dict.fromkeys(PIECES, 0.0)
    for count, word in enumerate(WORDS, 1):
        for pieces, weight in _enumerate_segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += count * weight / _marginal_likelihood(f" {word}")
    assert MODEL.expected_uses(pa.array(WORDS), np.arange(1, 7)) == pytest.approx(
        [*expected.values(), 0]
    )


def test_score_is_log_marginal_likelihood_including_eos(spark):
    docs = make_documents(spark, ["AB\n aba  é", None])
    scores = scoring.score_documents(
        docs, scoring.fit_corpus_model(docs, MODEL, passes=0)
    )
    eos_prob = math.exp(MODEL.log_weights[-1])
    expected = [
        math.log10(_marginal_likelihood(" ab aba é") * eos_prob),
        math.log10(eos_prob),
    ]
    assert [
        score for _, score in collect_sorted(scores, "doc_id", "score")
    ] == pytest.approx(expected)


def _reference_baseline(
    rows: list[tuple], train_texts: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()

    def compute_metrics(text: str | None) -> tuple:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return len(token_counts), sum(count > 0 for count in token_counts), total, score

    return [
        (*row[:-1], pytest.approx(row[-1]))
        for row in sort_rows((n, *compute_metrics(text)) for n, text, *_ in rows)
    ]


def test_baseline_matches_brute_force_on_edge_cases(spark, odd_dir):
    result = queries.likelihood_scores(spark, odd_dir).collect()
    train_texts = [
        text for doc_id, text, *_ in make_edge_case_rows() if not is_held_out(doc_id, 7)
    ]
    assert sort_rows((row.doc_id, *row[2:6]) for row in result) == _reference_baseline(
        make_edge_case_rows(), train_texts
    )
    assert all(
        row.held_out == is_held_out(row.doc_id, 7) and -math.inf < row.score < 0
        for row in result
    )


@pytest.mark.parametrize(
    ("n_training", "max_common_words"), [(20, 1), (20, 300), (0, 300)]
)
def test_counts_are_exact_regardless_of_which_words_are_broadcast(
    choppy_spark, n_training, max_common_words
):
    texts = [generate_text(n, 60) for n in range(30)]
    model = scoring.fit_corpus_model(
        make_documents(choppy_spark, texts[:n_training]), MODEL
    )
    result = scoring.score_documents(
        make_documents(choppy_spark, texts), model, max_common_words
    )
    assert collect_sorted(result.drop("score")) == _reference_baseline(
        list(enumerate(texts)), texts[:n_training]
    )


def test_training_increases_likelihood_of_unseen_in_domain_text(spark):
    vocabulary = PieceModel.from_file(get_tokenizer_path(queries.SCORING_VOCABULARY))
    train_docs = make_documents(
        spark, [generate_text(n, 2000, "bb") for n in range(40)]
    )
    unseen_text = generate_text("unseen", 300, "bb")
    docs = make_documents(spark, [unseen_text, unseen_text[::-1]])
    (untrained_score, _), (trained_score, reversed_score) = (
        [
            score
            for _, score in collect_sorted(
                scoring.score_documents(docs, model), "doc_id", "score"
            )
        ]
        for model in (
            scoring.fit_corpus_model(train_docs, vocabulary, passes)
            for passes in (0, 1)
        )
    )
    assert (
        trained_score > 0.7 * untrained_score and trained_score > 0.7 * reversed_score
    )

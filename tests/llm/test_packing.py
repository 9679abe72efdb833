"""Tests that sequence packing round-trips the tokenizer's token IDs exactly. All text is synthetic."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from stationflow.llm import packing, queries
from stationflow.llm.encoding import TokenEncoder, get_tokenizer_path
from tests.building import collect_sorted
from tests.llm.corpus import make_documents, make_edge_case_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder(spark) -> TokenEncoder:
    return TokenEncoder(
        spark, get_tokenizer_path(queries.PACKING_TOKENIZER), 2, by_word=True
    )


def _make_docs_with_lengths(spark, lengths):
    """Create documents with the given token counts, including the EOS token."""
    return make_documents(spark, ["a " * (length - 1) for length in lengths])


def _group_by_sequence(pieces, capacity: int) -> list[list]:
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        by_sequence[piece.sequence_id].append(piece)
    for sequence in by_sequence.values():
        *offsets, n_tokens = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        assert {piece.padding for piece in sequence} == {
            capacity - n_tokens
        } and n_tokens <= capacity
    return list(by_sequence.values())


def assert_round_trip(
    pieces, rows, tokenizer_name: str = queries.PACKING_TOKENIZER
) -> None:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, *_ in rows
    ]
    expected = Counter(
        (doc_id, len(ids), pos, token_id)
        for doc_id, ids in encoded
        for pos, token_id in enumerate(ids)
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, pos, token_id)
        for piece in pieces
        for pos, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert all(len(piece.ids) == 4 * piece.length > 0 for piece in pieces)


def test_every_token_of_edge_case_rows_is_packed_exactly_once(choppy_spark, odd_dir):
    pieces = queries.build_packed_pieces(
        queries.read_documents(choppy_spark, odd_dir)
    ).collect()
    assert_round_trip(pieces, make_edge_case_rows())
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    assert (
        sum(sequence[0].padding > 16 for sequence in _group_by_sequence(pieces, 4096))
        <= 1
    )


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding(spark, odd_dir):
    with pytest.raises(ValueError, match="word by word"):
        TokenEncoder(spark, get_tokenizer_path(BYTE_TOKENIZER), 2, by_word=True)
    text_encoder = TokenEncoder(spark, get_tokenizer_path(BYTE_TOKENIZER), 2)
    pieces = packing.pack_documents(
        queries.read_documents(spark, odd_dir), text_encoder, capacity=512
    ).collect()
    assert_round_trip(pieces, make_edge_case_rows(), BYTE_TOKENIZER)


def test_packing_uses_best_fit_and_evicts_the_fullest_window(spark, encoder):
    docs = _make_docs_with_lengths(spark, [5, 7, 2, 6, 4, 5]).coalesce(1)
    pieces = packing.pack_documents(
        docs, encoder, capacity=10, n_open=2, max_padding=10
    ).collect()
    assert [
        [piece.doc_id for piece in sequence]
        for sequence in _group_by_sequence(pieces, 10)
    ] == [[1, 2], [3, 4], [0, 5]]


def test_partial_sequences_are_merged_across_partitions_with_few_document_splits(
    spark, encoder
):
    rng = random.Random(6)
    lengths = [1 + int(rng.lognormvariate(4, 1)) for _ in range(3000)]
    docs = _make_docs_with_lengths(spark, lengths).repartition(20)
    pieces = packing.pack_documents(
        docs, encoder, capacity=512, n_open=8, max_padding=8
    ).collect()
    sequences = _group_by_sequence(pieces, 512)
    assert sum(sequence[0].padding > 8 for sequence in sequences) <= 2
    assert (
        sum(piece.length for piece in pieces)
        == sum(lengths)
        > 0.99 * 512 * len(sequences)
    )
    assert len(pieces) < 1.05 * sum(-(-length // 512) for length in lengths)


@pytest.mark.parametrize(
    ("lengths", "n_ids"), [([3, 2], 16), ([5, 3], 8), ([9, 7], 16)]
)
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, encoder, lengths, n_ids
):
    pieces = packing.pack_documents(
        _make_docs_with_lengths(spark, lengths).coalesce(1), encoder, capacity=16
    )
    [(ids, *metadata)] = collect_sorted(
        packing.assemble_sequences(pieces, pad_id=7),
        "ids",
        "n_tokens",
        "offsets",
        "doc_ids",
    )
    token_ids = np.frombuffer(ids, "<u4").tolist()
    assert metadata == [sum(lengths), [0, lengths[0]], [0, 1]]
    assert (
        token_ids[sum(lengths) - 1 :] == [2] + [7] * (n_ids - sum(lengths))
        and token_ids[lengths[0] - 1] == 2
    )

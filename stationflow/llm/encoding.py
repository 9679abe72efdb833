"""Encode text as little-endian uint32 token ids using a pretrained tokenizer file."""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stationflow.errors import SetupError
from stationflow.llm.arrays import slice_by_bytes, dictionary_encode_words

ID_BYTES = 4

_WORD_CACHE_SCHEMA = pa.schema([("word", pa.string()), ("ids", pa.binary())])
_MAX_REMEMBERED_BYTES = 2**26
_MAX_REMEMBERED_BATCHES = 256
_TEXT_PORTION_BYTES = 2**18
_WORD_PORTION_BYTES = 2**23
_NEW_WORD_BYTES = 2**11
# A rare single-token word that marks word boundaries when many words are encoded in one call.
_WORD_DELIMITER = "~"
_PROBE_TEXT = "Two words,  a\ttab\nand 12 ümlauts."


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SetupError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(os.environ["TOKENIZER_DIR"], name)


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    id_lists = (
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    )
    return [pack(f"<{len(ids)}I", *ids) for ids in id_lists]


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    ids = np.frombuffer(
        _encode(tokenizer, [f" {_WORD_DELIMITER} ".join(["", *words, ""])])[0], "<u4"
    )
    is_delim = ids == ids[0]
    if np.count_nonzero(is_delim) != len(words) + 1:
        return pa.array(_encode(tokenizer, words), pa.binary())
    offsets = (
        ID_BYTES * (np.flatnonzero(is_delim) - np.arange(len(words) + 1))
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(words),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_delim])],
    )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    delim_ids, text_ids, *word_ids = _encode(
        tokenizer, [_WORD_DELIMITER, _PROBE_TEXT, *_PROBE_TEXT.split()]
    )
    return len(delim_ids) == ID_BYTES and text_ids == b"".join(word_ids)


class TokenEncoder:
    """Encodes each text as token ids, without special tokens, and appends ``eos_id``.

    The tokenizer file is read on the driver. If the tokenizer ignores whitespace, a text's ids are the concatenation of
    its words' ids. In that case ``by_word`` encodes each distinct word once, giving the same ids several times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str | Path, eos_id: int, by_word: bool = False
    ):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word and not _ignores_whitespace(tokenizer):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word."
            )
        # Python workers reuse their copy of a broadcast across tasks, so the list acts as a per-worker word cache.
        self._shared = spark.sparkContext.broadcast((tokenizer, []))
        self._end = pack("<I", eos_id)
        self._by_word = by_word

    def _ids_of_words(self, vocabulary: pa.Array) -> pa.Array:
        tokenizer, cache_batches = self._shared.value
        cache_table = pa.Table.from_batches(cache_batches, _WORD_CACHE_SCHEMA)
        vocab_indices = pc.index_in(cache_table["word"], value_set=vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(vocabulary)) == 0
        )
        new_words = vocabulary.take(miss_indices)
        chunks = slice_by_bytes(new_words, _NEW_WORD_BYTES)
        new_ids = pa.concat_arrays(
            [_encode_words(tokenizer, new_words[chunk].to_pylist()) for chunk in chunks]
        )
        if (
            cache_table.nbytes < _MAX_REMEMBERED_BYTES
            and len(cache_batches) < _MAX_REMEMBERED_BATCHES
        ):
            cache_batches.append(
                pa.record_batch([new_words, new_ids], schema=_WORD_CACHE_SCHEMA)
            )
        ids = pa.concat_arrays(
            [*cache_table["ids"].filter(vocab_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encode_by_word(self, texts: pa.Array) -> Iterator[bytes]:
        vocabulary, codes, text_offsets = dictionary_encode_words(
            texts.cast(pa.string())
        )
        ids = self._ids_of_words(vocabulary)
        for chunk in slice_by_bytes(texts, _TEXT_PORTION_BYTES):
            offsets = text_offsets[chunk.start : chunk.stop + 1]
            word_ids = pa.ListArray.from_arrays(
                offsets - offsets[0], ids.take(codes[offsets[0] : offsets[-1]])
            )
            yield from pc.binary_join(word_ids, b"").to_pylist()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text in order. Intended to be called inside a Spark task."""
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for chunk in slice_by_bytes(
            texts, _WORD_PORTION_BYTES if self._by_word else _TEXT_PORTION_BYTES
        ):
            if self._by_word:
                encoded = self._encode_by_word(texts[chunk])
            else:
                encoded = _encode(self._shared.value[0], texts[chunk].to_pylist())
            yield from (ids + self._end for ids in encoded)
            pa.default_memory_pool().release_unused()

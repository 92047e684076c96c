"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from lintel.functions.arrays import sizes_to_offsets, concat_ranges, sum_segments
from lintel.llm.texts import flatten, portions

_GROUP_BYTES = 32 << 20
_WORDS_PER_RUN = 128
_RUNS_AT_ONCE = 32


def _find_safe_split_points(
    data: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return a mask of the byte offsets that are token boundaries for a byte-level tokenizer in any context.

    It is safe to split at a space or newline after a visible ASCII character, a space before one, or a period or
    comma after an ASCII letter, unless a special token could start or continue there.
    """
    is_visible = data - ord("!") < 94
    is_space = data == ord(" ")
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == ord("\n")))
    for punctuation in set(b".,").difference(*special_tokens):
        split_mask[1:-1] |= ((data[:-1] | 32) - ord("a") < 26) & (
            data[1:] == punctuation
        )
    for first_byte in {token[0] for token in special_tokens}:
        is_visible &= data != first_byte
    split_mask[:-2] |= is_space[:-1] & is_visible[1:]
    return split_mask


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


class Encoder:
    """Encodes text using a ``tokenizers`` JSON definition, without adding special tokens.

    A special token's string in the input is encoded as that token, or as ordinary text if ``escape_special`` is set.
    """

    def __init__(self, tokenizer_json: str, escape_special: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = escape_special
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self.splits_at_words = (
            byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
            and not config["normalizer"]
            and not config["model"].get("end_of_word_suffix")
            and all(
                token["special"] and len(token["content"].split()) == 1
                for token in added_tokens
            )
            and not any(
                token[flag] for token in added_tokens for flag in ("lstrip", "rstrip")
            )
        )
        self.special_tokens = [token["content"].encode() for token in added_tokens]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return np.array(
            self.tokenizer.encode_batch_fast([text], **options)[0].ids, np.uint32
        )

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and per-text offsets for each chunk of ``column``, in order."""
        if self.splits_at_words:
            for group in portions(column, size=_GROUP_BYTES):
                yield from self._encode_by_words(column[group])
        else:
            for chunk in portions(column):
                token_ids = [
                    self._ids(text or "") for text in column[chunk].to_pylist()
                ]
                yield np.concatenate(token_ids), sizes_to_offsets(
                    list(map(len, token_ids))
                )

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets. Words are concatenated where safe to reduce per-string overhead."""
        data, offsets = flatten(words)
        is_run_boundary = ~_find_safe_split_points(data, self.special_tokens)[offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = _to_string_array(data, offsets[is_run_boundary]).to_pylist()
        batches = (
            runs[start : start + _RUNS_AT_ONCE]
            for start in range(0, len(runs) + 1, _RUNS_AT_ONCE)
        )
        token_ids = np.concatenate([self._ids(batch) for batch in batches])
        return token_ids, np.searchsorted(
            sizes_to_offsets(self.token_bytes[token_ids]), offsets
        )

    def _encode_by_words(
        self, column: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode each distinct word only once. Yields the same ids as encoding full texts, several times faster."""
        words, word_offsets = [], []
        for chunk in portions(column):
            data, offsets = flatten(column[chunk])
            split_mask = _find_safe_split_points(data, self.special_tokens)
            split_mask[offsets] = True
            starts = np.flatnonzero(split_mask)
            words.append(_to_string_array(data, starts))
            word_offsets.append(np.searchsorted(starts, offsets))
        chunk_offsets = sizes_to_offsets(list(map(len, words)))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()

        token_ids, token_offsets = self._encode_words(words.dictionary)
        token_counts = np.diff(token_offsets)
        for codes, offsets in zip(
            np.split(words.indices.to_numpy(), chunk_offsets[1:-1]), word_offsets
        ):
            counts = token_counts[codes]
            yield token_ids[
                concat_ranges(token_offsets[codes], counts)
            ], sizes_to_offsets(sum_segments(counts, offsets))


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    eos_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_length
    start = np.maximum(end - max_length, 0)
    buffers = [
        None,
        pa.py_buffer((4 * sizes_to_offsets(end - start)).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    escape_special: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of ``max_length`` tokens, remainder first.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed little-endian uint32).
    Null or empty text produces only ``eos_id``. Rows with duplicate or null ids are included. Invalid UTF-8 is
    replaced with U+FFFD. Texts are never truncated, other columns are dropped, and empty input produces empty output.
    The tokenizer file is read on the driver and broadcast to the executors; see ``Encoder`` for special tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value, escape_special)
            row_offset = 0
            for token_ids, offsets in encoder.encode(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][row_offset:], token_ids, offsets, max_length, eos_id
                )
                row_offset += len(offsets) - 1
        pa.default_memory_pool().release_unused()  # The Python worker is reused and would otherwise hold this memory.

    texts_df = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )

"""Byte-pair encoding (BPE) and decoding of full texts, by splitting them at unmergeable boundaries.

Every merge produces a vocabulary token. If two adjacent bytes never occur together in any token, no merge can
cross that boundary, so the text can be split there, each part encoded independently, and the ids concatenated.

Texts are split twice. The first pass splits at unmergeable boundaries between a word and whitespace, so a task can
deduplicate the segments and encode each only once. The tokenizer then normalizes and pre-tokenizes the segments into
words, which are split at every unmergeable boundary before the merges are applied. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from lintel.functions.arrays import (
    sizes_to_offsets,
    list_array,
    concat_ranges,
    sum_segments,
)
from lintel.llm.merges import REMOVED_TOKEN, Merges
from lintel.llm.texts import flatten, portions, make_text_udf

# Each task deduplicates segments within groups of texts of roughly this total size.
_GROUP_BYTES = 32 << 20
_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"

# Byte-level vocabularies map these bytes to the same code point, and all other bytes to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = np.array([*range(256), *_NON_PRINTABLE_BYTES], np.uint8)
_BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]

RaggedArray = tuple[np.ndarray, np.ndarray]


def _tokens_to_bytes(tokens: list[str]) -> RaggedArray:
    code_points = np.frombuffer("".join(tokens).encode("utf-16-le"), "<u2")
    return _CHAR_TO_BYTE[code_points], sizes_to_offsets(
        np.fromiter(map(len, tokens), np.int64, len(tokens))
    )


def _to_binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def _gather_segments(
    segments: RaggedArray, indices: np.ndarray, group_offsets: np.ndarray
) -> RaggedArray:
    """Gather the segments at ``indices`` and concatenate them within each group given by ``group_offsets``."""
    values, offsets = segments
    sizes = offsets.take(indices + 1) - (starts := offsets.take(indices))
    return values.take(concat_ranges(starts, sizes)), sizes_to_offsets(
        sum_segments(sizes, group_offsets)
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"]
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    added_tokens = config["added_tokens"]
    checks = {
        "a model other than byte-level BPE": (model["type"], last_step.get("type"))
        != ("BPE", "ByteLevel"),
        "an added prefix": last_step.get("add_prefix_space")
        or model.get("continuing_subword_prefix"),
        "dropout or ignored merges": model.get("dropout") or model.get("ignore_merges"),
        "a decoder other than the byte-level one": decoder
        and decoder["type"] != "ByteLevel",
        "added tokens that depend on their surroundings": any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ),
        "added tokens with white space": any(
            re.search(r"\s", token["content"]) for token in added_tokens
        ),
    }
    if unsupported := [feature for feature, is_present in checks.items() if is_present]:
        raise ValueError(
            f"The tokenizer isn't supported: it has {' and '.join(unsupported)}."
        )


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE tokenizer.

    ``byte_ids`` holds the non-final and word-final token id of each byte. ``joinable`` flags the byte pairs that occur
    within a token. ``spelling`` maps each id to its decoded bytes, and ``separator`` is inserted between tokens.
    """

    normalizer: Normalizer | None
    splitter: PreTokenizer
    added: dict[str, int]
    special_ids: list[int]
    byte_ids: np.ndarray
    joinable: np.ndarray
    merges: tuple[np.ndarray, ...]
    spelling: pa.Array
    separator: bytes

    @classmethod
    def load(cls, tokenizer_file: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Its truncation, padding and template settings are ignored."""
        with open(tokenizer_file, encoding="utf-8") as file:
            _check_supported(config := json.load(file))
        tokenizer = Tokenizer.from_file(tokenizer_file)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        data, offsets = _tokens_to_bytes(
            [token.removesuffix(suffix) for token in vocab]
        )
        pair_starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))
        joinable = np.zeros((256, 256), bool)
        joinable[data[pair_starts], data[pair_starts + 1]] = True
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )

        token_bytes = (
            _to_binary_array(*_tokens_to_bytes(list(vocab))).to_pylist()
            if config["decoder"]
            else map(str.encode, vocab)
        )
        id_to_bytes = dict(zip(vocab.values(), token_bytes)) | {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        return cls(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            added_tokens,
            [token["id"] for token in config["added_tokens"] if token["special"]],
            np.array(
                [
                    [vocab[char + ending] for char in _BYTE_TO_CHAR]
                    for ending in ("", suffix)
                ]
            ),
            joinable,
            tuple(Merges.of(*merges.reshape(-1, 3).T)),
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()),
            b"" if config["decoder"] else b" ",
        )

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at unmergeable word-to-whitespace boundaries. Return the segments and per-text offsets."""
        data, offsets = flatten(texts)
        space_idx = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
        # The preceding character must not be whitespace. Non-ASCII whitespace has a lead byte of C2 or E1 to E3.
        lead_byte = data[space_idx - 3]
        follows_word = (
            (data[space_idx - 1] - 0x21 < 94)
            | (data[space_idx - 2] >= 0xC3)
            | (lead_byte == 0xE0)
            | (lead_byte >= 0xE4)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            space_idx[
                follows_word & ~self.joinable[data[space_idx - 1], data[space_idx]]
            ]
        ] = is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        return _to_binary_array(data, segment_offsets, pa.string()), np.searchsorted(
            segment_offsets, offsets
        )

    def _encode_words(self, words: list[str]) -> RaggedArray:
        data, offsets = _tokens_to_bytes(words)
        symbols = self.byte_ids[0].take(data)
        is_boundary = np.ones(len(data) + 1, bool)
        symbols[offsets[1:] - 1] = self.byte_ids[1].take(data[offsets[1:] - 1])
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        Merges(*self.merges).apply(symbols, np.flatnonzero(is_boundary))
        return symbols[symbols != REMOVED_TOKEN], sizes_to_offsets(
            sum_segments(symbols != REMOVED_TOKEN, offsets)
        )

    def _encode_stretches(self, segments: list[str]) -> RaggedArray:
        """Encode text segments. Added tokens are treated as single-id words and indexed before the other words."""
        longest_first = sorted(self.added, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        normalize = self.normalizer.normalize_str if self.normalizer else str
        pre_tokenize = self.splitter.pre_tokenize_str
        word_to_index = {(token,): i for i, token in enumerate(self.added)}
        word_indices = []
        segment_offsets = [0]
        for segment in segments:
            for position, part in enumerate(split_on_added_tokens(segment)):
                if position % 2:
                    word_indices.append(word_to_index[part,])
                else:
                    word_indices += [
                        word_to_index.setdefault(word, len(word_to_index))
                        for word, _ in pre_tokenize(normalize(part))
                    ]
            segment_offsets.append(len(word_indices))
        ids, word_offsets = self._encode_words(list(word_to_index)[len(self.added) :])
        ids = np.concatenate(
            [np.array(list(self.added.values()), "<u4"), ids.astype("<u4")]
        )
        encoded_words = ids, np.concatenate(
            [np.arange(len(self.added)), word_offsets + len(self.added)]
        )
        return _gather_segments(
            encoded_words, np.array(word_indices, np.int64), np.array(segment_offsets)
        )

    def encode(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the token ids and per-text offsets for each chunk of ``texts``, in order."""
        for group in (texts[chunk] for chunk in portions(texts, size=_GROUP_BYTES)):
            segments, offsets_by_chunk = zip(
                *(self._stretches(group[chunk]) for chunk in portions(group))
            )
            chunk_offsets = sizes_to_offsets(list(map(len, segments)))
            dict_array = pa.chunked_array(segments).dictionary_encode()
            dict_array = dict_array.combine_chunks()
            segments = None
            encoded = self._encode_stretches(dict_array.dictionary.to_pylist())
            for indices, text_offsets in zip(
                np.split(dict_array.indices.to_numpy(), chunk_offsets[1:-1]),
                offsets_by_chunk,
            ):
                yield _gather_segments(encoded, indices.astype(np.int64), text_offsets)

    def decode(self, packed_ids: pa.Array, skip_special: bool = False) -> pa.Array:
        """Decode each row's little-endian token ids to bytes, skipping unknown ids."""
        data, offsets = flatten(packed_ids)
        ids = np.minimum(data.view("<u4"), len(self.spelling) - 1)
        should_decode = self.spelling.is_valid().to_numpy(zero_copy_only=False)
        should_decode[self.special_ids] = not skip_special
        mask = should_decode.take(ids)
        tokens = list_array(
            self.spelling.take(ids[mask]),
            sizes_to_offsets(sum_segments(mask, offsets // 4)),
        )
        return pc.binary_join(tokens, self.separator)


class BpeCodec:
    """A BPE tokenizer that is loaded once on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._shared = spark.sparkContext.broadcast(
            vars(Vocabulary.load(tokenizer_file))
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` and return ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers).

        Special tokens in the text are encoded as such, but none are inserted. Texts are never truncated, and null
        or empty texts produce no ids. Invalid UTF-8 is replaced with U+FFFD. The output has exactly one row per
        input row, even with duplicate or null rows or ids, so empty input gives empty output. Other columns are dropped.
        """
        broadcast_vocab = self._shared

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_offset = 0
                for ids, offsets in Vocabulary(**broadcast_vocab.value).encode(
                    batch["text"]
                ):
                    doc_ids = batch["doc_id"].slice(row_offset, len(offsets) - 1)
                    row_offset = row_offset + len(offsets) - 1
                    yield pa.record_batch(
                        [doc_ids, np.diff(offsets), _to_binary_array(ids, offsets)],
                        _ENCODED_SCHEMA.split()[::2],
                    )
            pa.default_memory_pool().release_unused()  # Reused workers would otherwise retain the segment buffers.

        texts = docs.select(
            col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
        )
        return texts.mapInArrow(encode_partition, _ENCODED_SCHEMA)

    def decode(self, ids: Column | str, skip_special: bool = False) -> Column:
        """Decode ``ids`` to text as the tokenizer would. If it has no decoder, tokens are joined with spaces.

        Null or empty input gives an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = self._shared
        decode_udf = make_text_udf(
            lambda packed_ids: Vocabulary(**broadcast_vocab.value).decode(
                packed_ids, skip_special
            ),
            "binary",
        )
        return make_valid_utf8(decode_udf(ids).cast("string"))

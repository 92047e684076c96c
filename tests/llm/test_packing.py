"""Test token ids against the reference tokenizer, packing plans against lower bounds, and a lossless round trip."""

import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lintel.llm import jobs
from lintel.llm.linear_grouping import plan_layouts
from lintel.llm.packing import assemble_sequences, pack_pieces
from lintel.llm.tokens import Encoder, tokenize_into_pieces
from lintel.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import group_rows, load, collect_rows

FRAGMENTS = ["  ", "The", "<|endoftext|>", "'s", *" \n\r\t\xa0\u2003\x1c'aé語1.,\x7f"]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def count_sequences(rows: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequences = group_rows(
        sorted(rows, key=lambda row: row["offset"]), lambda row: row["sequence_id"]
    )
    for pieces in sequences.values():
        end_offsets = np.cumsum([piece["length"] for piece in pieces])
        assert [piece["offset"] for piece in pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> Encoder:
    return Encoder(Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8"))


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
@example(texts=EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    actual = [
        text_ids
        for ids, offsets in encoder.encode(pa.array(texts))
        for text_ids in np.split(ids, offsets[1:-1])
    ]
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids.tolist() for ids in actual] == expected


def test_special_token_text_encodes_to_special_id_unless_escaped():
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    text = pa.array(["a <|endoftext|> b"])
    ((unescaped, _),), ((escaped, _),) = (
        Encoder(tokenizer_json, escape).encode(text) for escape in (False, True)
    )
    assert unescaped.tolist() == [64, 220, 50256, 275] and 50256 not in escaped


def count_planned_sequences(counts: np.ndarray, **options) -> int:
    layouts = plan_layouts(counts, **options)
    planned_counts = Counter()
    for layout in layouts:
        assert layout.count > 0 and 0 < layout.used < len(counts)
        for length, multiplicity in layout.contents:
            planned_counts[length] += layout.count * multiplicity
    assert planned_counts == Counter(dict(enumerate(counts)))
    return sum(layout.count for layout in layouts)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000]), min_size=1, max_size=40),
    st.integers(1, 12),
)
def test_every_piece_is_planned_once(counts, groups):
    count_planned_sequences(np.array([0, *counts]), groups=groups)


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(st.dictionaries(st.integers(2, 20), st.integers(1, 4), min_size=1, max_size=4))
def test_plans_are_within_one_sequence_of_an_exhaustive_search(pieces):
    @cache
    def min_sequences(remaining: tuple[int, ...]) -> int:
        layouts = (
            layout
            for layout in product(*(range(n + 1) for n in remaining))
            if 0 < np.dot(layout, list(pieces)) <= 20
        )
        return min(
            (
                1 + min_sequences(tuple(np.subtract(remaining, layout)))
                for layout in layouts
            ),
            default=0,
        )

    counts = np.bincount(list(pieces), list(pieces.values()), 21).astype(np.int64)
    assert (
        0
        <= count_planned_sequences(counts) - min_sequences(tuple(pieces.values()))
        <= 1
    )


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert (
        count_planned_sequences(counts, small_shares=[1.0]) == 11_000
        and count_planned_sequences(counts) == 9000
    )


def test_billions_of_pieces_are_packed_close_to_lower_bound():
    counts = np.append(0, 1e8 * np.exp(-np.arange(1024) / 700)).astype(np.int64)
    assert count_planned_sequences(counts) < 1.002 * (counts @ np.arange(1025)) / 1024


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(80)) for _ in range(200)),
        generate_text(rng, 200_000),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, get_tokenizer_path(), 128, 2), 128
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_rows(assemble_sequences(packed_df))
    }
    pieces = sorted(collect_rows(packed_df.drop("ids")), key=lambda row: row["piece"])

    restored = [[] for _ in texts]
    for piece in pieces:
        assert piece["start"] == len(restored[piece["doc_id"]]) and (
            piece["length"] == 128 or not piece["piece"]
        )
        restored[piece["doc_id"]] += sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert restored == reference_token_ids(texts) and count_sequences(
        pieces, 128
    ) == len(sequences)


def test_sample_documents_are_packed_close_to_lower_bound(spark, sample_dir):
    docs = load(sample_dir, "documents")
    rows = collect_rows(jobs.packed_pieces(spark, sample_dir))
    token_ids = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids([doc["text"] for doc in docs]),
        )
    )
    for row in rows:
        assert row["ids_crc32"] == zlib.crc32(
            np.array(token_ids[row["doc_id"]][row["start"] :][: row["length"]], "<u4")
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row["length"] for row in rows) == total_tokens
        and count_sequences(rows, 1024) < 1.03 * total_tokens / 1024
    )


def test_packs_duplicate_pieces_and_leaves_invalid_lengths_unassigned(spark):
    schema = "doc_id long, piece int, length int"
    pieces = [
        {"doc_id": None, "piece": 0, "length": length}
        for length in [5] * 7 + [None, 0, -1, 11]
    ]
    rows = collect_rows(
        pack_pieces(with_clashing_columns(create_local_df(spark, pieces, schema)), 10)
    )

    assert (
        preserves_clashing_columns(rows)
        and count_sequences([row for row in rows if row["length"] == 5], 10) == 4
    )
    assert [row["sequence_id"] for row in rows if row["length"] != 5] == [None] * 4
    assert not collect_rows(pack_pieces(create_local_df(spark, [], schema), 10))

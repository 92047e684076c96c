"""Test BPE encoding and decoding with splits at forced token boundaries against ``tokenizers`` on unsplit texts."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex
from tokenizers import Tokenizer

from lintel.llm import jobs
from lintel.llm.bpe import BpeCodec, Vocabulary
from lintel.llm.merges import Merges
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, load

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *("the", "THE", "ing", "aaa", "qzx", "'s", "'LL", "12", ".", "!!"),
    *("</w>", "<|endoftext|>", "<|startoftext|>", "<|"),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u2029",
        "\u3000",
    ),
    *(
        "é",
        "e\u0301",
        "\u0301",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "語",
        "한",
        "\u1112\u1161",
        "क",
        "🙂",
        "½",
    ),
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def both(request) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary.load(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.text()),
        min_size=1,
        max_size=20,
    )
)
@example(EDGE_CASE_TEXTS)
@example([None])
@example(
    [
        generate_text(random.Random(1), 3000).replace(" ", ""),
        "=" * 1001,
        "ab" * 64,
        "ab" * 65,
    ]
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    vocabulary, tokenizer = both
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    chunks = vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        token_ids.tolist()
        for ids, offsets in chunks
        for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    for skip_special in (False, True):
        decoded = vocabulary.decode(
            pa.array(packed([*ids, 10**6]) for ids in expected), skip_special
        ).to_pylist()
        assert [text.decode() for text in decoded] == tokenizer.decode_batch(
            expected, skip_special_tokens=skip_special
        )


def test_splits_words_at_byte_pairs_absent_from_vocabulary(both, monkeypatch):
    (vocabulary, _), segment_lengths = both, []
    assert (
        vocabulary.joinable[ord("t"), ord("h")]
        and not vocabulary.joinable[ord("q"), ord("z")]
    )
    monkeypatch.setattr(
        Merges,
        "apply",
        lambda _, symbols, offsets: segment_lengths.extend(np.diff(offsets)),
    )
    list(vocabulary.encode(pa.array(["iraqzoo iraqzoo iraqzoo"])))
    assert segment_lengths[:2] == [4, 3] and len(segment_lengths) <= 4


def test_encode_decode_round_trips_all_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(2), 300_000),
        *({"doc_id": doc_id, "text": "one"} for doc_id in (None, 4)),
    ]
    docs = with_clashing_columns(make_documents_df(spark, texts))
    codec = BpeCodec(spark, get_tokenizer_path("byte_bpe_50k.json"))
    decoded_df = codec.encode(docs.withColumn("ids", lit("mine"))).select(
        "doc_id", codec.decode("ids").alias("text")
    )

    assert_rows(decoded_df, docs.select("doc_id", "text").fillna(""))
    assert codec.encode(docs.limit(0)).isEmpty()
    # Synthetic input with deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF62")).cast("string").alias("text")
    )
    decoded_text = codec.decode("ids")
    decoded_null = codec.decode(lit(None).cast("binary"))
    assert codec.encode(malformed_df).select(decoded_text, decoded_null).first() == (
        "a�b",
        "",
    )


def test_rejects_incompatible_tokenizer_config(tmp_path):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="prefix"):
        Vocabulary.load(str(tmp_path / "prefixed.json"))


def test_token_digests_match_reference_on_sample_documents(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc in load(sample_dir, "documents"):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        contents = {"ids_sha256": packed(ids), "decoded_sha256": text.encode()}
        digests = {
            name: hashlib.sha256(content).hexdigest()
            for name, content in contents.items()
        }
        expected.append({"doc_id": doc["doc_id"], "n_tokens": len(ids)} | digests)
    assert_rows(jobs.token_digests(spark, sample_dir), expected)

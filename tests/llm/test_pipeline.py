"""Test the pipeline on synthetic documents, stage by stage and end to end."""

import random
import zlib

import pytest

import corpus_pipeline
from lintel.llm.tables import SCHEMAS, read_corpus
from lintel.session import materialize
from lintel.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_packing import count_sequences, reference_token_ids
from tests.support import assert_rows, collect_rows

ALPHABETS = {"en": "abcde", "de": "fghij", "fr": "klmno", "es": "pqrst"}


def write_corpus(spark, corpus_dir, texts: list, labels: list[dict]) -> str:
    make_documents_df(spark, texts).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path, out, monkeypatch):
    rng = random.Random(15)
    clean_docs = [
        {"text": generate_text(rng, 120, ALPHABETS[lang]), "lang": lang}
        for lang in [*ALPHABETS, "en"] * 120
    ]
    # The low-quality texts are corrupted on purpose.
    corrupted_texts = [row["text"].replace(" ", "$$$ ") for row in clean_docs[:20]]
    duplicates = [
        clean_docs[0],
        clean_docs[1] | {"text": apply_random_edits(rng, clean_docs[1]["text"], 1)},
    ]
    unique_text = generate_text(rng, 70, ALPHABETS["en"])
    overlapping_text = (
        f"{unique_text} {' '.join(split_words(clean_docs[4]['text'])[10:70])}"
    )
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 600)} for doc_id in range(560, 615)
    ]
    texts = [
        *clean_docs,
        *corrupted_texts,
        *duplicates,
        overlapping_text,
        *({"text": text, "lang": None} for text in EDGE_CASE_TEXTS),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*texts, clean_docs[2] | {"doc_id": 2}, clean_docs[3] | {"doc_id": None}],
        labels,
    )

    docs_df = with_clashing_columns(read_corpus(spark, corpus_dir))
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert result_df.dtypes == docs_df.dtypes and preserves_clashing_columns(
            collect_rows(result_df)
        )
        docs_df = result_df
        outputs = [*outputs, {row["doc_id"]: row for row in collect_rows(result_df)}]
    filtered, deduplicated, span_deduplicated, mixed = outputs

    assert set(range(623)) - filtered.keys() == set(range(600, 620))
    assert {
        doc_id
        for doc_id in filtered.keys() - deduplicated.keys()
        if doc_id is None or doc_id < 623
    } == {None, 620, 621}
    assert span_deduplicated == deduplicated | {
        622: deduplicated[622] | {"text": unique_text, "n_chars": len(unique_text)}
    }
    for lang, weight in corpus_pipeline.MIXTURE.weights.items():
        assert sum(row["lang"] == lang for row in mixed.values()) / len(
            mixed
        ) == pytest.approx(weight, abs=0.06)

    pieces = collect_rows(corpus_pipeline.run(spark, corpus_dir, out))
    total_tokens = sum(
        map(len, reference_token_ids([row["text"] for row in mixed.values()]))
    )
    assert {piece["doc_id"] for piece in pieces} == mixed.keys() and count_sequences(
        pieces, 1024
    ) >= total_tokens / 1024
    assert sum(piece["length"] for piece in pieces) == total_tokens

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(corpus_pipeline.read_training_sequences(spark, out))
    }
    for piece in pieces:
        token_bytes = sequences[piece["sequence_id"]][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        assert zlib.crc32(token_bytes) == piece["ids_crc32"]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_rows(corpus_pipeline.run(spark, corpus_dir, out), pieces)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not collect_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    )

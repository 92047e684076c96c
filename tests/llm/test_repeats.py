"""Tests for substring deduplication against a brute-force comparison of all paragraphs and windows."""

import random

import pytest
from pyspark.sql.functions import asc_nulls_last, length

from lintel.llm import jobs
from lintel.llm.repeats import remove_duplicate_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    classes_of,
    make_documents_df,
    apply_random_edits,
    split_lowercase_words,
    preserves_clashing_columns,
    generate_text,
    get_shingles,
    with_clashing_columns,
    split_words,
)
from tests.support import load, collect_rows


def find_repeated_word_positions(texts: list[str | None]) -> list[set[int]]:
    removed = [set() for _ in texts]
    paragraphs = {}
    first_occurrence = {}
    for doc_index, text in enumerate(texts):
        words, pos = split_lowercase_words(text), 0
        for line in (text or "").split("\n"):
            if n_words := len(split_words(line)):
                paragraphs[doc_index, pos, pos + n_words] = get_shingles(line, 5)
            pos += n_words
        for pos in range(len(words) - 49):
            if first_occurrence.setdefault(
                tuple(words[pos : pos + 50]), (doc_index, pos)
            ) < (doc_index, pos):
                removed[doc_index].update(range(pos, pos + 50))
    run_starts = {}
    for doc_index, start, end in sorted(
        span for span, root in classes_of(paragraphs, 80).items() if span != root
    ):
        start = run_starts[doc_index, end] = run_starts.get((doc_index, start), start)
        if end - start >= 50:
            removed[doc_index].update(range(start, end))
    return removed


@pytest.fixture(scope="module")
def passage() -> str:
    return generate_text(random.Random(7), 50)


def test_removes_exactly_the_duplicate_words(spark, passage):
    rng = random.Random(8)
    shared = [
        passage,
        generate_text(rng, 49),
        generate_text(rng, 51),
        generate_text(rng, 30) + "\n" + generate_text(rng, 40),
        "again " * 90,
    ]
    paragraphs = [generate_text(rng, 150) for _ in range(3)]
    long_text = generate_text(rng, 30_000)

    def generate_segment() -> str:
        near_duplicate = (
            f"\n{apply_random_edits(rng, rng.choice(paragraphs), rng.randrange(4))}\n"
        )
        random_text = generate_text(rng, rng.randrange(1, 90), "aéñz")
        return rng.choice(
            [random_text, rng.choice(shared), passage.upper(), near_duplicate]
        )

    texts = [
        " ".join(generate_segment() for _ in range(rng.randint(1, 4)))
        for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        f"{paragraphs[0]}\n{paragraphs[0]}",
        long_text,
        f"{generate_text(rng, 300)} {long_text[-500:]}",
    ]
    docs = make_documents_df(
        spark,
        [*texts, {"doc_id": None, "text": passage}, {"doc_id": 3, "text": texts[3]}],
    )
    result = remove_duplicate_passages(with_clashing_columns(docs).repartition(5))
    rows = collect_rows(result.orderBy(asc_nulls_last("doc_id"), -length("text")))
    texts = [*texts[:4], *texts[3:], passage]

    assert preserves_clashing_columns(rows)
    for row, text, removed in zip(
        rows, texts, find_repeated_word_positions(texts), strict=True
    ):
        assert [
            pos for span in row["removed"] for pos in range(*span.values())
        ] == sorted(removed)
        assert split_words(row["text"]) == [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        assert removed or row["text"] == text


def test_preserves_line_breaks_around_removed_spans(spark, passage):
    rng = random.Random(9)
    contexts = [generate_text(rng, 20) for _ in range(4)]
    cases = {
        f"first\n{passage}": f"first\n{passage}",
        f" {passage}\n": "",
        f"a\n{passage}\nb": "a\nb",
        f"{contexts[0]} {passage} {contexts[1]}": f"{contexts[0]} {contexts[1]}",
        f"{contexts[2]} {passage}\nc": f"{contexts[2]}\nc",
        f"d\n{passage} {contexts[3]}": f"d\n{contexts[3]}",
        f"{passage}\né": "é",
        f"f\n{passage}": "f",
    }
    rows = sorted(
        collect_rows(remove_duplicate_passages(make_documents_df(spark, cases))),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in rows] == list(cases.values())


def get_removed_spans(spark, texts: list[str]) -> list[list[tuple]]:
    rows = collect_rows(
        remove_duplicate_passages(make_documents_df(spark, texts)).orderBy("doc_id")
    )
    return [[tuple(span.values()) for span in row["removed"]] for row in rows]


def test_removes_short_near_duplicate_lines_only_in_long_runs(spark):
    rng = random.Random(10)
    lines = [generate_text(rng, n_words) for n_words in (24, 24, 23)]
    a, b, c = (f"{line} more" for line in lines)
    texts = [
        "\n".join(lines),
        f"title\n{a}\n\n{b}\nend",
        f"{b}\n{c}",
        f"{a}\nbetween\n{b}",
    ]
    assert get_removed_spans(spark, texts) == [[], [(1, 51)], [], []]


def test_removes_later_duplicates_within_document(spark, passage):
    too_short = generate_text(random.Random(11), 49)
    texts = [
        f"a {passage} b {passage.upper()} c",
        f"{too_short} d {too_short}",
        "tick tock " * 40,
    ]
    assert get_removed_spans(spark, texts) == [[(52, 102)], [], [(2, 80)]]


def test_removes_all_duplicate_fifty_word_windows_from_sample(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in load(sample_dir, "documents")}
    seen = set()
    for row in collect_rows(
        jobs.texts_without_repeats(spark, sample_dir).orderBy("doc_id")
    ):
        words = split_lowercase_words(texts.pop(row["doc_id"]))
        removed = {
            pos
            for span in row["removed"]
            for pos in range(span["first_word"], span["end_word"])
        }
        assert split_lowercase_words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert row["n_removed_words"] == len(removed)
        for pos in range(len(words) - 49):
            window_hash = hash(tuple(words[pos : pos + 50]))
            assert window_hash not in seen or {pos, pos + 49} <= removed
            seen.add(window_hash)
    assert not texts


def test_empty_input(spark):
    assert not collect_rows(remove_duplicate_passages(make_documents_df(spark, [])))

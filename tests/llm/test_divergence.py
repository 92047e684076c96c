"""Test the source divergence audit and its skyband against Python and SQL reference implementations."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from lintel.llm import divergence, jobs
from lintel.llm.divergence import AuditConfig, audit_sources
from lintel.llm.skyband import compute_skyband
from lintel.sources.tables import create_local_df
from tests.duck import run_sql
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns
from tests.support import assert_rows, group_rows


def extract_terms(doc: dict) -> list[bytes]:
    return re.findall(rb"[a-z\x80-\xff]+", (doc["text"] or "").encode().lower())


def reference_audit(docs: list[dict], config: AuditConfig) -> list[dict]:
    rows = []
    for lang, lang_docs in group_rows(docs, lambda doc: doc["lang"] or "").items():
        doc_frequencies = Counter(
            term for doc in lang_docs for term in set(extract_terms(doc))
        )
        vocabulary = [
            term for term, n in doc_frequencies.items() if n >= config.min_documents
        ]
        groups = group_rows(lang_docs, lambda doc: doc["source"] or "") | {
            None: lang_docs
        }
        counts = {
            name: Counter(term for doc in group_docs for term in extract_terms(doc))
            for name, group_docs in groups.items()
        }
        shares = {
            name: {
                term: 1
                + 10**9
                * (term_counts[term] + 5)
                // sum(term_counts[other] + 5 for other in vocabulary)
                for term in vocabulary
            }
            for name, term_counts in counts.items()
        }
        lang_shares = shares.pop(None)
        for source, source_shares in shares.items():
            other_sources = {
                name.encode(): other for name, other in shares.items() if name != source
            }
            distances = {
                name: sum(abs(source_shares[term] - other[term]) for term in vocabulary)
                for name, other in other_sources.items()
            }
            excess_shares = {
                term: source_shares[term] - lang_shares[term]
                for term in vocabulary
                if counts[source][term] and source_shares[term] > lang_shares[term]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", excess_shares, config.top_terms),
            ):
                for rank, item in enumerate(
                    sorted(values, key=lambda item: (-values[item], item))[:limit],
                    start=1,
                ):
                    group_key = {"lang": lang, "source": source, "part": part}
                    rows.append(
                        group_key
                        | {"item": item.decode(), "value": values[item], "rank": rank}
                    )
    return rows


def test_audit_matches_reference_with_small_tiles(spark, monkeypatch):
    rng = random.Random(3)
    config = AuditConfig(min_documents=3, top_terms=4)
    words = [
        *"abcdefghijklmnopqrstuvw",
        "É",
        "é",
        "～",
        "🙂",
        "It's",
        "X1y",
        "a_b@c[d`e{f",
    ]
    docs = [
        {
            "text": " ".join(rng.choices(words, k=rng.randint(0, 9))),
            "lang": rng.choice(["en", "", None]),
        }
        | {"source": rng.choice(["hot", "hot", "hot", "a", "b", "c", "é", "", None])}
        for _ in range(200)
    ]
    docs += [
        {"text": text, "lang": "rare", "source": str(i % 2)}
        for i, text in enumerate(EDGE_CASE_TEXTS[:6])
    ]
    docs += [
        {"text": text, "lang": "en", "source": "odd"}
        for text in [*EDGE_CASE_TEXTS * 3, "w " * 700_000]
    ]
    docs += [
        {"text": "123", "lang": lang, "source": "termless"} for lang in ("en", "alone")
    ]
    df = (
        with_clashing_columns(make_documents_df(spark, docs))
        .withColumn("term", lit("mine"))
        .repartition(3)
    )

    monkeypatch.setattr(divergence, "_SOURCES_PER_TILE", 3)
    monkeypatch.setattr(divergence, "_TERMS_PER_TILE", 4)
    assert_rows(audit_sources(df, config), reference_audit(docs, config))
    assert audit_sources(df.limit(0)).isEmpty()


def test_merged_partial_skybands_match_full_group_skyband(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    rng = random.Random(5)
    terms = [
        {
            "group": "ab"[i % 7 == 0],
            "term": f"t{i}",
            "count": rng.randrange(30),
            "lang_count": rng.randrange(30),
        }
        for i in range(1500)
    ]

    def dominates(left: dict, right: dict) -> bool:
        dominates_on_counts = (
            left["count"] >= right["count"]
            and left["lang_count"] <= right["lang_count"]
        )
        return (
            dominates_on_counts
            and left["group"] == right["group"]
            and left["term"] < right["term"]
        )

    expected = [
        term for term in terms if sum(dominates(other, term) for other in terms) < 5
    ]
    df = create_local_df(
        spark, terms, "group string, term string, count long, lang_count long"
    ).repartition(3)
    assert_rows(compute_skyband(df, ["group"], 5), expected)
    assert len(expected) < 200


def test_shares_stay_exact_beyond_64_bits(spark):
    totals = spark.range(1).withColumns(
        {"total": lit(7 * 10**15), "n_terms": lit(10**9).cast("long")}
    )
    (share,) = totals.select(
        divergence._share(lit(10**15), "total", AuditConfig())
    ).first()
    assert share == 1 + 10**9 * (10**15 + 5) // (7 * 10**15 + 5 * 10**9)


def test_source_divergence_matches_sql_on_sample_documents(spark, sample_dir):
    assert_rows(
        jobs.source_divergence(spark, sample_dir),
        run_sql("source_divergence", sample_dir),
    )

"""An interpolated, modified Kneser-Ney model of the word n-grams of a corpus, stored in sorted hash arrays.

Most word n-grams occur once, so a model memorizes its training texts regardless of their word order. Training texts
are therefore scored leave-one-out, excluding each n-gram's own count. N-grams are counted once per text and texts
are deduplicated, so a text can't improve its own score through repetition.

The model grows with the corpus. It is a table of shards, each a sorted array of fingerprints with their counts.
Singletons contribute to all totals but aren't stored: any n-gram of a training text that isn't stored has a count
of one, so the scores are exact.

Counting takes one *exchange* per n-gram order, highest first. Blocks of texts send partial counts to the shards,
which merge them into their arrays and respond with the totals. A shard also assigns one block as the *owner* of each
n-gram, and only that block counts it towards its suffix and its context in the next exchange. Only fingerprints are
shuffled, never words, and after the last exchange every block has all the counts needed to score its texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit, pmod, xxhash64

from lintel.functions.arrays import sizes_to_offsets, sum_segments
from lintel.llm.kneser_ney import estimate_discounts
from lintel.llm.parcels import (
    COMPRESSED_COLUMNS_TYPE,
    CompressedColumns,
    Runs,
    Shards,
    count_entries,
    compress_columns,
    compress_entries,
    decompress_columns,
    decompress_entries,
)
from lintel.llm.word_blocks import Block, WordBlocks
from lintel.operators.joins import union_all
from lintel.session import materialize
from lintel.sources.files import read_json, write_json

# A shard holds the n-grams of about this much text. Shuffles run in multiple passes to limit peak disk usage.
_SHARD_BYTES, _MAX_TURNS = 12 << 20, 2
# Arrays of this many n-grams fit in the CPU cache.
_GRAMS_AT_ONCE = 16_384

# A row with a ``block`` is a message between that block and a shard of n-grams of that ``size``. Other rows are the
# shards, with statistics in ``census``: the number of n-grams, their total count, and counts of counts for 1 to 4.
_ROW_SCHEMA = f"size int, shard int, block long, census array<long>, packed {COMPRESSED_COLUMNS_TYPE}"
_ARROW_ROW_SCHEMA = pa.schema(
    {
        "size": pa.int32(),
        "shard": pa.int32(),
        "block": pa.int64(),
        "census": pa.list_(pa.int64()),
        "packed": pa.list_(pa.list_(pa.binary())),
    }
)
# Filtering on ``block`` is equivalent, but Spark then no longer recognizes that a union's inputs are partitioned by it.
_IS_MESSAGE = "census IS NULL"
# Bit flags for fingerprints that the requesting block owns, and for those stored in the shard's array.
_OWNED, _LISTED = 1, 2
_SCORE_SCHEMA = "text_key long, ngram double, unigram double"


class _Followers(NamedTuple):
    """The number of n-grams extending a context with counts of 1, 2 and 3+, and their total count in excess of 3.

    N-grams below the highest order are also contexts, so these columns are stored after their own counts.
    """

    once: np.ndarray
    twice: np.ndarray
    more: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "_Followers":
        return cls(counts == 1, counts == 2, counts > 2, np.maximum(counts, 3) - 3)

    def total(self) -> np.ndarray:
        return self.once + 2.0 * self.twice + 3.0 * self.more + self.excess


def _estimate_num_shards(texts: WordBlocks) -> int:
    return texts.n_bytes // _SHARD_BYTES + 1


def _table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), _ARROW_ROW_SCHEMA)


def _build_messages(
    block: Block, size: int, payloads: Iterable[tuple]
) -> Iterator[dict]:
    return (
        {"size": size, "shard": shard, "block": block.number, "packed": packed}
        for shard, packed in payloads
    )


def _encode_response(
    places: np.ndarray,
    counts: Sequence[np.ndarray],
    is_owned: np.ndarray | bool = False,
) -> CompressedColumns:
    """Encode flags for all requested fingerprints, and the ``counts`` at indices ``places`` (-1 if not stored)."""
    is_stored = places >= 0
    flags = is_stored * np.uint8(_LISTED) | is_owned * np.uint8(_OWNED)
    places = places.compress(is_stored)
    return compress_columns([flags, *(column.take(places) for column in counts)])


def _decode_responses(
    answers: list[dict], size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the ownership mask and counts (0 if not stored) for a block's distinct n-grams, in ascending order."""
    responses = sorted(
        (row for row in answers if row["size"] == size), key=itemgetter("shard")
    )
    flags, *stored = decompress_columns(*(row["packed"] for row in responses))
    indices = np.flatnonzero(flags & _LISTED > 0)
    counts = [np.zeros(len(flags), column.dtype) for column in stored]
    for dense, column in zip(counts, stored):
        dense[indices] = column
    return flags & _OWNED > 0, counts


def _count_highest_order(size: int, shards: Shards, block: Block) -> pa.Table:
    """Compute each n-gram's document frequency within a block."""
    ngrams = Runs.of(hashes := block.hashes(size), shards)
    counts = [ngrams.add_up(block.is_new_in_text(ngrams))]
    return _table(
        _build_messages(
            block, size, shards.parcels(hashes.take(ngrams.firsts()), counts)
        )
    )


def _get_owned_counts(size: int, block: Block, answers: list[dict]) -> np.ndarray:
    """Return each owned n-gram's count at its first position in the block, 0 elsewhere, plus one trailing 0."""
    is_owned, (counts, *_) = _decode_responses(answers, size)
    owned_counts = np.zeros(block.bounds[-1] + 1, counts.dtype)
    owned_counts[Runs.of(block.hashes(size)).firsts()] = (
        np.maximum(counts, 1) * is_owned
    )
    return owned_counts


def _count_lower_order(
    size: int, shards: Shards, block: Block, answers: list[dict]
) -> pa.Table:
    """Count each higher-order n-gram that a block owns once for its suffix, and as a follower of its context."""
    owned = _get_owned_counts(size + 1, block, answers)
    ngrams = Runs.of(hashes := block.entries(size), shards)
    if size == 1:
        columns = [
            block.sum_by_word(col).take(ngrams.order)
            for col in (owned[:-1] > 0, *_Followers.of(owned[1:]))
        ]
    else:
        columns = [
            owned.take(ngrams.order) > 0,
            *_Followers.of(owned[1:].take(ngrams.order)),
        ]
    counts = list(map(ngrams.add_up, columns))
    return _table(
        _build_messages(
            block, size, shards.parcels(hashes.take(ngrams.firsts()), counts)
        )
    )


def _merge_shard_counts(keep_shard: bool, messages: pa.Table) -> pa.Table:
    """Merge a shard's partial counts into its sorted array, and respond to each block with the totals."""
    rows = sorted(messages.to_pylist(), key=itemgetter("block"))
    fingerprints, counts = decompress_entries(*(row["packed"] for row in rows))
    ngrams = Runs.of_prints(fingerprints)
    n, *followers = counts = [
        ngrams.add_up(column.take(ngrams.order)) for column in counts
    ]
    stored_ids = np.flatnonzero(
        (n > 1) | (_Followers(*followers).total() > 1) if followers else n > 1
    )
    first_indices, counts = ngrams.firsts(), [
        column.take(stored_ids) for column in counts
    ]
    packed = (
        compress_entries(fingerprints.take(first_indices.take(stored_ids)), counts)
        if keep_shard
        else None
    )

    ngram_ids = ngrams.numbers()
    indices = np.full(len(n), -1)
    is_owned = np.zeros(len(fingerprints), bool)
    indices[stored_ids], is_owned[first_indices] = np.arange(len(stored_ids)), n > 0
    for row, (start, end) in zip(
        rows, pairwise(sizes_to_offsets([count_entries(row["packed"]) for row in rows]))
    ):
        row["packed"] = _encode_response(
            indices.take(ngram_ids[start:end]), counts, is_owned[start:end]
        )
    count_stats = [
        np.count_nonzero(n),
        int(n.sum()),
        *(np.count_nonzero(n == count) for count in (1, 2, 3, 4)),
    ]
    return _table(
        [*rows, rows[0] | {"block": None, "census": count_stats, "packed": packed}]
    )


def _ask(order: int, shards: Shards, block: Block) -> pa.Table:
    """Build the fingerprint lookup requests for a block that has no responses cached from fitting."""
    requests = []
    for size in range(1, order + 1):
        hashes = block.entries(size)
        requests += _build_messages(
            block, size, shards.parcels(hashes.take(Runs.of(hashes, shards).firsts()))
        )
    return _table(requests)


def _lookup_fingerprints(order: int, messages: pa.Table) -> pa.Table:
    """Look up each block's fingerprints in a stored shard."""
    rows = messages.to_pylist()
    empty_shard = compress_columns(
        np.zeros(
            (2 if rows[0]["size"] == order else 2 + len(_Followers._fields), 0),
            np.uint8,
        )
    )
    fingerprints, counts = decompress_entries(
        next((row["packed"] for row in rows if row["block"] is None), empty_shard)
    )
    fingerprints = np.append(fingerprints, np.uint64(2**62))
    requests = [row for row in rows if row["block"] is not None]
    for row in requests:
        indices = fingerprints.searchsorted(
            lookup_keys := decompress_entries(row["packed"])[0]
        )
        indices[fingerprints.take(indices) != lookup_keys] = -1
        row["packed"] = _encode_response(indices, counts)
    return _table(requests)


class _Smoothing(NamedTuple):
    """Per-order discounts for counts of 0, 1, 2 and 3+, plus the unigram context and the uniform word probability.

    The scoring methods take the counts of the n-grams' suffixes, shortest first, and the followers of their contexts.
    """

    discounts: list[np.ndarray]
    all_words: _Followers
    even: float

    @classmethod
    def of(cls, census: Sequence[Sequence[int]]) -> "_Smoothing":
        n_words, total, n1, n2, *_ = census[0]
        n3_plus = n_words - n1 - n2
        root_context = _Followers(n1, n2, n3_plus, total - n1 - 2 * n2 - 3 * n3_plus)
        return cls(
            [np.array([0, *estimate_discounts(*stats[2:])]) for stats in census],
            root_context,
            1 / max(n_words, 1),
        )

    def of_other_texts(
        self, counts: list[np.ndarray], contexts: list[_Followers]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each last word's n-gram and unigram probability. The mass of singletons goes to the backoff weight."""
        probs = [self.even]
        for discounts, n, followers in zip(
            self.discounts, counts, [self.all_words, *contexts]
        ):
            backoff_mass = (
                followers.once
                + discounts[2] * followers.twice
                + discounts[3] * followers.more
            )
            mass = (n > 1) * (
                n - discounts.take(n, mode="clip")
            ) + backoff_mass * probs[-1]
            total = followers.total()
            probs.append(np.where(total > 0, mass / np.maximum(total, 1), probs[-1]))
        return probs[-1], probs[1]

    def of_own_texts(
        self, counts: list[np.ndarray], contexts: list[_Followers]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return leave-one-out (LOO) n-gram and unigram probabilities, excluding each n-gram's own count."""
        full_prob = loo_prob = self.even
        for size, (discounts, n, followers) in enumerate(
            zip(self.discounts, counts, [self.all_words, *contexts]), 1
        ):
            n = np.maximum(n, 1)
            discount = discounts.take(np.minimum(n, 3))
            loo_discount = discounts.take(np.minimum(n - 1, 3))
            backoff_mass = np.maximum(
                sum(map(np.multiply, discounts[1:], followers)), discount
            )
            total = np.maximum(followers.total(), n)
            # A suffix counts distinct preceding words, so its count drops only with an n-gram's last occurrence.
            backoff_prob = np.where(n == 1, loo_prob, full_prob)
            loo_mass = (
                n
                - 1
                - loo_discount
                + (backoff_mass - discount + loo_discount) * backoff_prob
            )
            loo_prob = np.where(
                loo_mass > 0, loo_mass / np.maximum(total - 1, 1), backoff_prob
            )
            full_prob = (n - discount + backoff_mass * full_prob) / total
            full_unigram, loo_unigram = (
                (full_prob, loo_prob)
                if size == 1
                else (full_unigram, np.where(n == 1, loo_unigram, full_unigram))
            )
        return loo_prob, loo_unigram


def _score(
    smoothing: _Smoothing, are_own: bool, block: Block, answers: list[dict]
) -> pa.Table:
    """Compute the mean surprisal of the distinct n-grams of each text in a block, with and without context."""
    levels = []
    for size in range(1, len(smoothing.discounts) + 1):
        ngrams = Runs.of(block.entries(size))
        levels.append(
            (
                block.by_place(size, ngrams.numbers()),
                np.column_stack(_decode_responses(answers, size)[1]),
            )
        )
    is_scored = np.empty(len(ngrams.order), bool)
    is_scored[ngrams.order] = block.is_new_in_text(ngrams)
    positions = np.flatnonzero(is_scored)
    compute_probs = smoothing.of_own_texts if are_own else smoothing.of_other_texts

    surprisals = np.empty((2, len(positions)))
    for start in range(0, len(positions), _GRAMS_AT_ONCE):
        ends = positions[start : start + _GRAMS_AT_ONCE]
        counts = [
            table.take(ngram_ids.take(ends), axis=0)[:, 0].astype(np.int64)
            for ngram_ids, table in levels
        ]
        # Follower counts are stored next to each n-gram's count, so they are already in the CPU cache.
        context_rows = (
            table.take(ngram_ids.take(ends - 1), axis=0)
            for ngram_ids, table in levels[:-1]
        )
        contexts = [
            _Followers(*rows.T[1:].astype(float, order="C")) for rows in context_rows
        ]
        surprisals[:, start : start + len(ends)] = -np.log(
            np.minimum(compute_probs(counts, contexts), 1)
        )
    offsets = positions.searchsorted(block.bounds)
    ngram, unigram = (
        sum_segments(values, offsets) / np.diff(offsets) for values in surprisals
    )
    return pa.table({"text_key": block.text_keys, "ngram": ngram, "unigram": unigram})


@dataclass(frozen=True)
class WordModel:
    """A word n-gram model. ``shards`` holds the sorted arrays, and ``census`` the counts of counts for each order.

    A newly fitted model also retains its training ``corpus``, and the shards' responses to its blocks in ``answers``.
    """

    shards: DataFrame | None
    census: Sequence[Sequence[int]]
    n_shards: int
    corpus: WordBlocks | None = None
    answers: DataFrame | None = None

    @classmethod
    def fit(
        cls, corpus: WordBlocks, order: int = 3, keep_shards: bool = True
    ) -> "WordModel":
        """Count every n-gram in the corpus. Null texts count as empty, and an empty corpus gives a uniform model.

        The model is stored in the corpus's scratch directory; use ``save`` to persist it. If ``keep_shards`` is false,
        each array is discarded once its responses are built. This saves disk, but the model can score only its corpus.
        """
        if order < 2:
            raise ValueError("The order must be at least 2.")
        n_shards = _estimate_num_shards(corpus)
        exchanges = []
        # Responses read by every pass of the next exchange, and again for scoring, are bucketed by block once.
        # Retained shards can't be bucketed with them: their block is null, so they would all land in one bucket.
        n_bucketed = 0 if keep_shards else order - 2

        def merge_counts(messages: pa.Table) -> pa.Table:
            return _merge_shard_counts(keep_shards, messages)

        def run_exchange(size: int, shard_range: Shards) -> DataFrame:
            if size == order:
                counts = corpus.visit(
                    partial(_count_highest_order, size, shard_range), _ROW_SCHEMA
                )
            else:
                flags_and_counts = F.slice("packed", 1, 2)
                responses = (
                    exchanges[-1]
                    .filter(_IS_MESSAGE)
                    .withColumn("packed", flags_and_counts)
                )
                counts = corpus.visit_with(
                    responses,
                    partial(_count_lower_order, size, shard_range),
                    _ROW_SCHEMA,
                )
            store = (
                corpus.deliver if len(exchanges) < n_bucketed else corpus.scratch.store
            )
            return store(
                counts.groupBy("shard").applyInArrow(merge_counts, _ROW_SCHEMA)
            )

        for size in range(order, 0, -1):
            shard_ranges = Shards(0, n_shards, n_shards).turns(
                _MAX_TURNS if size > 1 else 1
            )
            exchanges.append(
                union_all(
                    run_exchange(size, shard_range) for shard_range in shard_ranges
                )
            )
        shards = union_all(exchanges).filter("block IS NULL")
        # A union preserves bucketing only if all its inputs have the same partitioning.
        responses = union_all(
            [*exchanges[:n_bucketed], corpus.route(union_all(exchanges[n_bucketed:]))]
        )
        totals = dict(
            shards.groupBy("size")
            .agg(array(*(F.sum(get("census", i)) for i in range(6))))
            .collect()
        )
        count_stats = [totals.get(size, [0] * 6) for size in range(1, order + 1)]
        return cls(
            shards if keep_shards else None,
            count_stats,
            n_shards,
            corpus,
            responses.filter(_IS_MESSAGE),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WordModel":
        return cls(
            spark.read.schema(_ROW_SCHEMA).parquet(f"{folder}/shards"),
            **read_json(spark, f"{folder}/model.json"),
        )

    def _kept_shards(self) -> DataFrame:
        if self.shards is None:
            raise ValueError(
                "Fit the model with keep_shards to save it or to score other texts."
            )
        return self.shards

    def save(self, folder: str) -> None:
        self._kept_shards().write.parquet(f"{folder}/shards")
        metadata = {"census": self.census, "n_shards": self.n_shards}
        write_json(self.shards.sparkSession, f"{folder}/model.json", metadata)

    def _look_up(self, texts: WordBlocks) -> DataFrame:
        order, responses = len(self.census), []

        def lookup_counts(messages: pa.Table) -> pa.Table:
            return _lookup_fingerprints(order, messages)

        for shard_range in Shards(0, self.n_shards, self.n_shards).turns(_MAX_TURNS):
            shards = self._kept_shards().filter(
                F.col("shard").between(shard_range.first, shard_range.end - 1)
            )
            inputs = texts.visit(partial(_ask, order, shard_range), _ROW_SCHEMA).union(
                shards
            )
            responses.append(
                texts.scratch.store(
                    inputs.groupBy("size", "shard").applyInArrow(
                        lookup_counts, _ROW_SCHEMA
                    )
                )
            )
        return union_all(responses)

    def log_perplexities(self, texts: WordBlocks, are_own: bool) -> DataFrame:
        """Return the mean ``ngram`` and ``unigram`` surprisal of the n-grams' last words for each ``text_key``.

        Set ``are_own`` if all the texts were in the training corpus, so that each n-gram is scored leave-one-out.
        """
        responses = self.answers if texts is self.corpus else self._look_up(texts)
        score_block = partial(_score, _Smoothing.of(self.census), are_own)
        scores = []
        for pass_index in range(
            n_passes := min(_estimate_num_shards(texts), _MAX_TURNS)
        ):
            in_pass = pmod(xxhash64("block"), lit(n_passes)) == pass_index
            blocks = replace(texts, rows=texts.rows.filter(in_pass))
            scores.append(
                materialize(
                    blocks.visit_with(
                        responses.filter(in_pass), score_block, _SCORE_SCHEMA
                    )
                )
            )
        return union_all(scores)

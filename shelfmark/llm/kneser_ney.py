"""An interpolated modified Kneser-Ney model, trained and applied by joining sharded counts.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Unigrams are interpolated with a uniform distribution over the vocabulary plus one
unknown word.

Weights are defined so that scoring is a sum. If p(g) is the probability of an n-gram's last word
and b(h) is the backoff weight of a history, the n-gram hw has the weight

    log p(hw) - log b(h) - log p(hw without its first word) + log b(hw).

The weights of a text's n-grams that are in the model telescope to its log probability, minus that
of the same number of unknown words. An inner join is therefore enough: unmatched n-grams add zero.

Keys and weights would be several times the size of the training text, so only packed counts are
stored, and tasks compute a partition's weights on demand. N-grams are partitioned by their last two
words, which co-locates them with their suffixes. Statistics that span partitions (the successors of
a history and the predecessors of a word) are aggregated with a shuffle.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length

from shelfmark.llm.arrays import unique_with_inverse, lengths_to_offsets, pack, unpack
from shelfmark.llm.batches import (
    Batches,
    map_partitions,
    map_text_batches,
    iter_sorted_groups,
)
from shelfmark.llm.block_counts import (
    FAN_OUT,
    exchange_counts,
    map_groups,
    read_multi_totals,
)
from shelfmark.llm.ngram_tries import Trie
from shelfmark.llm.tokens import END_HASH, WordStream, longer_keys
from shelfmark.workspace import with_shuffle_cleanup, scratch_scope, settle

# N-grams that repeat in the training text would skew the join, so up to this many of the most
# frequent are broadcast and looked up map-side. The rest of the model always goes through the join.
HOT_NGRAMS = 1 << 19
# A bitmap of 2 ** 27 bits filters out n-grams that can't be in the model. A very large model causes
# more false positives, which increases shuffle volume but doesn't affect scores.
PRESENCE_BITS = 27
# Target number of n-grams per order in a model partition, which has to fit in a task's memory.
PART_NGRAMS = 1_000_000
# Estimated size of a word and its separator, used to choose the number of partitions.
WORD_BYTES = 6
# A large model's partitions are counted and joined in this many waves. Each wave rereads the texts,
# and its shuffle files are deleted before the next, so more waves take longer but use less disk.
WAVES = 7
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class _PartitionLayout:
    """Assigns n-grams to partitions, and partitions to waves."""

    order: int
    waves: int
    wave_parts: int

    @property
    def parts(self) -> int:
        return self.waves * self.wave_parts

    def parts_of(self, wave: int) -> range:
        return range(wave * self.wave_parts, (wave + 1) * self.wave_parts)

    def in_wave(self, keys: np.ndarray, wave: int) -> np.ndarray:
        """Return the stream positions, excluding 0, whose unigram or bigram is in the wave."""
        low, high = (-((-n << 32) // self.waves) << 32 for n in (wave, wave + 1))
        return np.flatnonzero((keys[1:] >= low) & (keys[1:] <= high - 1)) + 1

    def by_part(self, pieces_df: DataFrame) -> Iterator[DataFrame]:
        """Yield each wave's pieces, repartitioned to one task per model partition."""
        for wave in range(self.waves):
            wave_df = pieces_df.filter(col("wave") == wave)
            yield wave_df.repartitionById(self.wave_parts, col("key").cast("int"))

    def owner(self, keys: np.ndarray) -> np.ndarray:
        """Return the partition ID of each unigram or bigram key."""
        return ((keys >> 32) * self.parts >> 32).view(np.int64)

    def shortened(self, keys: np.ndarray) -> np.ndarray:
        """Truncate to partition-local keys. Together with the partition ID, they keep 64 bits."""
        return keys & (1 << 65 - self.parts.bit_length()) - 1


@dataclass(frozen=True)
class _Smoothing:
    discounts: np.ndarray  # Indexed by n - 1, then by adjusted count capped at 3.
    total: int  # Sum of the adjusted unigram counts.
    unknown: float  # Unigram probability of an unknown word.


@dataclass(frozen=True)
class KneserNeyModel:
    layout: _PartitionLayout
    smoothing: _Smoothing
    size: int  # The number of n-grams.
    # Keyed by partition ID. Piece 0 holds the trie, and piece n the totals of n-word histories.
    pieces: DataFrame

    @property
    def order(self) -> int:
        return self.layout.order

    @property
    def unknown_weight(self) -> float:
        """The log10 probability of an unknown word without history."""
        return log10(self.smoothing.unknown)

    @property
    def ngrams(self) -> DataFrame:
        """Every n-gram's ``key``, ``count`` and ``weight``, recomputed on each read."""
        return reduce(DataFrame.union, _select_ngrams(self, np.flatnonzero))


def train(texts: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train a model on a non-null ``text`` column. Case is preserved, and no n-gram is pruned.

    Texts are split on ASCII whitespace and get one end token. If the input is empty, every token is
    the unknown word, with probability 1.
    """
    spark = texts.sparkSession
    outer_context = copy_context()
    with scratch_scope(spark):
        texts = settle(texts.select("text"))
        estimated_tokens = (
            texts.agg(F.sum(octet_length("text") / WORD_BYTES + 1)).first()[0] or 1
        )
        min_parts = ceil(estimated_tokens / PART_NGRAMS)
        cores = spark.sparkContext.defaultParallelism
        n_waves = min(min_parts, WAVES)
        layout = _PartitionLayout(
            order, n_waves, max(ceil(min_parts / n_waves), min(cores, FAN_OUT))
        )
        count_dfs = [
            outer_context.run(settle, _count_ngrams(texts, layout, wave))
            for wave in range(n_waves)
        ]
    wave_dfs = (df.withColumn("wave", lit(wave)) for wave, df in enumerate(count_dfs))
    tries_df = reduce(DataFrame.union, wave_dfs)

    pieces_df = tries_df.selectExpr("wave", "block AS key", "0 AS piece", "trie")
    sizes = tries_df.selectExpr(
        *(f"coalesce(sum(sizes[{n}]), 0)" for n in range(order))
    ).first()
    for n in range(1, order):
        # Multi-word histories are larger than the tries, so a large model shuffles half at a time.
        bits = int(n > 1 and n_waves > 1)
        for prefix in range(1 << bits):
            count_fn = partial(_history_counts, n, prefix, bits)
            n_entries = sizes[n - 1] + sizes[n] >> bits
            totals_df = exchange_counts(
                tries_df, count_fn, n_entries
            ).answers.selectExpr(
                f"int(block div {layout.wave_parts}) AS wave",
                "block AS key",
                f"{n} AS piece",
                f"{prefix << 32} + shard AS shard",
                "totals",
            )
            pieces_df = pieces_df.unionByName(totals_df, allowMissingColumns=True)
    return KneserNeyModel(layout, *_estimate_smoothing(pieces_df, layout), pieces_df)


def log_probabilities(texts: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``n_tokens`` and ``log10_prob`` per ``id``, given ``id`` (long) and ``text`` columns.

    Rows with the same id are summed. Neither column may be null. ``texts`` is read once per wave of
    the model, so it must be deterministic.
    """
    layout = model.layout
    lookups = _broadcast_lookups(model)
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(
        ceil(model.size / layout.waves / PART_NGRAMS),
        min(shuffle_partitions, 2 * layout.wave_parts),
    )

    def score_wave(wave: int) -> DataFrame:
        ddl = "key long, ids binary, sizes binary, keys binary, askers binary, hot_weights binary"
        requests_df = map_text_batches(
            texts, partial(_build_lookup_requests, lookups, layout, wave), ddl
        )
        combined_df = model.pieces.filter(col("wave") == wave).unionByName(
            requests_df.withColumn("piece", lit(layout.order)), allowMissingColumns=True
        )
        resolve_fn = partial(_resolve_lookup_requests, layout, model.smoothing)
        ddl = "id long, tokens long, gain double"
        return sum_by_id(
            _map_model_partitions(
                combined_df.repartition(n_tasks, "key"), layout.order, resolve_fn, ddl
            )
        )

    def sum_by_id(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(
            F.sum("tokens").alias("tokens"), F.sum("gain").alias("gain")
        )

    materialized_dfs = [settle(score_wave(wave)) for wave in range(1, layout.waves)]
    return sum_by_id(reduce(DataFrame.union, materialized_dfs, score_wave(0))).select(
        "id",
        col("tokens").alias("n_tokens"),
        (col("gain") + col("tokens") * model.unknown_weight).alias("log10_prob"),
    )


def discounts(counts_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts up to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    estimated = tuple(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS


def _count_ngrams(texts: DataFrame, layout: _PartitionLayout, wave: int) -> DataFrame:
    """Return ``block``, ``trie`` and per-order ``sizes`` for the wave's non-empty partitions."""
    part_ids = layout.parts_of(wave)
    merge_threshold = (layout.order + 1) * PART_NGRAMS

    def count_batch(docs: pa.RecordBatch) -> dict:
        stream = WordStream.hashed(docs["text"])
        tokens = stream.hashes
        bigrams = _bigram_keys(stream, layout)
        unigram_pos = layout.in_wave(tokens, wave)
        bigram_pos = layout.in_wave(bigrams, wave)
        part_indices = (
            _indices_by_partition(layout.owner(keys), part_ids)
            for keys in (tokens[unigram_pos], bigrams[bigram_pos])
        )
        tries = {
            part: Trie.of(
                tokens, unigram_pos[unigram_idx], bigram_pos[bigram_idx], layout.order
            ).packed()
            for part, unigram_idx, bigram_idx in zip(part_ids, *part_indices)
            if len(unigram_idx) or len(bigram_idx)
        }
        return {"block": list(tries), "trie": list(tries.values())}

    def merge_tries(part: int, batch: pa.RecordBatch) -> dict:
        buffer, n_pending = [], 0
        for packed in batch["trie"]:
            if (
                n_pending > merge_threshold
            ):  # The same n-grams may arrive from any number of batches.
                buffer, n_pending = [Trie.merge(buffer)], 0
            buffer.append(Trie.unpacked(packed.as_py()))
            n_pending += len(buffer[-1])
        trie = Trie.merge(buffer)
        return {
            "block": [part],
            "trie": [trie.packed()],
            "sizes": [list(map(len, trie.counts))],
        }

    ddl = "block long, trie array<binary>"
    partial_tries_df = map_text_batches(texts, count_batch, ddl)
    return map_groups(
        partial_tries_df,
        "block",
        len(part_ids),
        merge_tries,
        f"{ddl}, sizes array<long>",
    )


def _bigram_keys(stream: WordStream, layout: _PartitionLayout) -> np.ndarray:
    """Return the bigram key at each position of a hashed stream (empty for a unigram model)."""
    tokens = stream.hashes if layout.order > 1 else stream.hashes[:0]
    return longer_keys(np.roll(tokens, 1), tokens)


def _indices_by_partition(assignments: np.ndarray, part_ids: range) -> list[np.ndarray]:
    """Group the indices of ``assignments`` by partition ID, each group in ascending order."""
    local_ids = (assignments - part_ids.start).astype(np.min_scalar_type(len(part_ids)))
    bounds = lengths_to_offsets(np.bincount(local_ids, minlength=len(part_ids)))[1:-1]
    return np.split(np.argsort(local_ids, kind="stable"), bounds)


def _adjusted_counts(trie: Trie, n: int) -> np.ndarray:
    """Return each n-gram's continuation count: its number of distinct predecessors in the trie.

    Highest-order n-grams and those at the start of a document keep their raw count.
    """
    counts = trie.counts[n - 1]
    if n == len(trie.counts):
        return counts
    continuation_counts = np.bincount(trie.links[n - 1][0], minlength=len(counts))
    is_doc_start = n > 1 and (trie.hashes == END_HASH)[trie.links[n - 2][1]]
    return np.where(is_doc_start, counts, continuation_counts)


def _history_keys(trie: Trie, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct keys of n-grams and (n + 1)-gram histories, and both inverse indices."""
    if n == 1:
        return trie.hashes, [np.arange(len(trie.hashes)), trie.links[0][1]]
    return unique_with_inverse([trie.keys(n), trie.history_keys(n + 1)])


def _history_counts(
    n: int, prefix: int, bits: int, block: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and stats for a partition's n-word histories whose top ``bits`` equal ``prefix``.

    The stats are the numbers of successors with an adjusted count of 1, 2 and 3+, and the sum of
    the 3+ counts. Single-word histories also get their number of predecessors.
    """
    trie = Trie.unpacked(block["trie"])
    (keys, (_, history_idx)), adjusted = _history_keys(trie, n), _adjusted_counts(
        trie, n + 1
    )
    count_by_key = partial(np.bincount, minlength=len(keys))
    is_frequent = adjusted > 2
    stats = [
        count_by_key(history_idx[mask])
        for mask in (adjusted == 1, adjusted == 2, is_frequent)
    ]
    stats.append(
        count_by_key(history_idx[is_frequent], adjusted[is_frequent]).astype(np.int64)
    )
    if n == 1:
        stats.append(_adjusted_counts(trie, 1))
    has_prefix = keys >> 64 - bits == prefix
    return keys[has_prefix] << bits, np.stack([stat[has_prefix] for stat in stats])


@dataclass(frozen=True)
class _ModelPartition:
    trie: Trie
    # History stats summed across partitions, for each n below this partition's highest order.
    totals: list[np.ndarray]

    def adjusted(self, n: int) -> np.ndarray:
        return (
            self.totals[0][-1]
            if n == 1 and self.totals
            else _adjusted_counts(self.trie, n)
        )

    def weighted(
        self, smoothing: _Smoothing
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys, counts and weights of the partition's n-grams."""

        def apply_discount(n: int) -> np.ndarray:
            adjusted = self.adjusted(n)
            return adjusted - smoothing.discounts[n - 1][np.minimum(adjusted, 3)]

        p = apply_discount(1) / smoothing.total + smoothing.unknown
        factors = [p / smoothing.unknown]
        for n, (totals, (suffixes, _)) in enumerate(
            zip(self.totals, self.trie.links), start=1
        ):
            _, (ngram_idx, history_idx) = _history_keys(self.trie, n)
            total = totals[0] + 2 * totals[1] + totals[3]
            discount_mass = sum(
                map(np.multiply, smoothing.discounts[n][1:], totals[:3])
            )
            backoff = np.divide(
                discount_mass, total, out=np.ones(len(total)), where=total > 0
            )
            factors[-1] *= backoff[ngram_idx]
            backoff_prob = backoff[history_idx] * p[suffixes]
            p = apply_discount(n + 1) / total[history_idx] + backoff_prob
            factors.append(p / backoff_prob)
        keys = np.concatenate([self.trie.keys(n + 1) for n in range(len(factors))])
        counts = np.concatenate(self.trie.counts)
        in_partition = counts > 0
        return (
            keys[in_partition],
            counts[in_partition],
            np.log10(np.concatenate(factors)[in_partition]),
        )


def _map_model_partitions(
    partitioned_df: DataFrame,
    order: int,
    map_fn: Callable[[_ModelPartition | None, Batches], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` to each key's model partition (or None) and requests (piece ``order``)."""

    def process_partition(batches: Batches) -> Iterator[dict]:
        for _, pieces in iter_sorted_groups(batches, "key"):
            part, requests = None, iter(())
            for n, piece_batches in iter_sorted_groups(pieces, "piece"):
                if n == order:
                    requests = piece_batches
                    break
                piece = pa.Table.from_batches(piece_batches)
                if n == 0:
                    part = _ModelPartition(Trie.unpacked(piece["trie"][0].as_py()), [])
                else:
                    part.totals.append(read_multi_totals(piece, 5 if n == 1 else 4))
            yield from map_fn(part, requests)

    return map_partitions(
        partitioned_df.sortWithinPartitions("key", "piece"), process_partition, ddl
    )


def _estimate_smoothing(
    pieces_df: DataFrame, layout: _PartitionLayout
) -> tuple[_Smoothing, int]:
    """Return the global smoothing parameters and the total number of n-grams."""

    def build_histograms(part: _ModelPartition, _: Batches) -> Iterator[dict]:
        for n, counts in enumerate(part.trie.counts, start=1):
            adjusted, n_ngrams = np.unique_counts(part.adjusted(n)[counts > 0])
            yield {
                "n": np.full(len(adjusted), n),
                "adjusted": adjusted,
                "holders": n_ngrams,
            }

    histograms = [Counter() for _ in range(layout.order)]
    total = 0
    for wave_df in layout.by_part(pieces_df):
        histogram_df = (
            _map_model_partitions(
                wave_df,
                layout.order,
                build_histograms,
                "n long, adjusted long, holders long",
            )
            .groupBy("n", expr("least(adjusted, 5)"))
            .agg(F.sum("holders"), expr("sum(holders * adjusted)"))
        )
        for n, capped_count, n_ngrams, adjusted_sum in with_shuffle_cleanup(
            histogram_df
        ).collect():
            histograms[n - 1][capped_count] += n_ngrams
            total += adjusted_sum if n == 1 else 0
    discount_table = np.array([(0, *discounts(histogram)) for histogram in histograms])
    vocab_size = histograms[0].total()
    discount_mass = sum(
        discount_table[0, min(capped_count, 3)] * n_ngrams
        for capped_count, n_ngrams in histograms[0].items()
    )
    unknown_prob = (
        float(discount_mass / total / (vocab_size + 1)) if vocab_size else 1.0
    )
    return _Smoothing(discount_table, total, unknown_prob), sum(
        map(Counter.total, histograms)
    )


def _select_ngrams(
    model: KneserNeyModel, select_fn: Callable[[np.ndarray], np.ndarray]
) -> list[DataFrame]:
    """Return, per wave, the n-grams that ``select_fn`` selects given each partition's counts."""
    smoothing = model.smoothing

    def select_rows(part: _ModelPartition, _: Batches) -> Iterator[dict]:
        keys, counts, weights = part.weighted(smoothing)
        idx = select_fn(counts)
        yield {
            "key": keys[idx].view(np.int64),
            "count": counts[idx],
            "weight": weights[idx],
        }

    wave_dfs = model.layout.by_part(model.pieces)
    ddl = "key long, count long, weight double"
    return [
        _map_model_partitions(wave_df, model.order, select_rows, ddl)
        for wave_df in wave_dfs
    ]


class _Weights(NamedTuple):
    keys: np.ndarray  # In ascending order.
    weights: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray) -> "_Weights":
        sort_idx = np.argsort(keys)
        return cls(keys[sort_idx], weights[sort_idx])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return each key's weight or ``default``. Cache locality makes sorted keys fastest."""
        if not len(self.keys):
            return np.full(len(keys), default)
        idx = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[idx] == keys, self.weights[idx], default)


def _broadcast_lookups(model: KneserNeyModel) -> Broadcast:
    """Broadcast a tuple of the presence bitmap, the hot keys and their weights.

    Its size is independent of the model's, and one copy per executor is shared by all waves.
    """
    spark = model.pieces.sparkSession
    limit_per_part = ceil(2 * HOT_NGRAMS / model.layout.parts)

    def select_most_frequent(counts: np.ndarray) -> np.ndarray:
        repeated_idx = np.flatnonzero(counts > 1)
        return repeated_idx[np.argsort(-counts[repeated_idx])[:limit_per_part]]

    with scratch_scope(spark):
        candidates_df = reduce(
            DataFrame.union, map(settle, _select_ngrams(model, select_most_frequent))
        )
        hot_ngrams = (
            _most_frequent_ngrams(candidates_df).select("key", "weight").toArrow()
        )
    keys = hot_ngrams["key"].to_numpy().view(np.uint64)
    weights = hot_ngrams["weight"].to_numpy()
    return spark.sparkContext.broadcast(
        (_build_presence_bitmap(model), *_Weights.of(keys, weights))
    )


def _most_frequent_ngrams(ngrams_df: DataFrame) -> DataFrame:
    """Return up to ``HOT_NGRAMS`` top repeated n-grams. A small count histogram avoids a sort."""
    capacity = HOT_NGRAMS
    repeated_df = ngrams_df.filter("count > 1")
    for count, n_ngrams in sorted(
        repeated_df.groupBy("count").count().collect(), reverse=True
    ):
        if n_ngrams > capacity:
            return ngrams_df.filter(col("count") > count)
        capacity -= n_ngrams
    return repeated_df


def _build_presence_bitmap(model: KneserNeyModel) -> np.ndarray:
    """Build a single-hash Bloom filter of the model's n-grams, one row of bytes per partition."""
    order = model.order
    width = ceil(2**PRESENCE_BITS / 8 / model.layout.parts)

    def build_bitmap_rows(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for part, packed in zip(batch["key"].to_pylist(), batch["trie"]):
                trie = Trie.unpacked(packed.as_py())
                bits = np.zeros(8 * width, bool)
                for n in range(order):
                    bits[_presence_bit(trie.keys(n + 1)[trie.counts[n] > 0], width)] = (
                        True
                    )
                yield {
                    "key": [part],
                    "bits": [np.packbits(bits, bitorder="little").tobytes()],
                }

    bitmap = np.zeros((model.layout.parts, width), np.uint8)
    tries_df = model.pieces.filter("piece = 0").select("key", "trie")
    for part, bits in map_partitions(
        tries_df, build_bitmap_rows, "key long, bits binary"
    ).collect():
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap


def _presence_bit(keys: np.ndarray, width: int) -> np.ndarray:
    return ((keys & 0xFFFFFFFF) * (8 * width) >> 32).view(np.int64)


def _might_contain(
    bitmap: np.ndarray, part_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    bit_idx = _presence_bit(keys, width := bitmap.shape[1])
    byte_values = bitmap.ravel()[part_ids * width + (bit_idx >> 3)]
    return (byte_values >> (bit_idx.astype(np.uint8) & 7) & 1).view(bool)


def _iter_candidate_ngrams(
    bitmap: np.ndarray, layout: _PartitionLayout, wave: int, stream: WordStream
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n, yield positions, partitions and keys of the wave's n-grams set in the bitmap."""
    tokens = stream.hashes
    bigrams = _bigram_keys(stream, layout)

    def get_parts_and_keys(
        n: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = reduce(
            longer_keys, (tokens[positions - offset] for offset in reversed(range(n)))
        )
        return layout.owner(keys if n <= 2 else bigrams[positions]), keys

    for n in range(1, layout.order + 1):
        # An n-gram can only be in the model if its (n - 1)-word prefix and suffix are too.
        if n <= 2:
            positions = layout.in_wave(tokens if n == 1 else bigrams, wave)
        if n == 2:
            positions = positions[
                _might_contain(bitmap, *get_parts_and_keys(1, positions))
            ]
        if n >= 2:
            positions = positions[
                _might_contain(bitmap, *get_parts_and_keys(n - 1, positions - 1))
            ]
        part_ids, keys = get_parts_and_keys(n, positions)
        match_idx = np.flatnonzero(_might_contain(bitmap, part_ids, keys))
        positions = positions[match_idx]
        yield positions, part_ids[match_idx], keys[match_idx]


def _build_lookup_requests(
    lookups: Broadcast, layout: _PartitionLayout, wave: int, docs: pa.RecordBatch
) -> dict:
    """Build a request per partition of the wave, with the distinct ``keys`` that need the join.

    ``askers`` holds indices into ``ids``, and ``sizes`` gives the number of them for each key. One
    extra row passes the map-side results through the join: each text's ``hot_weights`` and, in
    ``sizes``, its token count. Tokens are only counted in the first wave.
    """
    stream = WordStream.hashed(docs["text"])
    ids = docs["id"].to_numpy().astype("<i8")
    part_ids, (bitmap, *hot_ngrams) = layout.parts_of(wave), lookups.value
    positions, assignments, keys = map(
        np.concatenate, zip(*_iter_candidate_ngrams(bitmap, layout, wave, stream))
    )
    doc_idx = stream.documents()[positions]
    sort_idx = np.argsort(keys)
    weights = _Weights(*hot_ngrams).get(keys[sort_idx], np.nan)
    is_hot = ~np.isnan(weights)
    hot_weights = (
        np.bincount(doc_idx[sort_idx[is_hot]], weights[is_hot], len(ids))
        .astype("<f8")
        .tobytes()
    )
    token_counts = pack(stream.lengths * (wave == 0))
    cold_idx = sort_idx[~is_hot]

    requests = [
        (
            part_ids[ids[0] % len(part_ids)],
            ids.tobytes(),
            token_counts,
            None,
            None,
            hot_weights,
        )
    ]
    for part, part_indices in zip(
        part_ids, _indices_by_partition(assignments[cold_idx], part_ids)
    ):
        if len(idx := cold_idx[part_indices]):
            idx = idx[np.argsort(layout.shortened(keys[idx]), kind="stable")]
            local_keys = layout.shortened(keys[idx])
            run_starts = np.flatnonzero(np.append(True, np.diff(local_keys) > 0))
            key_deltas = np.diff(local_keys[run_starts], prepend=np.uint64(0))
            has_lookup = np.bincount(doc_idx[idx], minlength=len(ids)) > 0
            payload = (
                np.diff(run_starts, append=len(idx)),
                key_deltas,
                np.cumsum(has_lookup)[doc_idx[idx]] - 1,
            )
            requests.append(
                (part, ids[has_lookup].tobytes(), *map(pack, payload), None)
            )
    return dict(
        zip(("key", "ids", "sizes", "keys", "askers", "hot_weights"), zip(*requests))
    )


def _resolve_lookup_requests(
    layout: _PartitionLayout,
    smoothing: _Smoothing,
    part: _ModelPartition | None,
    asked: Batches,
) -> Iterator[dict]:
    """Look up the n-gram weights for each request and sum them per text."""
    keys, _, weights = part.weighted(smoothing) if part else np.empty((3, 0), np.uint64)
    weight_table = _Weights.of(layout.shortened(keys), weights)

    def resolve_request(request: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(request["ids"], "<i8")
        sizes = unpack(request["sizes"]).view(np.int64)
        if request["keys"] is None:
            return ids, sizes, np.frombuffer(request["hot_weights"], "<f8")
        ngram_weights = np.repeat(
            weight_table.get(np.cumsum(unpack(request["keys"])), 0.0), sizes
        )
        return (
            ids,
            np.zeros_like(ids),
            np.bincount(unpack(request["askers"]).view(np.int64), ngram_weights),
        )

    for batch in asked:
        responses = [
            resolve_request(*batch.slice(i, 1).to_pylist()) for i in range(len(batch))
        ]
        yield dict(zip(("id", "tokens", "gain"), map(np.concatenate, zip(*responses))))

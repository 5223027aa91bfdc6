"""Exact token counts, with large documents distributed across the cluster as overlapping chunks.

Tokens near the ends of a chunk may be wrong because context is missing. Adjacent chunks are
therefore spliced at a common token (same id and offset) after which the tokenizer guarantees a
stable splice (see :mod:`shelfmark.llm.pieces`).

If there is no such token, as in a long run of one character, the overlap at that boundary is
widened and only its two chunks are re-encoded. Once an overlap exceeds the chunk size, the chunks
it covers are merged. Counts are always exact, and a long span is encoded whole only when necessary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from shelfmark.distributed.tasks import map_rows
from shelfmark.llm.batches import apply_text_udf, text_or_empty
from shelfmark.llm.frames import MAX_BROADCAST_ROWS
from shelfmark.llm.pieces import ChunkableTokenizer, is_lead_byte
from shelfmark.workspace import materialize, materialize_with_count

# Target number of bytes of chunked text to encode per task.
TASK_BYTES = 8 << 20

_SPAN = ["start", "head_stop", "tail_start", "stop"]
_CHUNK = ["row", *_SPAN]
_ENCODED = """row long, start long, head_stop long, tail_start long, stop long,
              n_tokens long, head array<long>, tail array<long>"""


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and overlap settings.

    Texts are split every ``chunk_bytes``, and both chunks extend ``reach`` bytes past the boundary.
    If they can't be spliced, each retry multiplies that distance by ``growth``.
    """

    chunk_bytes: int = 16_384
    reach: int = 32
    growth: int = 16

    def __post_init__(self):
        if not 0 < 2 * self.reach <= self.chunk_bytes or self.growth < 2:
            raise ValueError(
                "An overlap must fit in a chunk, and must grow when it is widened."
            )


def count_tokens(
    docs: DataFrame,
    tokenizer: ChunkableTokenizer,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (chunks spliced) for each row.

    The count equals that of encoding the whole text at once without BOS or EOS tokens, whatever its
    length. Null and empty texts have no tokens. Ids may be null or duplicated, and duplicate rows
    each get their own result. Empty input gives an empty result, and other columns are ignored.

    Texts that fit in one chunk are counted map-side, so only longer texts are shuffled.
    """

    def count_batch(texts: pa.Array) -> list[int]:
        return list(map(tokenizer.count, texts.cast(pa.large_binary()).to_pylist()))

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = col("n_bytes") > chunking.chunk_bytes
    short_counts = texts.filter(~is_long).select(
        "doc_id",
        "n_bytes",
        apply_text_udf(count_batch, "long", "text").alias("n_tokens"),
        lit(1).cast("long").alias("n_chunks"),
    )
    long_texts, n_long = materialize_with_count(
        texts.filter(is_long).withColumn("row", monotonically_increasing_id())
    )
    long_counts = _iter_merged_counts(long_texts, tokenizer, chunking) if n_long else []
    return reduce(DataFrame.unionByName, long_counts, short_counts)


def _iter_merged_counts(
    texts: DataFrame, tokenizer: ChunkableTokenizer, chunking: ChunkingConfig
) -> Iterator[DataFrame]:
    """Yield counts for fully spliced texts, retrying the rest with increasingly wide overlaps."""
    chunk_bytes = chunking.chunk_bytes
    reach = chunking.reach
    # A chunk is identified by its end boundary, ``at``. The last is at or past the end of the text.
    boundaries = texts.selectExpr(
        "* EXCEPT (text)",
        f"explode(sequence({chunk_bytes}, n_bytes + {chunk_bytes - 1}, {chunk_bytes})) AS at",
        f"{reach} AS reach",
    )
    encoded = texts.sparkSession.createDataFrame([], _ENCODED).limit(0)
    while True:
        chunks = _with_overlap_offsets(boundaries)
        newly_encoded = _encode(
            texts, chunks.join(encoded, _CHUNK, "left_anti"), tokenizer
        )
        encoded = encoded.union(materialize(newly_encoded))
        spliced = materialize(_merge_chunk_counts(chunks.join(encoded, _CHUNK)))
        yield (
            spliced.filter("all_hold")
            .groupBy("row", "doc_id", "n_bytes")
            .agg(F.sum("share").alias("n_tokens"), count("*").alias("n_chunks"))
            .drop("row")
        )
        if (unresolved := spliced.filter("NOT all_hold")).isEmpty():
            return
        reach *= chunking.growth
        boundaries = _widen_overlaps(unresolved, reach, chunk_bytes).select(
            *boundaries.columns
        )


def _with_overlap_offsets(boundaries: DataFrame) -> DataFrame:
    """Add each chunk's overlaps: ``start`` to ``head_stop``, and ``tail_start`` to ``stop``."""
    chunk_window = Window.partitionBy("row").orderBy("at")
    return boundaries.selectExpr(
        "*", "at - reach AS tail_start", "at + reach AS stop"
    ).withColumns(
        {
            "start": lag("tail_start", default=0).over(chunk_window),
            "head_stop": lag("stop", default=0).over(chunk_window),
        }
    )


def _encode(
    texts: DataFrame, chunks: DataFrame, tokenizer: ChunkableTokenizer
) -> DataFrame:
    """Slice texts into chunks, then repartition and encode them, keeping the overlap tokens."""
    length = least("stop", "n_bytes") - col("start")
    n_chunks, n_bytes = chunks.agg(count("*"), coalesce(F.sum(length), lit(0))).first()
    spans = chunks.groupBy("row").agg(collect_list(struct(*_SPAN)).alias("spans"))
    slice_expr = "substr(bytes, span.start + 1, least(span.stop, n_bytes) - span.start)"
    chunk_texts = (
        texts.join(broadcast(spans) if n_chunks <= MAX_BROADCAST_ROWS else spans, "row")
        # Bytes can be sliced without counting characters. The generator casts each text only once.
        .selectExpr("row", "n_bytes", "spans", "explode(array(binary(text))) AS bytes")
        .selectExpr(
            "row",
            f"inline(transform(spans, span -> struct(span, {slice_expr} AS text)))",
        )
        .select("row", "span.*", "text")
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(parallelism, n_chunks), n_bytes // TASK_BYTES + 1)
    repartitioned = chunk_texts.repartition(n_partitions, "row", "start")
    return map_rows(
        repartitioned, lambda chunk: [_encode_chunk(chunk, tokenizer)], _ENCODED
    )


def _encode_chunk(chunk: dict, tokenizer: ChunkableTokenizer) -> dict:
    """Return a chunk's token count and overlap tokens, packing each offset and id into an integer.

    ``head`` skips the first token, which may include a leading space added by the model. Tokens
    that are not valid splice points are replaced with sentinel values that never match.
    """
    text = chunk.pop("text")
    skipped_bytes = next(
        (n for n, byte in enumerate(text[:4]) if is_lead_byte(byte)), 0
    )
    text = text.decode(errors="ignore").encode()
    ids, end_offsets = tokenizer.encode_with_ends(text)
    can_splice = tokenizer.may_splice(text, end_offsets)
    end_offsets += chunk["start"] + skipped_bytes
    packed_tokens = end_offsets * tokenizer.n_ids + ids
    head = np.where(can_splice, packed_tokens, -1)[end_offsets <= chunk["head_stop"]][
        1:
    ]
    tail = np.where(can_splice, packed_tokens, -2)[end_offsets > chunk["tail_start"]]
    return chunk | {"n_tokens": len(ids), "head": head.tolist(), "tail": tail.tolist()}


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``share`` of its text's token count, or null if its splice fails.

    The share is its token count up to the common token, minus the next chunk's count up to there.
    """
    text_window = Window.partitionBy("row")
    return (
        chunks.withColumn("next_head", lead("head").over(text_window.orderBy("at")))
        .withColumn("common", array_min(array_intersect("tail", "next_head")))
        .selectExpr(
            "* EXCEPT (head, tail, next_head)",
            """if(at >= n_bytes, n_tokens,
                  n_tokens - size(tail) + array_position(tail, common)
                      - (1 + array_position(next_head, common))) AS share""",
        )
        .withColumn("all_hold", bool_and(isnotnull("share")).over(text_window))
    )


def _widen_overlaps(spliced: DataFrame, reach: int, chunk_bytes: int) -> DataFrame:
    """Set a new ``reach`` for failed splices, or merge nearby chunks if overlaps would collide."""
    splice_failed = isnull("share")
    if 2 * reach <= chunk_bytes:
        return spliced.withColumn(
            "reach", when(splice_failed, reach).otherwise(col("reach"))
        )
    region_window = Window.partitionBy("row", expr(f"at DIV {2 * reach}"))
    flagged = spliced.withColumn(
        "swallowed", bool_or(splice_failed).over(region_window)
    )
    return flagged.filter("at >= n_bytes OR NOT swallowed")

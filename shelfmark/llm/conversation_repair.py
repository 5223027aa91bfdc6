"""Repair the structure of chat transcripts using minimum-cost edits.

Spark sorts the turns and detects faults. The decoder in :mod:`shelfmark.llm.turn_grammar` receives
a one-letter code per turn and Spark applies the resulting edits, so the text stays in the JVM.

Conversations are processed in size-bounded *parts*, and nearly all fit in one. The parts of a
longer conversation are decoded in parallel: each part computes a state-to-state transition cost
matrix, a pass over these small matrices selects the boundary states, and each part is then decoded
between its entry and exit states. The edits match an unsplit decode, including tie-breaking.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfmark.distributed.digests import concat_digest
from shelfmark.distributed.joins import skew_join
from shelfmark.distributed.ordering import add_previous_value, add_running_total
from shelfmark.distributed.tasks import map_partitions
from shelfmark.llm.batches import text_or_empty
from shelfmark.llm.expressions import total
from shelfmark.llm.frames import join_lookup
from shelfmark.llm.turn_grammar import (
    DELETE,
    VALID_ROLE_PAIRS,
    OTHER_ROLE,
    ROLE_INITIALS,
    START,
    UNUSABLE,
    EditCosts,
    TurnGrammar,
)
from shelfmark.workspace import materialize, materialize_with_count

# A part ends at the turn that brings it to this size. Each turn adds ``TURN_BYTES`` of overhead.
PART_BYTES, TURN_BYTES = 1 << 20, 128

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"

_PART_KEYS = ["key", "part"]
_EDITS_SCHEMA = "array<struct<edit: string, cost: long, row: int, role: string>>"
_TRANSITION_COSTS_SCHEMA = "array<array<long>>"
_STATES_SCHEMA = "key struct<conv_id: long>, part long, entry int, exit int"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Compute repair edits for conversations given as (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per ``conv_id`` and ``part``, with ``is_whole`` (true if it is the only part)
    and the ordered ``edits``. Each edit has a one-letter ``edit`` code (Keep, Rerole, Delete,
    Insert), a ``cost``, and the resulting ``role`` and ``text``. Edits other than inserts also
    describe the input row: its ``turn``, the number of missing turns before it (``gap``), whether
    the role transition is ``illegal``, and its first ``fault``. A fault is ``blank``, ``duplicate``
    (same role and text as an earlier row), or ``truncated`` (no sentence-ending punctuation).
    Blank and duplicate rows are always deleted.

    Roles are identified by their first letter. Rows are ordered by turn (nulls first), role, then
    text. A null role or text is treated as empty, and rows with a null id form one conversation.
    Repeated rows count as duplicates. Texts are compared in full, regardless of length. Empty input
    produces an empty result, and extra columns are ignored regardless of their names.
    """
    grammar = TurnGrammar(costs)
    df = turns.select(
        _key().alias("key"),
        col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    sizes = df.groupBy("key").agg(F.sum(_turn_size_bytes()).alias("bytes"))
    oversized_keys, n_oversized = materialize_with_count(
        sizes.where(col("bytes") > part_bytes).select("key")
    )
    parts = _build_single_parts(
        join_lookup(df, oversized_keys, "key", "left_anti") if n_oversized else df
    )
    if n_oversized:
        oversized_df = join_lookup(df, oversized_keys, "key", "left_semi")
        parts = parts.unionByName(
            _build_linked_parts(_assign_parts(oversized_df, part_bytes), grammar)
        )
    decode_udf = _memoized_part_udf(
        lambda *args: list(grammar.edits(*args)), _EDITS_SCHEMA
    )
    return parts.withColumn("edits", decode_udf("codes", "entry", "exit")).select(
        "key.conv_id",
        "part",
        "is_whole",
        transform("edits", _resolve_edit).alias("edits"),
    )


def get_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired conversations in the input format, with turns renumbered from 0."""
    parts = materialize(
        repairs.select("conv_id", "part", _non_delete_edits().alias("turns"))
    )
    with_running_total = add_running_total(
        parts.withColumn("key", _key()), ["key"], ["part"], size("turns"), "so_far"
    )
    return with_running_total.selectExpr(
        "conv_id",
        "so_far - size(turns) AS first",
        "posexplode(turns) AS (number, kept)",
    ).selectExpr("conv_id", "first + number AS turn", "kept.role", "kept.text")


def build_repair_report(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with fault counts, repair cost and a digest of the result.

    ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal`` and ``cost`` are totals; ``gaps``
    is null if it overflows a long. ``audit`` concatenates the edit codes, and ``repaired_sha256``
    hashes the repaired ``role:text`` lines. SHA-256 is sequential, so the parts of a long
    conversation are streamed through a single task for hashing.

    Every ``conv_id`` in ``expected`` is also reported, as an empty conversation if it has no turns.
    """

    def count_edits(predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter("edits", predicate))

    def count_faults(fault: str) -> Column:
        return count_edits(lambda edit: edit["fault"] == fault).alias(fault)

    lines = transform(
        _non_delete_edits(), lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    transcript = array_join(lines, "\n")
    sum_type = "decimal(38, 0)"
    gaps = aggregate(
        array_compact("edits.gap"),
        lit(0).cast(sum_type),
        lambda acc, gap: (acc + gap).cast(sum_type),
    )
    keyed = repairs.withColumn("key", _key())
    part_stats = keyed.select(
        "key",
        gaps.alias("gaps"),
        *map(count_faults, FAULTS),
        count_edits(lambda edit: edit["illegal"]).alias("illegal"),
        total(col("edits.cost")).alias("cost"),
        struct("part", array_join("edits.edit", "").alias("letters")).alias("audit"),
        when(col("is_whole"), sha2(transcript, 256)).alias("whole_digest"),
    )
    if expected is not None:
        expected_keys = expected.select(_key().alias("key")).distinct()
        part_stats = part_stats.unionByName(
            expected_keys, allowMissingColumns=True
        ).fillna(0)
    totals = part_stats.groupBy("key").agg(
        F.sum("gaps").try_cast("long").alias("gaps"),
        *(F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")),
        expr("array_join(sort_array(collect_list(audit)).letters, '') AS audit"),
        F.max("whole_digest").alias("whole_digest"),
    )
    part_texts = keyed.where("NOT is_whole").select(
        *_PART_KEYS, transcript.alias("piece")
    )
    digests = concat_digest(
        part_texts.where("piece != ''"), ["key"], ["part"], "piece", b"\n"
    )
    return totals.join(digests, "key", "left").selectExpr(
        "key.conv_id",
        "* EXCEPT (key, whole_digest, digest)",
        "coalesce(whole_digest, digest, sha2('', 256)) AS repaired_sha256",
    )


def _key() -> Column:
    """Wrap ``conv_id`` in a struct as a null-safe join key: nulls inside structs compare equal."""
    return struct(col("conv_id").cast("long").alias("conv_id"))


def _turn_size_bytes() -> Column:
    return octet_length("text").cast("long") + octet_length("role") + TURN_BYTES


def _non_delete_edits() -> Column:
    return F.filter("edits", lambda edit: edit["edit"] != DELETE)


def _role_initial(turn: Column) -> Column:
    return substring(turn["role"], 1, 1)


def _collect_turns(df: DataFrame, *part_keys: str) -> DataFrame:
    """Aggregate to one row per part, with its sorted ``turns`` and their decoder ``codes``."""
    dedup_window = Window.partitionBy(*part_keys, "role", "text").orderBy("turn")
    fault = (
        when(~col("text").rlike(NON_WHITESPACE_PATTERN), BLANK)
        .when(col("in_earlier_part") | (col("copy") > 1), DUPLICATE)
        .when(~col("text").rlike(SENTENCE_END_PATTERN), TRUNCATED)
    )

    def encode_turn(turn: Column) -> Column:
        role_code = when(
            _role_initial(turn).isin(*ROLE_INITIALS), _role_initial(turn)
        ).otherwise(OTHER_ROLE)
        code_if_valid = when(turn["fault"].isNull(), role_code)
        return code_if_valid.when(
            turn["fault"] == TRUNCATED, upper(role_code)
        ).otherwise(UNUSABLE)

    turn_struct = struct("turn", "role", "text", "copy", fault.alias("fault"))
    return (
        df.repartition(*part_keys)
        .withColumn("copy", row_number().over(dedup_window))
        .groupBy(*part_keys)
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
        .withColumn("codes", array_join(transform("turns", encode_turn), ""))
    )


def _build_single_parts(df: DataFrame) -> DataFrame:
    return _collect_turns(
        df.withColumn("in_earlier_part", lit(False)), "key"
    ).selectExpr(
        "*",
        "bigint(0) AS part",
        "CAST(NULL AS struct<turn: long, role: string>) AS previous",
        f"{START} AS entry",
        "int(NULL) AS exit",
        "true AS is_whole",
    )


def _assign_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each row to a ``part`` and flag rows whose role and text occur in an earlier part."""
    # A unique tiebreaker lets the sort spread identical rows across tasks.
    with_ids = materialize(df.withColumn("number", monotonically_increasing_id()))
    sort_cols = ["turn", "role", "text", "number"]
    with_parts = materialize(
        add_running_total(
            with_ids, ["key"], sort_cols, _turn_size_bytes(), "so_far", split=True
        )
        .withColumn("before", col("so_far") - _turn_size_bytes())
        .selectExpr(*with_ids.columns, f"before DIV {part_bytes} AS part")
        .withColumn("text_digest", sha2("text", 256))
    )
    dedup_keys = ["key", "role", "text_digest"]
    first_parts = with_parts.groupBy(*dedup_keys).agg(F.min("part").alias("first_part"))
    in_earlier_part = col("part") > col("first_part")
    return skew_join(with_parts, first_parts, dedup_keys).withColumn(
        "in_earlier_part", in_earlier_part
    )


def _build_linked_parts(df: DataFrame, grammar: TurnGrammar) -> DataFrame:
    """Build the parts of long conversations, with entry/exit states and the ``previous`` turn."""
    transition_costs_udf = _memoized_part_udf(
        grammar.crossings, _TRANSITION_COSTS_SCHEMA
    )
    parts = materialize(
        _collect_turns(df, *_PART_KEYS)
        .withColumn("crossings", transition_costs_udf("codes"))
        .withColumn("last", element_at("turns", -1).dropFields("text", "copy", "fault"))
    )

    def resolve_boundary_states(summaries: Iterable[dict]) -> Iterator[dict]:
        for key, group in groupby(summaries, itemgetter("key")):
            for part, entry_state, exit_state in grammar.route(
                map(itemgetter("part", "crossings"), group)
            ):
                yield {
                    "key": key,
                    "part": part,
                    "entry": entry_state,
                    "exit": exit_state,
                }

    sorted_parts = (
        parts.select(*_PART_KEYS, "crossings")
        .repartition("key")
        .sortWithinPartitions(*_PART_KEYS)
    )
    states = map_partitions(sorted_parts, resolve_boundary_states, _STATES_SCHEMA)
    last_turns = parts.select(*_PART_KEYS, "last")
    previous_turns = add_previous_value(
        last_turns, ["key"], ["part"], col("last"), "previous"
    )
    boundaries = materialize(states.join(previous_turns.drop("last"), _PART_KEYS))
    return (
        parts.drop("crossings", "last")
        .join(boundaries, _PART_KEYS)
        .withColumn("is_whole", lit(False))
    )


def _memoized_part_udf(func: Callable, ddl: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF for narrow columns, memoizing results within each batch."""
    result_type = to_arrow_type(DataType.fromDDL(ddl))

    def process_batch(*columns: pa.Array) -> pa.Array:
        arguments = (column.to_pylist() for column in columns)
        return pa.array(list(map(cache(func), *arguments)), result_type)

    return arrow_udf(process_batch, ddl)


def _resolve_edit(edit: Column) -> Column:
    """Enrich a decoded edit with the fields of the turn it refers to."""
    turn = get("turns", edit["row"])
    previous_in_part = get("turns", edit["row"] - 1)
    previous = when(edit["row"] == 0, col("previous")).otherwise(
        struct(
            previous_in_part["turn"].alias("turn"),
            previous_in_part["role"].alias("role"),
        )
    )
    turn_delta = turn["turn"].cast("decimal(20, 0)") - previous["turn"]
    role_pair = concat(_role_initial(previous), _role_initial(turn))
    has_input_row = edit["row"].isNotNull()
    return struct(
        edit["edit"].alias("edit"),
        edit["cost"].alias("cost"),
        coalesce(edit["role"], turn["role"]).alias("role"),
        text_or_empty(turn["text"]).alias("text"),
        turn["turn"].alias("turn"),
        when(has_input_row, greatest(turn_delta - 1, lit(0))).alias("gap"),
        when(
            has_input_row, coalesce(~role_pair.isin(*VALID_ROLE_PAIRS), lit(False))
        ).alias("illegal"),
        turn["fault"].alias("fault"),
    )

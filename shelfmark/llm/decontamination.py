"""Finding benchmark items in a corpus, also where their numbers, names and units were changed.

Both sides are reduced to templates, in which each such value is a typed slot: "Mia buys 3 kg" and
"Omar buys 12 litres" are both "<name> buys <number> <unit>". Hashes of template windows are joined.
Windows that agree on where the item begins form an alignment, which counts only if it fills the
item's slots consistently. All of it is SQL functions.

A text has up to three templates: with all slots; without those for names, which a copy in capitals
or in Title Case doesn't show; and without any, for items that are little else but figures.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    flatten,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfmark.distributed.joins import skew_join
from shelfmark.llm.batches import text_or_empty
from shelfmark.llm.expressions import ALL_STOP_WORDS, indexes
from shelfmark.llm.frames import (
    broadcast_if_small,
    document_key,
    join_lookup,
    filter_by_document_keys,
)
from shelfmark.workspace import materialize

NUMBER, UNIT, NAME = SLOTS = (1, 2, 3)

# A token is a number, a run of letters, or a sign that stands for a unit. The rest is ignored.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,:/][0-9]++)*+|[%$€£¥°]"
CAPITALISED_PATTERN = r"^\p{Lu}\p{Ll}"

NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, speed, temperature and money.
UNITS = (
    """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    centimeter centimeters centimetre centimetres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres gallon gallons cup cups pint pints
    ms sec second seconds min minute minutes hr hour hours day days week weeks month months year
    years mph kph ° degree degrees celsius fahrenheit kelvin % percent
    $ € £ ¥ dollar dollars cent cents euro euros yen""".split()
)
# Words that often open a sentence of a question, and are no names for having a capital.
SENTENCE_STARTERS = """he she they we you his her their there then if when while after before how what which
    who why where each every all some but so now find compute calculate given suppose let""".split()


@dataclass(frozen=True)
class MatchConfig:
    """When a document contains an item.

    It does if consistent alignments with one template cover ``min_coverage`` of the item's own
    tokens, or one of them covers ``min_passage``. They are found through windows of ``window``
    tokens, or of the whole item if it is shorter. A window with slots needs ``min_words`` other
    tokens, as any table of figures would match it otherwise. For the same reason, an item of fewer
    than ``min_words`` tokens must be the whole document.

    A window that over ``max_sharing`` different items have, such as an instruction, is no evidence,
    and its tokens aren't the item's own. A template that has only such windows needs all of its
    least shared ones, and then stands for the first of the items that have it.
    """

    window: int = 8
    min_words: int = 3
    min_coverage: float = 0.7
    min_passage: int = 13
    max_sharing: int = 3


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """A row for each document and each item (``item_id``, ``text``) of the benchmark that it has.

    The columns are the document's ``key`` and ``doc_id``, ``item_id``, ``coverage`` (the share of
    its own tokens found) and ``reparameterised`` (some slot has another value). Case and
    punctuation don't matter. Slots are consistent if a value that the item repeats is replaced by
    the same value each time, and different names stay different.

    Null and empty texts match nothing. A text of any length is searched whole, in memory that
    doesn't grow with its matches. Repeated rows count once, other columns are ignored, and an empty
    table on either side gives an empty result.
    """
    alignments = (
        _matching_windows(
            docs, materialize(_build_evidence_windows(benchmark, matching)), matching
        )
        .groupBy("key", "pattern", "shift")
        .agg(
            collect_list("window").alias("windows")
        )  # At most one for each token of the item.
        .select(
            "key",
            "pattern",
            array_distinct(flatten("windows.places")).alias("places"),
            array_distinct(flatten("windows.slots")).alias("slots"),
        )
        .filter(_slots_are_consistent(col("slots")))
    )
    changed = exists("slots", lambda slot: slot["was"] != slot["now"])
    places = alignments.select(
        "key",
        "pattern",
        "places",
        size("places").alias("passage"),
        changed.alias("changed"),
    ).withColumn("place", explode("places"))
    enough = f"coverage >= {matching.min_coverage} OR passage >= {matching.min_passage}"
    return (
        places.groupBy("key", "pattern")
        .agg(
            (size(collect_set("place")) / col("pattern.own_tokens")).alias("coverage"),
            F.max("passage").alias("passage"),
            bool_or("changed").alias("changed"),
        )
        .filter(f"if(pattern.is_shared, coverage = 1, {enough})")
        .groupBy("key", "pattern.item")
        .agg(expr("max(struct(coverage, NOT changed AS is_verbatim)) AS best"))
        .selectExpr(
            "key",
            "key.doc_id",
            "item.item_id",
            "best.coverage",
            "NOT best.is_verbatim AS reparameterised",
        )
    )


def flag_documents(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per input row: ``doc_id``, ``contaminated``, ``n_items`` and the best covered leak.

    Of equally covered items a verbatim one is named, then the highest id. A clean row has a
    ``coverage`` of 0.
    """
    best = expr(
        "max(struct(coverage, NOT reparameterised, item_id, reparameterised)) AS best"
    )
    leaks = (
        find_leaks(docs, benchmark, matching)
        .groupBy("key")
        .agg(count("*").alias("n"), best)
    )
    return (
        docs.select(document_key().alias("key"))
        .join(broadcast_if_small(materialize(leaks)), "key", "left")
        .selectExpr(
            "key.doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows that contain no item of the benchmark, with all their columns."""
    leaked = find_leaks(docs, benchmark, matching).select("key").distinct()
    return filter_by_document_keys(docs, materialize(leaked), "left_anti")


def _build_templates(rows: DataFrame, key: Column) -> DataFrame:
    """A row for each distinct ``template`` of a text, beside the ``values`` of its tokens.

    A value is the hash of a token in lower case. A template has a slot in place of some of them.
    """

    def slot(token: Column, word: Column) -> Column:
        is_plain = (token == word) | word.isin(*ALL_STOP_WORDS, *SENTENCE_STARTERS)
        return (
            when(word.between("0", ":") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(~is_plain & token.rlike(CAPITALISED_PATTERN), NAME)
            .otherwise(xxhash64(word))
        )

    def unless_name(code: Column, value: Column) -> Column:
        return when(code == NAME, value).otherwise(code)

    tokens = regexp_extract_all(text_or_empty("text"), lit(TOKEN_PATTERN), 0)
    templates = array("slotted", zip_with("slotted", "values", unless_name), "values")
    return (
        rows.select(key.alias("key"), tokens.alias("tokens"))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .select(
            "key",
            transform("words", lambda word: xxhash64(word)).alias("values"),
            zip_with("tokens", "words", slot).alias("slotted"),
        )
        .select("key", "values", explode(array_distinct(templates)).alias("template"))
    )


def _item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Every usable window of the items' templates, with the ``places`` and slots that it covers."""
    slots = """filter(transform(codes, (kind, n) -> struct(kind, n AS offset, values[n] AS was)),
                      slot -> slot.kind != slot.was)"""
    return (
        _build_templates(benchmark, col("item_id"))
        .selectExpr(
            "*",
            "struct(key AS item_id, xxhash64(values) AS wording, size(values) AS tokens) AS item",
            "xxhash64(template) AS shape",
            f"least(size(template), {matching.window}) AS width",
        )
        .withColumn("item_start", explode(indexes(size("template") - col("width") + 1)))
        .selectExpr(
            "* EXCEPT (key, template, values)",
            # The generator keeps the whole item from being copied for each of its windows.
            """inline(array(struct(slice(template, item_start + 1, width) AS codes,
                                   slice(values, item_start + 1, width) AS values)))""",
        )
        .selectExpr(
            "* EXCEPT (codes, values)", "xxhash64(codes) AS hash", f"{slots} AS slots"
        )
        .filter(
            f"width > 0 AND width - size(slots) >= least(width, {matching.min_words})"
        )
        .distinct()
        .withColumn("places", expr("sequence(item_start, item_start + width - 1)"))
    )


def _build_evidence_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """The windows that speak for a ``pattern``, which is one template of one item."""
    windows = materialize(_item_windows(benchmark, matching))
    sharing = windows.groupBy("hash").agg(
        count_distinct("item.wording").alias("sharing")
    )
    tolerated = f"greatest(least_sharing, {matching.max_sharing})"
    patterns = (
        skew_join(windows, sharing, "hash")
        .groupBy("item", "shape")
        .agg(
            expr(
                "collect_list(struct(hash, width, item_start, places, slots, sharing)) AS all"
            ),
            F.min("sharing").alias("least_sharing"),
        )
        .selectExpr(
            "item",
            "shape",
            f"least_sharing > {matching.max_sharing} AS is_shared",
            f"filter(all, window -> window.sharing <= {tolerated}) AS windows",
            f"""array_except(sequence(0, item.tokens - 1),
                             flatten(filter(all, window -> window.sharing > {tolerated}).places))
                AS own""",
        )
        .groupBy("shape", expr("if(is_shared, NULL, item)"))
        .agg(expr("min_by(struct(item, is_shared, windows, own), item) AS first"))
        .select("shape", "first.*")
        .withColumn("covered", array_distinct(flatten("windows.places")))
        .withColumn("own", expr("if(arrays_overlap(own, covered), own, covered)"))
    )

    def own_places(window: Column) -> Column:
        places = F.filter(window["places"], lambda place: array_contains("own", place))
        return window.withField("places", places)

    pattern = struct("item", "shape", "is_shared", size("own").alias("own_tokens"))
    own = patterns.select(
        pattern.alias("pattern"), transform("windows", own_places).alias("all")
    )
    return own.select("pattern", inline("all"))


def _matching_windows(
    docs: DataFrame, evidence: DataFrame, matching: MatchConfig
) -> DataFrame:
    """For each match of two windows, the item's ``places`` that it covers and its filled slots.

    The corpus meets only the distinct hashes. What is known about them is joined to the few hits.
    """
    widths = [width for (width,) in evidence.select("width").distinct().collect()]
    windows = (
        _build_templates(docs, document_key())
        .withColumn("width", explode(lit(widths or [matching.window])))
        .withColumn("start", explode(indexes(size("template") - col("width") + 1)))
        .selectExpr(
            "key",
            "start",
            "xxhash64(slice(template, start + 1, width)) AS hash",
            "slice(values, start + 1, width) AS found",
            "size(values) AS tokens",
        )
    )
    hashes = materialize(evidence.select("hash").distinct())
    hits = materialize(join_lookup(windows, hashes, "hash").distinct())
    slots = "transform(slots, slot -> struct(slot.kind, slot.was, found[slot.offset] AS now))"
    return (
        skew_join(hits, evidence, "hash")
        .filter(f"width >= {matching.min_words} OR width = tokens")
        .selectExpr(
            "key",
            "pattern",
            "start - item_start AS shift",
            f"struct(places, {slots} AS slots) AS window",
        )
    )


def _slots_are_consistent(slots: Column) -> Column:
    """Whether distinct slots give each old value one new one, and no two names the same."""

    def all_differ(kind: int, side: str) -> Column:
        values = F.filter(slots, lambda slot: slot["kind"] == kind)[side]
        return size(array_distinct(values)) == size(values)

    return reduce(
        and_, (all_differ(kind, "was") for kind in SLOTS), all_differ(NAME, "now")
    )

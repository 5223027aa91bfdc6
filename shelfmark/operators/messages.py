"""Parse, count and cluster log messages from validator and importer output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    length,
    max_by,
    posexplode,
    regexp_replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from shelfmark.distributed.joins import skew_join
from shelfmark.functions.labels import IMPORT, VALIDATION, is_success
from shelfmark.functions.text import lines, strip
from shelfmark.workspace import materialize

# The tools format log lines as "LEVEL: path: message", with one of these levels.
LOG_LEVELS = ("INFO", "WARNING", "ERROR")
SEPARATOR = ": "

# Matches the variable parts of a message: quoted values and words containing a digit.
VARIABLE_PATTERN = r"""(?<!\w)'[^']*'|"[^"]*"|(?<!\S)[^\s\d]*+\d\S*"""
PLACEHOLDER = "#"

# A word is also treated as a variable when at least MIN_VARIANTS templates, each at least
# MIN_WORDS long, differ only at that position.
MIN_VARIANTS = 3
MIN_WORDS = 4


def parse_output_lines(outcomes: DataFrame) -> DataFrame:
    """Parse tool output into one row per ``line``.

    Unstructured lines have null ``log_level``, ``path`` and ``message``.
    """
    exploded = outcomes.select(
        "*", posexplode(lines("tool_output")).alias("line_no", "line")
    )
    level = substring_index("line", SEPARATOR, 1)
    level_and_path = substring_index("line", SEPARATOR, 2)
    is_structured = level.isin(*LOG_LEVELS) & (level_and_path != col("line"))
    fields = {
        "log_level": level,
        "path": _strip_prefix(level, level_and_path),
        "message": _strip_prefix(level_and_path, col("line")),
    }
    parsed_columns = {
        name: when(is_structured, field) for name, field in fields.items()
    }
    return exploded.withColumns(parsed_columns).drop("tool_output")


def _strip_prefix(prefix: Column, text: Column) -> Column:
    """Remove ``prefix`` and the following separator from the start of ``text``."""
    return substr(text, length(prefix) + len(SEPARATOR) + 1)


def count_messages(outcomes: DataFrame) -> DataFrame:
    """Count lines, versions and paths by kind, log level and message, with numbers masked."""
    template = regexp_replace("message", "[0-9]+", PLACEHOLDER).alias("template")
    return (
        parse_output_lines(outcomes)
        .filter("log_level IS NOT NULL")
        .groupBy("kind", "log_level", template)
        .agg(
            expr("count(*) AS line_count"),
            expr("count(DISTINCT study_version_id) AS version_count"),
            expr("count(DISTINCT path) AS path_count"),
        )
    )


def failure_causes(outcomes: DataFrame) -> DataFrame:
    """Cluster failed runs by their primary message, assigning one ``cause`` to each.

    Messages are normalized to templates by masking values and then merging templates that differ
    in one word. Runs with no usable message are grouped by exit code.
    """
    is_failure = col("kind").isin(VALIDATION, IMPORT) & ~is_success(col("status_code"))
    failed_runs = outcomes.filter(is_failure)
    templates = materialize(_select_primary_templates(failed_runs))
    causes = _merge_templates(templates.select("template").distinct())
    run_causes = skew_join(templates, causes, "template").select(
        "kind", "id", "example", "cause"
    )
    classified = materialize(
        failed_runs.join(run_causes, ["kind", "id"], "left").selectExpr(
            "kind",
            "id AS outcome_id",
            "study_version_id",
            "status_code",
            "example",
            """coalesce(cause, 'no message, exit code ' || ifnull(string(status_code), 'missing'))
               AS cause""",
        )
    )
    cause_counts = classified.groupBy("cause").agg(
        expr("count(*) AS cause_failures"),
        expr("count(DISTINCT study_version_id) AS cause_versions"),
    )
    return skew_join(classified, cause_counts, "cause").selectExpr(
        *classified.columns,
        "xxhash64(cause) AS cause_id",
        "cause_failures",
        "cause_versions"
    )


def _select_primary_templates(failed_runs: DataFrame) -> DataFrame:
    """Select each run's top template by priority (error, unstructured, warning), then by count."""
    messages = (
        parse_output_lines(failed_runs)
        .filter("log_level IS DISTINCT FROM 'INFO'")
        .withColumn("said", strip(coalesce("message", "line")))
        .filter("said != ''")
    )
    weight = expr(
        "CASE log_level WHEN 'ERROR' THEN 3 WHEN 'WARNING' THEN 1 ELSE 2 END AS weight"
    )
    template = regexp_replace("said", VARIABLE_PATTERN, PLACEHOLDER).alias("template")
    template_with_example = expr("struct(template, first.line AS example)")
    rank = expr("struct(weight, repeats, -first.line_no)")
    return (
        messages.groupBy("kind", "id", weight, template)
        .agg(expr("count(*) AS repeats"), expr("min(struct(line_no, line)) AS first"))
        .groupBy("kind", "id")
        .agg(max_by(template_with_example, rank).alias("main"))
        .select("kind", "id", "main.*")
    )


def _merge_templates(templates: DataFrame) -> DataFrame:
    """Map each distinct ``template`` to a ``cause`` by masking at most one more word.

    Templates that differ at only one position share the same hash of their remaining words, so
    grouping finds them without pairwise comparison.
    """
    word_positions = (
        templates.selectExpr("template", "split(template, ' ') AS words")
        .filter(size("words") >= MIN_WORDS)
        .selectExpr(
            "xxhash64(template) AS name",
            "transform(words, (w, i) -> xxhash64(w, i)) AS hashes",
        )
        .selectExpr("*", "aggregate(hashes, 0L, (a, b) -> a ^ b) AS whole")
        .selectExpr("name", "whole", "posexplode(hashes) AS (position, word)")
        .selectExpr("name", "position", "whole ^ word AS rest")
    )
    variants = (
        word_positions.groupBy("position", "rest")
        .count()
        .filter(col("count") >= MIN_VARIANTS)
    )
    mask_positions = (
        skew_join(word_positions, variants, ["position", "rest"])
        .groupBy("name")
        .agg(expr("max_by(position, struct(count, position)) AS position"))
    )
    masked_words = transform(
        split("template", " "),
        lambda word, position: when(position == col("position"), PLACEHOLDER).otherwise(
            word
        ),
    )
    joined = templates.join(mask_positions, expr("name = xxhash64(template)"), "left")
    return joined.select("template", array_join(masked_words, " ").alias("cause"))

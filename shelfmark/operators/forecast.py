"""Predict which versions will fail to import, since every attempt unloads the working version."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    log1p,
    max_by,
    regexp_count,
    when,
)

from shelfmark.distributed.joins import skew_join
from shelfmark.functions.labels import IMPORT, VALIDATION, is_success
from shelfmark.functions.paths import is_access_path, is_meta_path
from shelfmark.operators.loading import get_latest_results, filter_by_kind
from shelfmark.workspace import materialize

# Hold out one in this many studies. Splitting by study avoids leakage between similar versions.
HOLD_OUT_EVERY = 5

# Pseudo-count used to smooth a rare exit code's failure rate towards the overall rate.
PRIOR_EXAMPLES = 2
REGULARISATION = 0.005

FEATURES = (
    "failed_share",
    "log_validations",
    "log_errors",
    "log_warnings",
    "log_files",
    "meta_share",
    "access_share",
)


def build_version_examples(
    versions: DataFrame, outcomes: DataFrame, version_files: DataFrame
) -> DataFrame:
    """Build the features, label and dataset split for each validated version.

    Features only use what is known before an import: validation results and the file list.
    """
    validation_features = (
        filter_by_kind(outcomes, VALIDATION)
        .groupBy("study_version_id")
        .agg(
            expr("coalesce(string(max_by(status_code, id)), 'none') AS last_code"),
            avg((~is_success(col("status_code"))).cast("int")).alias("failed_share"),
            expr("log(count(*)) AS log_validations"),
            log1p(_count_latest_run_messages("ERROR")).alias("log_errors"),
            log1p(_count_latest_run_messages("WARNING")).alias("log_warnings"),
        )
    )
    file_features = version_files.groupBy("study_version_id").agg(
        expr("log1p(count(*)) AS log_files"),
        avg(is_meta_path("file_path").cast("int")).alias("meta_share"),
        avg(is_access_path("file_path").cast("int")).alias("access_share"),
    )
    imports = get_latest_results(outcomes, IMPORT)
    labels = imports.selectExpr("study_version_id", "NOT success AS failed")
    split = (
        when(isnull("failed"), "unlabelled")
        .when(col("study_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    return (
        versions.selectExpr("id AS study_version_id", "study_id")
        .join(validation_features, "study_version_id")
        .join(file_features, "study_version_id", "left")
        .join(labels, "study_version_id", "left")
        .fillna(0.0, list(FEATURES))
        .withColumn("split", split)
    )


def _count_latest_run_messages(level: str) -> Column:
    return max_by(regexp_count("tool_output", lit(f"(?m)^{level}: ")), "id")


def predict_failures(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and add ``failure_probability`` to all rows."""
    examples = materialize(examples)
    training = examples.filter("split = 'train'")
    training_count, failure_count = training.selectExpr(
        "count(*)", "count_if(failed)"
    ).first()
    overall_rate = (failure_count + 1) / (training_count + 2)
    if failure_count in (0, training_count):
        return examples.withColumn("failure_probability", lit(overall_rate))

    smoothed_rate = (count_if("failed") + PRIOR_EXAMPLES * overall_rate) / (
        count("*") + PRIOR_EXAMPLES
    )
    code_rates = training.groupBy("last_code").agg(smoothed_rate.alias("code_rate"))
    encoded = (
        skew_join(examples, code_rates, "last_code", "left")
        .fillna({"code_rate": overall_rate})
        .selectExpr(
            "*",
            "log(code_rate / (1 - code_rate)) AS code_odds",
            "double(failed) AS label",
        )
    )
    assembler = VectorAssembler(
        inputCols=["code_odds", *FEATURES], outputCol="features"
    )
    vectors = assembler.transform(encoded)
    regression = LogisticRegression(regParam=REGULARISATION, tol=1e-4)
    model = regression.fit(vectors.filter("split = 'train'"))
    return model.transform(vectors).select(
        *examples.columns,
        vector_to_array("probability")[1].alias("failure_probability"),
    )

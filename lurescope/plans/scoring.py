"""Batch scoring jobs. The model bundle is loaded from `model_dir`, defaulting to `data_dir`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import materialize, new_scratch_path
from lurescope.functions.text import decode_message
from lurescope.models.meta import META_INPUTS
from lurescope.operators.cascade import (
    Cascade,
    predict_messages,
    score_mail,
    with_explanations,
    with_meta_inputs,
    with_url_score,
)
from lurescope.operators.features import with_clean_text, with_rule_codes
from lurescope.operators.relational import deduplicate_per_message
from lurescope.sources import store
from lurescope.sources.bundle import load_cascade, load_forest, load_text_model
from lurescope.sources.datasets import has_extension
from lurescope.sources.folders import list_folder, with_content
from lurescope.sources.tables import read_mail, read_word_lists
from lurescope.sources.upserts import ChangeLogTable

log = logging.getLogger(__name__)

EVIDENCE_TERMS = 5
FOLDER_VERDICT_SCHEMA = (
    "file_name string, first_run int, last_run int, n_chars int, verdict string, "
    "risk_score double, stage1_score double, reasons array<string>, digest binary"
)


def score_inbox(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the inbox and write a table of each message's verdict, risk (0-100) and reasons."""
    cascade = load_cascade(spark, data_dir, model_dir)
    predictions = with_explanations(
        predict_messages(read_mail(spark, data_dir, "inbox"), cascade)
    )
    published_df = store.publish(
        predictions, output or new_scratch_path(spark, "predictions")
    )
    return published_df.drop("explanations")


def _score_files(files: DataFrame, cascade: Cascade) -> DataFrame:
    emails = files.withColumn("content", decode_message(F.col("content")))
    return score_mail(emails.withColumn("n_chars", F.length("content")), cascade).drop(
        "exit_stage"
    )


def score_message_files(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score each landed .txt file as one email, regardless of encoding, and write it as JSON."""
    cascade = load_cascade(spark, data_dir, model_dir)
    files = read_mail(spark, data_dir, "landed_files").where(has_extension(".txt"))
    predictions = materialize(_score_files(files, cascade))
    with store.new_version(
        spark, output or new_scratch_path(spark, "file-predictions")
    ) as version_dir:
        with_explanations(predictions).write.json(version_dir)
    return predictions


def sync_folder_verdicts(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    output: str,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the files in `folder` that are new or have changed content, and upsert their verdicts.

    Deleted or unreadable files keep their last verdict. Each run records its file counts.
    """
    cascade = load_cascade(spark, data_dir, model_dir)
    table = ChangeLogTable(spark, output, FOLDER_VERDICT_SCHEMA, ["file_name"])
    run_id = table.note().get("run", 0) + 1
    content_digest = F.unhex(F.sha2("content", 256))
    current_df = with_content(list_folder(spark, folder), folder)
    current_df = current_df.select("file_name", "length", content_digest.alias("now"))
    stored_df = table.read().select("file_name", "first_run", "digest")
    file_states = materialize(current_df.join(stored_df, "file_name", "left"))

    needs_scoring = F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("digest"))
    pending_df = with_content(
        file_states.where(needs_scoring).select("file_name", "length", "first_run"),
        folder,
    )
    files = pending_df.where("content IS NOT NULL").select(
        "file_name",
        F.coalesce("first_run", F.lit(run_id)).alias("first_run"),
        F.lit(run_id).alias("last_run"),
        content_digest.alias("digest"),
        "content",
    )
    counts = file_states.agg(
        F.count("*").alias("n_found"),
        F.count_if(needs_scoring).alias("n_scored"),
        F.count_if(F.col("now") == F.col("digest")).alias("n_unchanged"),
        F.count_if(F.col("now").isNull()).alias("n_unreadable"),
    ).first()
    table.upsert(_score_files(files, cascade), run=run_id, **counts.asDict())
    log.info("Run %d over %s: %s", run_id, folder, counts.asDict())
    return table.read().drop("digest")


def stage1_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the text model probability and in-vocabulary term count for each message."""
    model = load_text_model(
        spark, model_dir or data_dir, read_word_lists(spark, data_dir)
    )
    cleaned_df = with_clean_text(read_mail(spark, data_dir, "inbox"))
    return deduplicate_per_message(
        model.score(cleaned_df).select("message_id", "n_known", "probability")
    )


def text_score_evidence(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    size: int = EVIDENCE_TERMS,
) -> DataFrame:
    """Return the terms contributing most, positively or negatively, to each message's text score."""
    model = load_text_model(
        spark, model_dir or data_dir, read_word_lists(spark, data_dir)
    )
    cleaned_df = with_clean_text(read_mail(spark, data_dir, "inbox"))
    evidence_df = cleaned_df.select(
        "message_id", model.evidence("text", size).alias("terms")
    )
    return deduplicate_per_message(evidence_df).select("message_id", F.inline("terms"))


def url_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the URL model probability for each message, or 0 if it has no links."""
    forest = load_forest(spark, model_dir or data_dir)
    word_lists = read_word_lists(spark, data_dir)
    scored_df = with_url_score(read_mail(spark, data_dir, "inbox"), forest, word_lists)
    return deduplicate_per_message(
        scored_df.select("message_id", "has_url", "url_score")
    )


def _inbox_inputs(spark: SparkSession, data_dir: str, cascade: Cascade) -> DataFrame:
    inbox = read_mail(spark, data_dir, "inbox")
    return with_meta_inputs(inbox, cascade.text, cascade.forest, cascade.lists)


def meta_feature_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the meta model's twelve input features for each message."""
    features_df = _inbox_inputs(
        spark, data_dir, load_cascade(spark, data_dir, model_dir)
    )
    columns = [
        F.get("inputs", index).alias(name) for index, name in enumerate(META_INPUTS)
    ]
    return deduplicate_per_message(features_df.select("message_id", *columns))


def meta_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the meta model probability for each message, ignoring the cascade's early exits."""
    cascade = load_cascade(spark, data_dir, model_dir)
    features_df = _inbox_inputs(spark, data_dir, cascade)
    probability = cascade.meta.probability(F.col("inputs"))
    return deduplicate_per_message(
        features_df.select("message_id", probability.alias("probability"))
    )


def explanation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explanation rules triggered by each message. No model is required."""
    inbox = read_mail(spark, data_dir, "inbox")
    word_lists = read_word_lists(spark, data_dir)
    return deduplicate_per_message(
        with_rule_codes(inbox, word_lists).select("message_id", "codes")
    )

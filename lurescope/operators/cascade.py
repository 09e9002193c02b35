"""Score emails through the model cascade in a single pass, in batch or streaming mode.

Emails exit early if guard checks find too little text to classify, or if the text model scores them
as clearly legitimate. Only the rest go through URL and context analysis and the meta-model.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions import verdicts
from lurescope.functions.expressions import let, cache_expression
from lurescope.functions.urls import has_url
from lurescope.models.forest import Forest
from lurescope.models.meta import MetaModel, meta_inputs
from lurescope.models.text import TextModel
from lurescope.operators.features import (
    with_all_features,
    with_clean_text,
    with_url_features,
)
from lurescope.operators.relational import compute_once, deduplicate_per_message
from lurescope.word_lists import WordLists

GUARD_STAGES = ("empty", "too_short")


@dataclass(frozen=True)
class Cascade:
    """The models and word lists needed for scoring, loaded once per job."""

    lists: WordLists
    text: TextModel
    forest: Forest
    meta: MetaModel


def guard_stage(text: Column) -> Column:
    """Return 'empty' or 'too_short' if the cleaned text cannot be classified, otherwise null."""
    has_min_words = text.rlike(rf"\A(?:[^ ]++ ){{{verdicts.MIN_WORDS - 1}}}")
    return F.when(text == "", "empty").when(
        ~(has_min_words | has_url(text)), "too_short"
    )


def _with_screening_score(mail_df: DataFrame, model: TextModel) -> DataFrame:
    """Add the cleaned `text`, its `stage1` probability and the resulting `exit_stage`."""
    scored_df = model.score(with_clean_text(mail_df), "stage1").drop("n_known")
    stage_by_score = F.when(
        F.col("stage1") < verdicts.EARLY_EXIT_THRESHOLD, "shortcut"
    ).otherwise("full")
    return scored_df.withColumn(
        "exit_stage", F.coalesce(guard_stage(F.col("text")), stage_by_score)
    )


def with_url_score(
    mail_df: DataFrame, forest: Forest, word_lists: WordLists
) -> DataFrame:
    """Add `has_url` and the forest's `url_score` to raw emails."""
    url_features = F.col("links")
    features_df = with_url_features(with_clean_text(mail_df), word_lists)
    return features_df.withColumns(
        {"has_url": url_features["has_url"], "url_score": forest.score(url_features)}
    )


def _with_inputs(features_df: DataFrame, forest: Forest) -> DataFrame:
    inputs = meta_inputs(
        F.col("stage1"), forest.score(F.col("links")), F.col("context")
    )
    return features_df.withColumn("inputs", inputs)


def with_meta_inputs(
    mail_df: DataFrame, text_model: TextModel, forest: Forest, word_lists: WordLists
) -> DataFrame:
    """Add `inputs`, the meta-model's twelve features, to every row, with no early exits."""
    return _with_inputs(
        with_all_features(_with_screening_score(mail_df, text_model), word_lists),
        forest,
    )


@cache_expression
def _prediction_columns() -> dict[str, Column]:
    """Build the prediction columns from the features, `exit_stage`, `stage1` and `meta_score`."""
    stage = F.col("exit_stage")
    url_features = F.col("links")
    meta_score = F.col("meta_score")
    is_full = stage == "full"
    stage1 = F.when(stage.isin(*GUARD_STAGES), 0.0).otherwise(F.col("stage1"))
    risk = F.when(is_full, meta_score).otherwise(stage1)
    fallback = F.array(verdicts.fallback_code(url_features, meta_score))
    reason_codes = let(
        verdicts.rule_codes(url_features, F.col("context")),
        lambda codes: F.when(F.size(codes) > 0, codes).otherwise(fallback),
    )
    early_exit_reason = F.when(stage == "shortcut", "D4").otherwise(F.upper(stage))
    verdict = F.when(stage == "too_short", verdicts.UNDECIDED).otherwise(
        verdicts.risk_to_verdict(risk)
    )
    return {
        "verdict": verdict,
        "risk_score": verdicts.to_percent(risk),
        "stage1_score": verdicts.to_percent(stage1),
        "reasons": F.when(is_full, reason_codes).otherwise(F.array(early_exit_reason)),
    }


def _predict(
    mail_df: DataFrame,
    cascade: Cascade,
    goes_on: Column,
    extra: Sequence[str] = (),
    drop_repeats: bool = False,
) -> DataFrame:
    """Compute predictions, running the later stages only for rows where `goes_on` is true.

    Other rows pass through those stages with empty text. This skips the work without splitting
    the DataFrame, which would scan the input and run the first stage twice.

    A task holds one Python worker per Python step. Deduplicating before the forest places it after
    that shuffle, where it reuses a worker released by the text-processing steps.
    """
    passthrough_cols = [name for name in mail_df.columns if name != "content"]
    temp_names = {
        name: name if name == "message_id" else f"_own_{name}"
        for name in passthrough_cols
    }
    masked_cols = {
        name: F.when(goes_on, F.col(name)).otherwise("") for name in ("content", "text")
    }
    screened_df = _with_screening_score(
        mail_df.withColumnsRenamed(temp_names), cascade.text
    ).withColumns(masked_cols)
    features_df = with_all_features(screened_df, cascade.lists).drop(*masked_cols)
    if drop_repeats:
        features_df = deduplicate_per_message(features_df)
    meta_score = F.when(goes_on, cascade.meta.probability(F.col("inputs")))
    scored_df = _with_inputs(features_df, cascade.forest).withColumn(
        "meta_score", meta_score
    )
    restored_cols = [
        F.col(temp_name).alias(name) for name, temp_name in temp_names.items()
    ]
    return compute_once(scored_df, **_prediction_columns()).select(
        *restored_cols, "exit_stage", *_prediction_columns(), *extra
    )


def score_mail(
    mail_df: DataFrame, cascade: Cascade, drop_repeats: bool = False
) -> DataFrame:
    """Replace `content` with exit_stage, verdict, risk_score, stage1_score and reasons.

    If `drop_repeats` is set, deduplicate to one prediction per `message_id`.
    """
    return _predict(
        mail_df, cascade, F.col("exit_stage") == "full", drop_repeats=drop_repeats
    )


def score_mail_with_meta_score(mail_df: DataFrame, cascade: Cascade) -> DataFrame:
    """Score like `score_mail`, and add `meta_score` for every email, including early exits."""
    return _predict(mail_df, cascade, goes_on=F.lit(True), extra=["meta_score"])


def predict_messages(
    inbox_df: DataFrame, cascade: Cascade, *passthrough_cols: str
) -> DataFrame:
    """Return one prediction per message, retaining the inbox columns in `passthrough_cols`."""
    return score_mail(
        inbox_df.select("message_id", *passthrough_cols, "content"),
        cascade,
        drop_repeats=True,
    )


def with_explanations(predictions_df: DataFrame) -> DataFrame:
    """Add the model name and human-readable reasons for consumers of stored predictions."""
    return predictions_df.withColumns(
        {
            "model": F.lit(verdicts.MODEL_NAME),
            "explanations": verdicts.get_reason_messages("reasons"),
        }
    )

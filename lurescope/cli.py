"""Command-line interface: `python -m lurescope <job> --data-dir <table directory> [options]`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lurescope.cluster import build_session, new_scratch_path, create_local_df
from lurescope.errors import JobError
from lurescope.operators.cascade import score_mail, with_explanations
from lurescope.operators.corpus import DEFAULT_RULES, ReadingRules
from lurescope.plans import (
    installs,
    links,
    releases,
    rollout,
    scoring,
    streams,
    supplements,
)
from lurescope.plans.catalog import JOBS
from lurescope.plans.retraining import STAGES, RetrainingPipeline
from lurescope.plans.stages.workspace import Workspace
from lurescope.sources import store
from lurescope.sources.bundle import load_cascade
from lurescope.sources.folders import read_collections, read_folder
from lurescope.sources.starter_lists import load_starter_word_lists
from lurescope.sources.tables import create_table

MAX_DISPLAY_ROWS = 20

# argparse settings for each job or command parameter.
OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "model_dir": {"help": "folder of the model bundle; by default that of the tables"},
    "corpus_dir": {
        "help": "output of build-corpus; by default the corpus among the tables"
    },
    "output": {
        "help": "where the job writes; by default a new folder in spark.checkpoint.dir"
    },
    "every": {"help": "keep polling at this interval, such as '1 minute'"},
    "files_per_batch": {
        "type": int,
        "help": "most files that one batch of a stream takes",
    },
    "suffix_dir": {"help": "folder into which suffix rules were imported"},
    "source": {"help": "file or folder to import"},
    "lists_source": {"help": "file or folder of word lists to import"},
    "watch_words": {
        "nargs": "+",
        "metavar": "WORD",
        "help": "words that decorate a brand",
    },
    "max_per_pattern": {
        "type": int,
        "help": "examples for rows of equal features; default all",
    },
    "seed": {"type": int},
    "size": {"type": int},
    "threshold": {"type": float, "help": "least probability that counts as phishing"},
    "n_english": {"type": int, "help": "number of English notices; 0 for none"},
    "n_french": {"type": int, "help": "number of French notices; 0 for none"},
    "bank_share": {"type": float, "help": "chance that an English notice is a bank's"},
    "quotas": {"type": json.loads, "help": "JSON object of branch and quota"},
    "switched_off": {
        "nargs": "*",
        "metavar": "BRANCH",
        "help": "supplement branches to leave out",
    },
    "rules": {
        "type": lambda text: ReadingRules(**json.loads(text)),
        "help": "JSON object with any of max_length, without_headers and own_labels",
    },
    "stages": {"nargs": "+", "choices": STAGES},
    "paths": {"nargs": "+", "help": "CSV files or folders, the most trusted first"},
    "folder": {"help": "folder of files"},
    "text": {"help": "subject and body of the mail"},
}


def init_word_lists(spark: SparkSession, data_dir: str) -> None:
    """Create the word_lists table from the starter lists."""
    create_table(load_starter_word_lists(spark), data_dir, "word_lists")


def init_supplements(spark: SparkSession, data_dir: str) -> None:
    """Create the extra_emails table from the notice templates."""
    notices_df = supplements.fill_notice_templates(spark, data_dir)
    create_table(supplements.as_extra_emails(notices_df), data_dir, "extra_emails")


def import_collections(
    spark: SparkSession, data_dir: str, paths: Sequence[str]
) -> None:
    """Create the raw_emails table from labelled CSV collections."""
    create_table(read_collections(spark, paths), data_dir, "raw_emails")


def import_folder(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Create the landed_files table from a folder of datasets and message files."""
    create_table(read_folder(spark, folder), data_dir, "landed_files")


def run_stages(
    spark: SparkSession,
    data_dir: str,
    output: str,
    stages: Sequence[str],
    rules: ReadingRules = DEFAULT_RULES,
) -> None:
    """Run selected stages of retrain-cascade in its workspace, even if they have already run."""
    RetrainingPipeline(Workspace(spark, output), data_dir, rules).run(stages)


def release_cascade(
    spark: SparkSession, data_dir: str, output: str, rules: ReadingRules = DEFAULT_RULES
) -> None:
    """Retrain and deploy the cascade; exit with status 1 if any regression case fails."""
    outcome = rollout.roll_out(Workspace(spark, output), data_dir, rules)
    if not outcome.released:
        raise JobError(f"The new cascade was not released; see {outcome.report_path}.")
    print(f"The new cascade is in service at {output}/service.")


def score_text(
    spark: SparkSession, data_dir: str, text: str, model_dir: str | None = None
) -> None:
    """Print the prediction for a single email as JSON."""
    email_df = create_local_df(spark, [{"content": text}], "content string")
    scored_df = with_explanations(
        score_mail(email_df, load_cascade(spark, data_dir, model_dir))
    )
    print(json.dumps(scored_df.first().asDict(), indent=2, ensure_ascii=False))


def release_gate(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output: str | None = None,
) -> None:
    """Evaluate all regression cases; list the failures and exit with status 1 if any fail."""
    output = output or new_scratch_path(spark, "gate-failures")
    failures_df = store.publish(
        releases.gate_failures(spark, data_dir, model_dir), output
    )
    if n_failures := failures_df.count():
        failures_df.orderBy("case_id").show(MAX_DISPLAY_ROWS, truncate=False)
        raise JobError(
            f"{n_failures} regression case(s) failed; all are listed under {output}."
        )
    print("All regression cases passed.")


COMMANDS = (
    init_word_lists,
    init_supplements,
    import_collections,
    import_folder,
    installs.import_gate_cases,
    installs.import_word_lists,
    installs.import_notice_templates,
    installs.import_suffix_rules,
    links.compare_suffix_rules,
    scoring.sync_folder_verdicts,
    streams.compact_stream_output,
    run_stages,
    release_cascade,
    score_text,
    release_gate,
    supplements.preview_notices,
)


def _add_command(subparsers, function: Callable) -> None:
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=docstring.splitlines()[0],
        description=docstring,
    )
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for name, parameter in list(signature.parameters.items())[1:]:
        required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            **OPTIONS[name],
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save", help="publish the returned rows as a Parquet table here"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lurescope", description="Phishing analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    command_names = {command.__name__ for command in COMMANDS}
    for function in (
        *COMMANDS,
        *(job for job in JOBS if job.__name__ not in command_names),
    ):
        _add_command(subparsers, function)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show the first rows of its result. Return exit status 1 on a `JobError`."""
    args = vars(_build_parser().parse_args(argv))
    function = args.pop("function")
    save_path = args.pop("save", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lurescope").setLevel(logging.INFO)
    try:
        df = function(SparkSession.getActiveSession() or build_session(), **args)
        if df is not None:
            (store.publish(df, save_path) if save_path else df).show(
                MAX_DISPLAY_ROWS, truncate=80
            )
    except JobError as error:
        print(f"lurescope: {error}", file=sys.stderr)
        return 1
    return 0

"""Jobs for the synthetic emails (supplements) that fill gaps in the source datasets."""

import logging
import re
from collections.abc import Callable, Collection, Mapping
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import (
    collect_bounded,
    run_concurrently,
    materialize,
    new_scratch_path,
)
from lurescope.operators.corpus import (
    SUPPLEMENT_QUOTAS,
    usable_supplements,
    apply_quotas,
)
from lurescope.operators.notices import generate_notices
from lurescope.operators.relational import running_totals
from lurescope.operators.splits import SEED
from lurescope.operators.vetting import (
    validation_errors_by_branch,
    with_validation_errors,
)
from lurescope.sources import store
from lurescope.sources.tables import (
    find_table,
    read_mail,
    read_table,
    read_word_lists,
    replacing,
)

log = logging.getLogger(__name__)

BANK_SHARE = 0.35
PREVIEW_ROWS = 6
MAX_BRANCHES = 1000

# Matches unreadable files, failed assertions and SQL data exceptions. Other errors are treated
# as cluster failures.
_DATA_ERROR_PATTERN = re.compile(
    r"(?:FAILED_READ_FILE|USER_RAISED_EXCEPTION|SQLSTATE: 22).*"
)


def cap_supplements(
    spark: SparkSession, data_dir: str, quotas: Mapping[str, int] = SUPPLEMENT_QUOTAS
) -> DataFrame:
    """Cap each supplement branch at its quota so synthetic emails cannot outweigh real ones."""
    return apply_quotas(read_table(spark, data_dir, "extra_emails"), quotas)


def vet_supplements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate that benign supplements have no phishing cues and phishing ones use deceptive URLs.

    Accepted rows replace the extra_emails table in `output`, which may be `data_dir` itself.
    Rejected rows are written alongside them to quarantine.parquet with their validation errors.
    """
    supplements = read_mail(spark, data_dir, "extra_emails")
    validated_df = materialize(
        with_validation_errors(supplements, read_word_lists(spark, data_dir))
    )
    accepted_df = validated_df.where("accepted").select(supplements.columns)
    with replacing(
        accepted_df, output or new_scratch_path(spark, "vetted"), "extra_emails"
    ) as version_dir:
        validated_df.where("NOT accepted").write.parquet(
            f"{version_dir}/quarantine.parquet"
        )
        report = collect_bounded(
            validation_errors_by_branch(validated_df), MAX_BRANCHES, "branches"
        )
        store.write_json(
            spark, f"{version_dir}/report.json", report.sort_by("branch").to_pylist()
        )
    return validated_df.select("extra_id", "branch", "faults", "accepted")


def fill_notice_templates(
    spark: SparkSession,
    data_dir: str,
    n_english: int = SUPPLEMENT_QUOTAS["legit_notices"],
    n_french: int = SUPPLEMENT_QUOTAS["french_legit"],
    bank_share: float = BANK_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Generate distinct benign notices in English and French to augment the legitimate class."""
    templates = read_table(spark, data_dir, "notice_templates")
    word_lists = read_word_lists(spark, data_dir)
    branches = {
        "legit_notices": ({"general": 1 - bank_share, "bank": bank_share}, n_english),
        "french_legit": ({"french": 1.0}, n_french),
    }

    def generate_branch(branch: str) -> DataFrame:
        notices = generate_notices(templates, word_lists, *branches[branch], seed)
        return notices.select(F.lit(branch).alias("branch"), "*")

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, generate_branch, branches)
    )


def preview_notices(
    spark: SparkSession, data_dir: str, bank_share: float = BANK_SHARE, seed: int = SEED
) -> DataFrame:
    """Preview the first six notices of each branch without generating the full set."""
    notices = fill_notice_templates(
        spark, data_dir, PREVIEW_ROWS, PREVIEW_ROWS, bank_share, seed
    )
    return notices.orderBy("branch", "seq")


def as_extra_emails(notices: DataFrame) -> DataFrame:
    """Convert notices to the schema of extra_emails, the source table for corpus supplements."""
    numbered_df = running_totals(notices, [], ["branch", "seq"], {"extra_id": F.lit(1)})
    return numbered_df.select("extra_id", "branch", "text", "label")


class Supplements(NamedTuple):
    """The usable supplement rows and the branches that failed to load ('*' means all branches)."""

    parts: list[DataFrame]
    failed: list[str]


def _try_read[T](read_fn: Callable[[Column], T], predicate: Column) -> T | None:
    try:
        return read_fn(predicate)
    except (PySparkException, Py4JJavaError) as error:
        if not (error_match := _DATA_ERROR_PATTERN.search(str(error))):
            raise
        log.warning("Reading supplements failed: %s", error_match[0])
        return None


def read_supplements(
    spark: SparkSession, data_dir: str, switched_off: Collection[str] = ()
) -> Supplements:
    """Read supplements eagerly so that a data error in one branch does not fail the others."""

    def read_rows(predicate: Column) -> DataFrame:
        supplements = read_table(spark, data_dir, "extra_emails")
        return materialize(usable_supplements(supplements.where(predicate)))

    def list_branches(predicate: Column) -> list[str]:
        names_df = (
            read_table(spark, data_dir, "extra_emails")
            .where(predicate)
            .select("branch")
            .distinct()
        )
        return sorted(
            collect_bounded(names_df, MAX_BRANCHES, "branches")["branch"].to_pylist()
        )

    if not find_table(spark, data_dir, "extra_emails"):
        log.info("There are no supplements in %s.", data_dir)
        return Supplements([], [])
    is_enabled = ~F.col("branch").isin(list(switched_off))
    if (enabled_df := _try_read(read_rows, is_enabled)) is not None:
        return Supplements([enabled_df], [])
    if (branch_names := _try_read(list_branches, is_enabled)) is None:
        return Supplements([], ["*"])
    branch_dfs = {
        name: _try_read(read_rows, F.col("branch") == name) for name in branch_names
    }
    failed_branches = [name for name, df in branch_dfs.items() if df is None]
    return Supplements(
        [df for df in branch_dfs.values() if df is not None], failed_branches
    )

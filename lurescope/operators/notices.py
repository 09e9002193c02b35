"""Synthetic legitimate service notices generated from templates.

Public datasets contain very few receipts or statements, so a model learns to classify their
wording as phishing. These notices augment the legitimate class to fill that gap.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.cluster import broadcast_if_small, materialize, create_local_df
from lurescope.functions.expressions import (
    nested_literal,
    null_to_empty,
    string_array_literal,
)
from lurescope.functions.labels import LEGITIMATE
from lurescope.functions.text import clean_text
from lurescope.operators.corpus import deduplicate_by_text
from lurescope.operators.relational import compute_once, running_totals
from lurescope.word_lists import WordLists

NOTICE_SCHEMA = "seq int, template_id bigint, text string, label int"

_SLOT_PATTERN = r"\{([^{}]+)\}"
_HASH_BUCKETS = 1 << 30
_DRAWS_PER_NOTICE = 4


def with_template_slots(templates_df: DataFrame, lists: WordLists) -> DataFrame:
    """Add each template's `slots`, the slots `missing` a word list, and its combination count."""
    list_sizes = nested_literal(
        {name: len(lists.distinct(name)) for name in lists.lists}, "map<string,int>"
    )
    slot_arrays = (
        F.regexp_extract_all(null_to_empty(col_name), F.lit(_SLOT_PATTERN))
        for col_name in ("subject", "body")
    )
    n_combinations = F.aggregate(
        "slots",
        F.lit(1.0),
        lambda acc, slot: acc * F.zeroifnull(F.try_element_at(list_sizes, slot)),
    )
    return (
        templates_df.withColumn("slots", F.sort_array(F.array_union(*slot_arrays)))
        .withColumn(
            "missing", F.array_except("slots", string_array_literal(lists.lists))
        )
        .withColumns(
            {"n_fillings": n_combinations, "installed": F.size("missing") == 0}
        )
    )


def _usable_templates(
    templates_df: DataFrame, lists: WordLists, families: list[str]
) -> DataFrame:
    """Return templates with a word list for every slot, split on slots and numbered per family."""
    template_text = F.concat_ws(" ", null_to_empty("subject"), null_to_empty("body"))
    family_window = Window.partitionBy("family")
    return (
        templates_df.where(F.col("family").isin(families))
        .withColumns(
            {
                "slots": F.regexp_extract_all(template_text, F.lit(_SLOT_PATTERN)),
                "fixed": F.split(template_text, _SLOT_PATTERN),
            }
        )
        .where(F.size(F.array_except("slots", string_array_literal(lists.lists))) == 0)
        .withColumn(
            "number", F.row_number().over(family_window.orderBy("template_id")) - 1
        )
        .select("family", "number", "template_id", "slots", "fixed")
    )


def _sample_notices(
    templates_df: DataFrame,
    family_sizes: Mapping[str, int],
    family_weights: Mapping[str, float],
    lists: WordLists,
    n_samples: int,
    seed: int,
) -> DataFrame:
    """Sample `n_samples` notices and deduplicate them by text, keeping the earliest `draw`."""

    def sample_index(salt: Column, n_choices: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), salt, "draw"), n_choices).cast("int")

    total_weight = sum(family_weights[name] for name in family_sizes)
    upper_bounds = accumulate(
        family_weights[name] / total_weight * _HASH_BUCKETS for name in family_sizes
    )
    bucket = sample_index(F.lit("{family}"), F.lit(_HASH_BUCKETS))
    family = F.coalesce(
        *(
            F.when(bucket < bound, name)
            for name, bound in zip(family_sizes, upper_bounds)
        )
    )
    n_templates = F.try_element_at(
        nested_literal(family_sizes, "map<string,int>"), "family"
    )
    values_by_slot = nested_literal(
        {name: lists.distinct(name) for name in lists.lists},
        "map<string,array<string>>",
    )

    def fill_slot(prefix: Column, slot: Column) -> Column:
        values = F.try_element_at(values_by_slot, slot)
        return F.concat_ws(
            "", prefix, F.get(values, sample_index(slot, F.array_size(values)))
        )

    sampled_df = (
        templates_df.sparkSession.range(n_samples)
        .toDF("draw")
        .withColumn("family", family)
        .withColumn("number", sample_index(F.lit("{template}"), n_templates))
        .join(
            broadcast_if_small(templates_df, sum(family_sizes.values())),
            ["family", "number"],
        )
        .withColumn(
            "content", F.array_join(F.zip_with("fixed", "slots", fill_slot), "")
        )
    )
    notices_df = compute_once(sampled_df, text=clean_text("content")).select(
        "draw", "template_id", "text"
    )
    return deduplicate_by_text(notices_df.where(F.col("text") != ""), "draw")


def generate_notices(
    templates_df: DataFrame,
    lists: WordLists,
    family_weights: Mapping[str, float],
    max_notices: int,
    seed: int,
) -> DataFrame:
    """Generate up to `max_notices` distinct notices, sampling families by `family_weights`.

    Every choice is a hash of the seed and the sample number, so task retries are deterministic.
    The sample size grows geometrically until there are enough texts or no new ones are found.
    """
    families = [name for name, weight in family_weights.items() if weight > 0]
    usable_df = materialize(_usable_templates(templates_df, lists, families))
    family_sizes = dict(sorted(usable_df.groupBy("family").count().collect()))
    if not max_notices or not family_sizes:
        return create_local_df(templates_df.sparkSession, [], NOTICE_SCHEMA)

    n_samples = max(max_notices, sum(family_sizes.values()))
    prev_n_texts = -1
    n_texts = 0
    while prev_n_texts < n_texts < max_notices:
        n_samples *= _DRAWS_PER_NOTICE
        distinct_df = materialize(
            _sample_notices(
                usable_df, family_sizes, family_weights, lists, n_samples, seed
            )
        )
        prev_n_texts = n_texts
        n_texts = distinct_df.count()
    numbered_df = running_totals(distinct_df, [], ["draw"], {"seq": F.lit(1)})
    return numbered_df.where(F.col("seq") <= max_notices).select(
        F.col("seq").cast("int"),
        "template_id",
        "text",
        F.lit(LEGITIMATE).alias("label"),
    )

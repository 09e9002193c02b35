"""Tests for generating service notices from templates."""

import re
from statistics import fmean

from lurescope.plans.supplements import fill_notice_templates, preview_notices
from tests.brute_force.jobs import expected_for, group_by
from tests.brute_force.mail import clean
from tests.helpers import assert_same_rows, collect_rows
from tests.odd_tables import WORD_LISTS


def template_to_regex(template, word_lists):
    """Compile a regex for any rendering of a template; repeated placeholders share one value."""
    parts = re.split(
        r"\{(\w+)\}", clean(f"{template.subject or ''} {template.body or ''}")
    )
    seen = set()
    pattern = re.escape(parts[0])
    for slot, literal in zip(parts[1::2], parts[2::2]):
        entries = "|".join(map(re.escape, word_lists[slot]))
        pattern += (
            f"(?P={slot})" if slot in seen else f"(?P<{slot}>{entries})"
        ) + re.escape(literal)
        seen.add(slot)
    return re.compile(pattern)


def test_branches_reach_target_size_with_unique_notices_from_all_templates(
    spark, sample_dir
):
    expected = expected_for(sample_dir)
    notices = fill_notice_templates(spark, sample_dir).collect()
    templates = {row.template_id: row for row in expected.tables.notice_templates}
    patterns = {
        key: template_to_regex(row, expected.analyst.lists)
        for key, row in templates.items()
    }
    assert {row.template_id for row in notices} == templates.keys()
    assert all(
        patterns[row.template_id].fullmatch(row.text) and row.label == 0
        for row in notices
    )

    branches = group_by(notices, lambda row: row.branch)
    for branch, size in (("legit_notices", 2800), ("french_legit", 3000)):
        assert sorted(row.seq for row in branches[branch]) == list(range(1, size + 1))
        assert len({row.text for row in branches[branch]}) == size
    assert {templates[row.template_id].family for row in branches["french_legit"]} == {
        "french"
    }
    assert (
        0.30
        <= fmean(
            templates[row.template_id].family == "bank"
            for row in branches["legit_notices"]
        )
        <= 0.43
    )
    assert_same_rows(
        preview_notices(spark, sample_dir),
        [tuple(row) for row in notices if row.seq <= 6],
    )


def test_branch_is_below_target_size_only_when_combinations_are_exhausted(
    spark, odd_dir
):
    possible_texts = {"Fixed notice"} | {
        f"Hi {name} {name} paid {amount}"
        for name in WORD_LISTS["first_name"]
        for amount in WORD_LISTS["amount"]
    }
    notices_df = fill_notice_templates(spark, odd_dir, n_english=11, n_french=11)
    assert_same_rows(
        notices_df.select("branch", "text"),
        [("legit_notices", text) for text in possible_texts],
    )


def test_output_is_deterministic_per_seed_and_zero_size_disables_branch(
    spark, sample_dir
):
    baseline, same_seed, different_seed = (
        sorted(
            collect_rows(
                fill_notice_templates(
                    spark, sample_dir, n_english=20, n_french=0, seed=seed
                )
            )
        )
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed
    assert {row[0] for row in baseline} == {"legit_notices"}

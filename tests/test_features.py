"""Tests for feature extraction with the starter word lists, using synthetic emails and URLs."""

import pytest

from lurescope.operators.features import with_rule_codes
from lurescope.sources.starter_lists import load_starter_word_lists
from lurescope.sources.tables import create_table, read_word_lists
from lurescope.word_lists import WordLists
from tests.helpers import make_df

MAILS = {
    "real brands": "https://www.amazon.co.uk/basket https://github.com/a/b https://zoom.us/j/9",
    "lookalike": "Go to http://paypa1-help.tk/login?next=home",
    "numeric host": "Track it at http://10.20.30.40/track",
    "no link": "The minutes of Tuesday are in the shared folder.",
    "invoice": "Invoice 4410 is paid in full; keep this receipt.",
    "bank alert": "Dear customer, we saw unusual activity. Confirm your password, it expires soon.",
    "real parcel": "Votre colis arrive : https://www.chronopost.fr/suivi/77",
    "parcel fee": "A parcel waits. Pay now at http://a.b.parcel-desk.com",
    "false anchor": '<a href="http://chase-alerts.top/x">www.chase.com</a>',
}


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("starter"))
    create_table(load_starter_word_lists(spark), data_dir, "word_lists")
    emails_df = make_df(spark, MAILS.items(), "name string, content string")
    return {
        row.name: row
        for row in with_rule_codes(
            emails_df, read_word_lists(spark, data_dir)
        ).collect()
    }


def test_legitimate_brand_links_trigger_no_rules(features):
    row = features["real brands"]
    assert tuple(row.links) == (True, 3, 0.0, False, 0, False, False, 0.0, False, 1.0)
    assert row.codes == []


def test_lookalike_login_link_triggers_url_rules(features):
    row = features["lookalike"]
    assert tuple(row.links) == (True, 1, 1.0, False, 0, True, True, 0.833, False, 0.0)
    assert row.codes == ["E1", "E2", "E5"]


def test_email_without_links_has_no_active_link_features(features):
    assert not any(features["no link"].links)


def test_distinguishes_invoice_from_bank_alert(features):
    invoice = features["invoice"].context
    alert = features["bank alert"].context
    assert (invoice.financial_context, invoice.credential_request) == ("invoice", False)
    assert (alert.financial_context, alert.credential_request) == ("bank_alert", True)


def test_urgency_score_counts_nested_and_duplicate_phrases(features):
    assert features["bank alert"].context.urgency_score == 1.0


def test_known_carrier_delivery_is_detected_but_not_flagged(features):
    row = features["real parcel"]
    assert row.context.package_delivery_context
    assert (row.links.legitimate_domain_ratio, row.codes) == (1.0, [])


@pytest.mark.parametrize(
    ("name", "codes"),
    [
        ("numeric host", ["E4"]),
        ("false anchor", ["E6"]),
        ("bank alert", ["E7", "E8", "E11"]),
        ("parcel fee", ["E10"]),
        ("invoice", []),
    ],
)
def test_feature_combinations_map_to_rule_codes(features, name, codes):
    assert features[name].codes == codes


def test_extracts_features_with_empty_word_lists(spark):
    emails_df = make_df(spark, [(MAILS["lookalike"],)], "content string")
    row = with_rule_codes(emails_df, WordLists({})).first()
    assert (row.codes, row.context.financial_context) == (["E5"], "none")

"""Binary class labels and normalization of raw dataset labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.expressions import ColumnOrName

LEGITIMATE = 0
PHISHING = 1
CLASS_NAMES = ("legitimate", "phishing")

# Raw label values that source datasets use for each class.
PHISHING_WORDS = (
    "phishing",
    "phish",
    "spam",
    "fraud",
    "malicious",
    "phishing email",
    "true",
    "yes",
)
LEGITIMATE_WORDS = (
    "legitimate",
    "legit",
    "ham",
    "safe",
    "normal",
    "benign",
    "safe email",
    "false",
    "no",
)


def map_label(spelling: ColumnOrName) -> Column:
    """Map phishing words and positive numbers to 1, and legitimate words and other numbers to 0.

    Unrecognized values map to null, because guessing would add label noise to the training data.
    """
    label = F.lower(
        F.regexp_replace(spelling, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    )
    return (
        F.when(
            label.rlike(r"\A[+-]?\d+(\.\d+)?\z"),
            label.rlike(r"\A[^-]*[1-9]").cast("int"),
        )
        .when(label.isin(*PHISHING_WORDS), PHISHING)
        .when(label.isin(*LEGITIMATE_WORDS), LEGITIMATE)
    )


def is_phishing() -> Column:
    return F.col("label") == PHISHING


def is_legitimate() -> Column:
    return F.col("label") == LEGITIMATE


def class_counts() -> list[Column]:
    """Return the aggregate expressions `n_phish` and `n_legit`."""
    return [
        F.count_if(is_phishing()).alias("n_phish"),
        F.count_if(is_legitimate()).alias("n_legit"),
    ]


def phishing_rate() -> Column:
    """Compute the phishing rate from the `class_counts` columns, or null if both are 0."""
    return F.try_divide("n_phish", F.col("n_phish") + F.col("n_legit")).alias(
        "phishing_rate"
    )

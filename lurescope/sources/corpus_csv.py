"""Read and write the corpus in a CSV dialect compatible with spreadsheets and pandas."""

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators.splits import filter_usable_rows

# Quotes are escaped by doubling. The default parser options would alter CR and NUL within a field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_corpus_csv(corpus: DataFrame, path: str) -> None:
    """Write the corpus to a new folder, one CSV file per task."""
    corpus.write.csv(path, quoteAll=True, **_CSV_OPTIONS)


def read_corpus_csv(
    spark: SparkSession, path: str, schema: str = "text string, label int"
) -> DataFrame:
    """Read rows with non-empty text. Malformed records fail the read instead of being dropped."""
    return filter_usable_rows(
        spark.read.csv(path, schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
    )

"""Default English and French word lists, for teams that have no word_lists table yet."""

import tomllib
from importlib.resources import files

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from lurescope.cluster import create_local_df
from lurescope.sources.tables import SCHEMAS


def load_starter_word_lists(spark: SparkSession) -> DataFrame:
    """Build a word_lists table from starter_lists.toml and Spark's English stop words."""
    word_lists = tomllib.loads(
        files(__package__).joinpath("starter_lists.toml").read_text("utf-8")
    )
    word_lists["public_suffix"] += word_lists["common_tld"] + word_lists["risky_tld"]
    word_lists["target_name"] = word_lists["brand"]
    word_lists["stop_word"] = StopWordsRemover.loadDefaultStopWords("english")
    entries = [
        (name, entry)
        for name, list_entries in word_lists.items()
        for entry in list_entries
    ]
    rows = [
        {"entry_id": entry_id, "list_name": name, "entry": entry}
        for entry_id, (name, entry) in enumerate(entries, 1)
    ]
    return create_local_df(spark, rows, SCHEMAS["word_lists"])

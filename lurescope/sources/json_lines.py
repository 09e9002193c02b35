"""Read JSON Lines files, isolating malformed lines instead of failing the read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import materialize, spread
from lurescope.errors import MissingInput
from lurescope.functions.text import has_text
from lurescope.sources import store


def read_json_lines(
    spark: SparkSession, path: str, schema: str, *required_fields: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records at `path`, and each `line` malformed or missing a required field."""
    if not store.exists(spark, path):
        raise MissingInput(f"There is nothing at {path}.")
    lines = spread(spark.read.text(path)).toDF("line").where(has_text("line"))
    record = F.from_json(
        "line", f"{schema}, _bad string", {"columnNameOfCorruptRecord": "_bad"}
    )
    parsed = materialize(lines.withColumn("record", record))
    is_valid = F.col("record._bad").isNull()
    for name in required_fields:
        is_valid &= F.col("record")[name].isNotNull()
    return parsed.where(is_valid).select("record.*").drop("_bad"), parsed.where(
        ~is_valid
    ).select("line")

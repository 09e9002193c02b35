"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, wraps

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str

# Term counting needs about 20 times the size of the input text in memory.
SLICE_BYTES = 512 << 10

_MICROS_PER_HOUR = 3_600_000_000

# Memoizes functions that build large expressions over fixed column names. Each expression node
# costs several JVM calls, which adds up to a second for the URL features.
cache_expression = lru_cache(maxsize=8)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`; Spark would re-evaluate it in each branch."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def single_eval_arrow_udf(return_type: DataType | str) -> Callable:
    """Return a decorator that creates an Arrow UDF evaluated exactly once per row.

    The functions are pure, but are marked nondeterministic because Catalyst would inline a
    deterministic UDF into every filter and downstream UDF that reads its result.

    Spark 4.1 cannot plan a UDF whose argument contains a lambda that captures an enclosing
    lambda's variable. Such an argument must be a separate column that is also read elsewhere.
    """
    return lambda function: F.arrow_udf(function, return_type).asNondeterministic()


def split_batch(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Recursively halve a batch until each slice fits in SLICE_BYTES or is a single row."""
    mid = len(columns[0]) // 2
    if mid and sum(column.nbytes for column in columns) > SLICE_BYTES:
        yield from split_batch(*(column[:mid] for column in columns))
        yield from split_batch(*(column[mid:] for column in columns))
    else:
        yield columns


def in_slices(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Decorate an Arrow function to process each batch in small slices, limiting peak memory.

    Spark sends batches of up to 64 MB. It also reuses Python workers and reassigns UDFs to them
    for each task, so every worker would eventually retain the peak memory of the heaviest UDF.
    Unused Arrow memory is therefore released after each batch.
    """

    @wraps(function)
    def wrapper(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays([function(*chunk) for chunk in split_batch(*columns)])
        pa.default_memory_pool().release_unused()
        return result

    return wrapper


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal array of strings, which may be empty."""
    return nested_literal(list(values), "array<string>")


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def or_unknown(name: str) -> Column:
    """Fill nulls in a grouping column with 'unknown', so that they are grouped with that value."""
    return F.coalesce(name, F.lit("unknown")).alias(name)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_where(condition: Column, amount: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(amount)).otherwise(0))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def softplus(log_odds: Column) -> Column:
    """Compute ln(1 + exp(x)) without overflowing for any finite x."""
    return F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))


def array_value_counts(values: Column) -> Column:
    """Count the occurrences of each distinct array element, returning array<struct<value, n>>."""

    def run_length_encode(sorted_values: Column) -> Column:
        def mark_start(value: Column, index: Column) -> Column:
            return F.when(~value.eqNullSafe(F.get(sorted_values, index - 1)), index)

        def build_runs(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda start, i: F.struct(
                    F.get(sorted_values, start).alias("value"),
                    (
                        F.coalesce(F.get(starts, i + 1), F.size(sorted_values)) - start
                    ).alias("n"),
                ),
            )

        return let(F.array_compact(F.transform(sorted_values, mark_start)), build_runs)

    return let(F.sort_array(values), run_length_encode)


def count_at_most(sorted_values: Column, value: Column, max_size: int) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search."""
    strides = nested_literal(
        [1 << bit for bit in reversed(range(max_size.bit_length()))], "array<int>"
    )

    def advance(count: Column, stride: Column) -> Column:
        probe = count + stride
        return F.when(F.try_element_at(sorted_values, probe) <= value, probe).otherwise(
            count
        )

    return F.aggregate(strides, F.lit(0), advance)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    days = F.floor(F.unix_seconds(timestamp) / 86_400)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))

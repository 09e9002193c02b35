"""Classify pages by URL, using allow and block rules first and a token-based model as a fallback.

Names like `freecasinobonus` are segmented into their most probable words under a unigram model
(Viterbi), and a multinomial naive Bayes classifier scores the host and path tokens. Both models
are count tables over the full dataset. They are joined rather than collected to the driver, and
each distinct name is segmented only once.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.cluster import create_local_df
from lurescope.functions.expressions import ColumnOrName, single_eval_arrow_udf
from lurescope.llm.addresses import url_host, url_path
from lurescope.llm.arrays import limit_arrow_batch_size, split_words, sanitize_text
from lurescope.llm.staging import content_key, stage_lookup_table, materialize

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LETTERS = 24

# Host keywords that indicate gambling, adult content, drug spam, tracking or piracy.
BLOCKED_WORDS = (
    *(
        "casino",
        "casinos",
        "poker",
        "bets",
        "betting",
        "gambling",
        "slots",
        "jackpot",
        "roulette",
    ),
    *(
        "adult",
        "porn",
        "porno",
        "xxx",
        "escort",
        "escorts",
        "erotic",
        "nude",
        "camgirls",
    ),
    *("pills", "viagra", "cialis", "steroids"),
    *("ads", "adserver", "popunder", "clickbait", "spam", "malware", "phishing"),
    *("warez", "keygen", "torrents"),
)

# A run of letters. Runs over the maximum DNS label length are split into several names.
_NAME_PATTERN = r"\p{L}{1,63}"
# Minimum relative frequency of a keyword, applied even if no page contains it.
_LISTED_WORD_SHARE = 1e-5
_UNKNOWN_LETTER_COST = math.log(10)
_SMOOTHING = 0.1


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths prefixed by `path`."""

    host: str
    path: str
    verdict: str


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch[0])
        yield pa.record_batch([words.distinct, np.bincount(words.codes)], ["word", "n"])


def viterbi(name: str, costs: dict[str, float], unknown_cost: float) -> list[str]:
    """Return the minimum-cost word segmentation of a name. Unknown words are penalised per letter."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        oov_costs = (
            unknown_cost + (end - start) * _UNKNOWN_LETTER_COST for start in range(end)
        )
        word_costs = (
            costs.get(name[start:end], cost) for start, cost in enumerate(oov_costs)
        )
        best.append(
            min((best[start][0] + cost, start) for start, cost in enumerate(word_costs))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


class WordModel(NamedTuple):
    """A unigram model: the `cost` (negative log-probability) of each `word` and of unknown words."""

    costs: DataFrame
    unknown_cost: float

    def segment(self, names: DataFrame) -> DataFrame:
        """Segment each distinct `name` into `words`.

        Each task receives only the vocabulary entries that are substrings of its names.
        """
        positions = F.explode(F.sequence(F.lit(1), F.length("name")))
        starts = names.select("name").distinct().withColumn("at", positions)
        max_length = F.least(
            F.length("name") - F.col("at") + 1, F.lit(MAX_WORD_LETTERS)
        )
        substrings = starts.select(
            "name", "at", F.explode(F.sequence(F.lit(1), max_length)).alias("size")
        )
        substrings = substrings.select(
            "name", F.substr("name", "at", "size").alias("word")
        )
        vocab_entry = F.when(F.col("cost").isNotNull(), F.struct("word", "cost"))
        lattices = substrings.join(self.costs, "word", "left").groupBy("name")
        unknown_cost = self.unknown_cost

        @single_eval_arrow_udf("array<string>")
        def segment_names(name_batch: pa.Array, lattice: pa.Array) -> pa.Array:
            costs = (
                {row["word"]: row["cost"] for row in rows}
                for rows in lattice.to_pylist()
            )
            words = [
                viterbi(*args, unknown_cost)
                for args in zip(name_batch.to_pylist(), costs)
            ]
            return pa.array(words, pa.list_(pa.string()))

        lattices = lattices.agg(F.collect_set(vocab_entry).alias("lattice"))
        return lattices.select("name", segment_names("name", "lattice").alias("words"))


def fit_word_model(
    df: DataFrame, text: ColumnOrName, keywords: Sequence[str] = BLOCKED_WORDS
) -> WordModel:
    """Fit a unigram model on all texts. `keywords` are always included in the vocabulary."""
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    texts = df.select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, n long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "words"
    )
    total = max(counts.agg(F.zeroifnull(F.sum("n"))).first()[0], 1 / _LISTED_WORD_SHARE)
    keyword_counts = [
        {"word": word, "n": round(total * _LISTED_WORD_SHARE)} for word in keywords
    ]
    counts = counts.union(
        create_local_df(spark, keyword_counts, "word string, n long")
    ).groupBy("word")
    costs = counts.agg(F.log(total / F.max("n")).alias("cost"))
    return WordModel(materialize(costs, "costs"), math.log(total))


def address_key(url: ColumnOrName) -> Column:
    """Return a compact join key for host and path, to avoid repeating long URLs for every token."""
    return content_key(url_host(url), url_path(url)).alias("address")


def _parse_addresses(df: DataFrame, *keep_cols: str) -> DataFrame:
    host = url_host("url").alias("host")
    path = url_path("url").alias("path")
    return df.select(*keep_cols, address_key("url"), host, path)


def tokenize_addresses(df: DataFrame, word_model: WordModel) -> DataFrame:
    """Tokenize each distinct `address` of `url` into one row per word, with `token` and `in_host`."""

    def extract_names(url_part: str) -> Column:
        matches = F.regexp_extract_all(F.lower(url_part), F.lit(_NAME_PATTERN), 0)
        in_host = F.lit(url_part == "host").alias("in_host")
        return F.transform(matches, lambda name: F.struct(name.alias("name"), in_host))

    all_names = F.inline(F.concat(extract_names("host"), extract_names("path")))
    address_names = materialize(
        _parse_addresses(df).distinct().select("address", all_names), "names"
    )
    segmented = address_names.join(
        stage_lookup_table(word_model.segment(address_names), "segments"), "name"
    )
    tokens = segmented.select("address", "in_host", F.explode("words").alias("token"))
    return materialize(tokens, "tokens")


def label_by_keywords(
    tokens: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Generate fallback weak labels: an address is `blocked` if a host token is a blocked word."""
    is_blocked_token = F.col("in_host") & F.col("token").isin(list(blocked_words))
    return tokens.groupBy("address").agg(F.bool_or(is_blocked_token).alias("blocked"))


class UrlModel(NamedTuple):
    """A naive Bayes model in log-odds of blocking: the prior and a `weight` per known `token`."""

    weights: DataFrame
    prior: float

    def log_odds(self, tokens: DataFrame) -> DataFrame:
        by_address = tokens.join(self.weights, "token").groupBy("address")
        return by_address.agg((F.sum("weight") + self.prior).alias("log_odds"))


def fit_url_model(tokens: DataFrame, labels: DataFrame) -> UrlModel:
    """Fit naive Bayes on the output of `tokenize_addresses` and the `blocked` labels.

    The join key is `address`, as built by `address_key`. Null labels are ignored. If either class
    is missing, all token weights are zero and predictions fall back to the prior.
    """
    blocked = F.col("blocked")
    labels = materialize(labels.select("address", "blocked").distinct(), "labels")
    class_counts = F.count_if(blocked).alias("bad"), F.count_if(~blocked).alias("good")
    counts = tokens.join(labels, "address").groupBy("token").agg(*class_counts)
    counts = materialize(counts.where("bad + good > 0"), "counts")
    n_blocked, n_allowed = labels.agg(*class_counts).first()
    n_blocked_tokens, n_allowed_tokens = counts.agg(F.sum("bad"), F.sum("good")).first()

    weight = F.lit(0.0)
    if n_blocked_tokens and n_allowed_tokens:
        # Smoothing in proportion to class size keeps rare tokens from favouring the minority class.
        floor = _SMOOTHING / min(n_blocked_tokens, n_allowed_tokens)
        weight = F.log(
            (F.col("bad") / n_blocked_tokens + floor)
            / (F.col("good") / n_allowed_tokens + floor)
        )
    prior = math.log((n_blocked + 1) / (n_allowed + 1))
    return UrlModel(counts.select("token", weight.alias("weight")), prior)


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the longest matching rule for each address, using an equi-join on host suffixes."""
    max_depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    rules = rules.select(
        F.col("host").alias("suffix"), F.col("path").alias("prefix"), "verdict"
    )
    matches = addresses.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    matches = matches.join(stage_lookup_table(rules, "rules"), "suffix")
    rule = F.concat("suffix", "prefix").alias("rule")
    best_match = F.max(
        F.struct(F.length(rule), F.length("suffix"), "verdict", rule)
    ).alias("best")
    matches = (
        matches.where(F.startswith("path", "prefix")).groupBy("address").agg(best_match)
    )
    return matches.select("address", "best.rule", "best.verdict")


def classify_urls(
    df: DataFrame, rules: DataFrame, model: UrlModel, tokens: DataFrame
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the model's `log_odds` for each row.

    `rules` has the fields of `Rule`, and `tokens` is the output of `tokenize_addresses` for `df`.
    The longest matching rule applies, with ties going to the longer host and then to `block`. If no
    rule matches, an address is blocked when its log-odds exceed 0. A null url, or one without `://`,
    has an empty host and path and is classified by the prior. Duplicate rows are preserved. Other
    columns are ignored.
    """
    rule_matches = _match_rules(_parse_addresses(df).distinct(), rules)
    results = materialize(
        model.log_odds(tokens).join(rule_matches, "address", "full"), "findings"
    )
    log_odds = F.coalesce("log_odds", F.lit(model.prior))
    verdict = F.coalesce("verdict", F.when(log_odds > 0, BLOCK).otherwise(ALLOW))
    return (
        _parse_addresses(df, "page_id")
        .join(results, "address", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            log_odds.alias("log_odds"),
        )
    )

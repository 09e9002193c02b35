"""Corpus queries. Each applies one operator to its table, given a session and a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import new_scratch_path, create_local_df
from lurescope.functions.text import visible_text
from lurescope.llm import language, token_files, toxicity, url_filter, warc
from lurescope.llm.addresses import url_host
from lurescope.llm.bpe import BytePairCodec, read_ranks
from lurescope.llm.decontamination import find_contamination
from lurescope.llm.embedding_dedup import embedding_groups
from lurescope.llm.pii import pseudonymize
from lurescope.llm.simhash import simhash_groups
from lurescope.llm.tables import read_table, read_texts, resolve_tokenizer_path
from lurescope.llm.url_filter import ALLOW, BLOCK, Rule

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Spark redacts the values of config keys that contain "secret".
SURROGATE_KEY_SETTING = "spark.lurescope.surrogate.secret"
URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)

log = logging.getLogger(__name__)


def get_surrogate_key(spark: SparkSession) -> bytes:
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "Without %s, surrogates can be traced back by guessing.",
            SURROGATE_KEY_SETTING,
        )
    return (key or "public trial key").encode()


def load_default_codec(spark: SparkSession) -> BytePairCodec:
    return BytePairCodec(spark, read_ranks(resolve_tokenizer_path(RANK_FILE)))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_texts(spark, data_dir, "documents")
    joined_ids = F.array_join(F.col("coded.ids").cast("array<string>"), " ")
    return docs.select(
        "doc_id", load_default_codec(spark).round_trip("text").alias("coded")
    ).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC, with revisits for duplicate payloads, and read back their metadata."""
    output_dir = output or new_scratch_path(spark, "archives")
    warc.write_warc(read_texts(spark, data_dir, "pages"), output_dir)
    return warc.read_warc(spark, output_dir).select(
        "page_id",
        F.coalesce(F.length("payload"), "declared_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "declared_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its containment score."""
    docs = read_texts(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    docs = read_texts(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = toxicity.fit_toxicity(toxicity.sample_labelled_examples(docs, train_labels))
    score = model.score(spark, "text")
    scores = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings per label by cosine similarity, keeping one per group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_texts(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    The word model is fitted on the page text. There is no table of URL labels, so the classifier
    is bootstrapped from URLs whose host contains a word in `url_filter.BLOCKED_WORDS`.
    """
    pages = read_table(spark, data_dir, "pages")
    word_model = url_filter.fit_word_model(
        read_texts(spark, data_dir, "pages"), visible_text("html")
    )
    tokens = url_filter.tokenize_addresses(pages, word_model)
    url_model = url_filter.fit_url_model(tokens, url_filter.label_by_keywords(tokens))
    records = [rule._asdict() for rule in URL_RULES]
    rules = create_local_df(spark, records, "host string, path string, verdict string")
    return url_filter.classify_urls(pages, rules, url_model, tokens)


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document. Rows have either a `page_id` or a `doc_id`.

    The text model is trained on the document labels. Pages use their markup and URL as additional
    signals. Documents have neither, so their source is used in place of a host.
    """
    docs, pages = (read_texts(spark, data_dir, name) for name in ("documents", "pages"))
    model = language.fit_text_model(docs, "text", "lang")
    declared_lang = language.declared_language("html")
    page_langs = language.identify_languages(
        pages, model, "page_id", visible_text("html"), declared_lang, url_host("url")
    )
    doc_langs = language.identify_languages(
        docs, model, "doc_id", "text", F.lit(""), "source"
    )
    return (
        doc_langs.withColumnRenamed("key", "doc_id")
        .unionByName(
            page_langs.withColumnRenamed("key", "page_id"), allowMissingColumns=True
        )
        .select("doc_id", "page_id", *page_langs.drop("key").columns)
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents to token files, read them back and return each one's offset and checksum."""
    output_dir = output or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), output_dir
    )
    return token_files.read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and secrets in each document with surrogate values."""
    docs = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_surrogate_key(spark)).withColumn(
        "n_replaced", F.size("replacements")
    )

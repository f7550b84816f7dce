"""Queries that run each operator, with its production settings, on the full table in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.bpe import (
    PACKED_ID_DTYPE,
    BpeCodec,
    decode_documents,
    encode_documents,
)
from tidebook.llm.corpus import read_documents, read_table
from tidebook.llm.decontamination import measure_contamination
from tidebook.llm.jaccard_join import assign_similarity_classes
from tidebook.llm.length_buckets import pack_documents
from tidebook.llm.licenses import scan_licenses
from tidebook.llm.pii import find_personal_data
from tidebook.llm.pii_labelers import BASE_KINDS
from tidebook.llm.quality_rules import STATISTIC_COLUMNS, evaluate_quality
from tidebook.llm.secret_scan import BASE_RULES, scan_secrets
from tidebook.llm.spans import span_audit_columns
from tidebook.llm.token_store import fetch_tokens, read_tokens_at, write_token_store
from tidebook.llm.toxicity import score_toxicity, train_toxicity_model
from tidebook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tidebook.llm.url_labels import build_seed_labels
from tidebook.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.3
DOCUMENT_END_ID = 2
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of email addresses, IP addresses, card and phone numbers, plus all PII spans."""
    pii_df = find_personal_data(read_documents(spark, data_dir))
    return pii_df.select("doc_id", *span_audit_columns(F.col("spans"), BASE_KINDS))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents sharing 80% of its 5-word shingles."""
    return assign_similarity_classes(read_documents(spark, data_dir))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into token sequences, each with its length bucket and position in a training batch."""
    return pack_documents(read_documents(spark, data_dir))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their restrictiveness category and the matching sentences."""
    licenses_df = scan_licenses(read_documents(spark, data_dir))
    return licenses_df.select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label.

    A quarter of the labels are held out for evaluation. Rows with a null id are unlabeled and never `held_out`.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of secret assignments, access keys and long hex strings, plus all secret spans."""
    secrets_df = scan_secrets(read_documents(spark, data_dir))
    return secrets_df.select(
        "doc_id",
        *span_audit_columns(F.col("secrets"), [rule.kind for rule in BASE_RULES])
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, source boilerplate counts and whether it passes the filter."""
    quality_df = evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words"
    )


def stored_token_checksums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, read each document back by key, and return its offset, length and CRC-32.

    Rows with a null or duplicate id cannot be looked up by key, so they are read back by offset.
    """
    docs = read_table(spark, data_dir, "documents")
    store_path = out_dir or new_scratch_path(spark, "tokens")
    unindexed_df = write_token_store(docs, store_path, DOCUMENT_END_ID)
    tokens_df = fetch_tokens(
        docs.select("doc_id").distinct(), store_path, as_bytes=True
    )
    if not unindexed_df.isEmpty():
        tokens_df = tokens_df.union(
            read_tokens_at(unindexed_df, store_path, as_bytes=True)
        )
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict.

    Pages that match no rule are classified by a model trained on `labelled` (url, blocked), or on the seed labels.
    """
    model = train_url_model(build_seed_labels(spark) if labelled is None else labelled)
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    return measure_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 hashes of its token ids and decoded text."""
    codec = BpeCodec(tokenizer_file)
    encoded_df = encode_documents(read_documents(spark, data_dir), codec, packed=True)
    return decode_documents(encoded_df, codec).select(
        "doc_id",
        (F.octet_length("token_ids") / PACKED_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

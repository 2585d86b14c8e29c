"""Corpus jobs. Each applies one operator with its production settings to a full table in the input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgebook.llm import (
    bpe,
    line_dedup,
    packing,
    projection_forest,
    pseudo_likelihood,
    quality,
    sharding,
    simhash,
    token_counts,
    warc,
)
from lodgebook.llm.vocabulary import resolve_tokenizer_path
from lodgebook.sources.scratch import create_scratch_folder

N_SHARDS = 24
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating duplicate texts."""
    checksum_expr = "crc32(coalesce(text, '')) AS text_crc32"
    assignments = sharding.shard_documents(
        read_table(spark, tables_dir), N_SHARDS, carry=[checksum_expr]
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "doc.*",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = token_counts.count_tokens(
        read_table(spark, tables_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, tables_dir))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, each with its token ``ids`` and their checksum."""
    pieces = packing.tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        by_word=True,
    )
    return pieces.selectExpr("*", "crc32(ids) AS ids_crc32")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return packing.pack_pieces(
        build_training_pieces(read_table(spark, tables_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def pseudo_likelihood_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a masked language model on all documents and score each one by pseudo-likelihood."""
    docs = read_table(spark, tables_dir)
    return pseudo_likelihood.score(docs, pseudo_likelihood.train(docs))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's base metrics, filter decision, posterior probability and the rules that voted against it."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = quality.assess_quality(read_table(spark, tables_dir)).verdicts
    failed_rules = ", ".join(
        f"IF(votes[{i}] < 0, '{rule.name}', NULL)"
        for i, rule in enumerate(quality.RULES)
    )
    return verdicts.selectExpr(
        "doc.*",
        *metric_columns,
        "base_failed",
        "kept",
        "good_probability",
        f"concat_ws(',', {failed_rules}) AS rules_against",
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report what was deleted."""
    docs = read_table(spark, tables_dir).selectExpr(
        "doc_id", "text", "octet_length(text) AS bytes_before"
    )
    return line_dedup.delete_repeated_runs(docs).selectExpr(
        "doc_id",
        "text",
        "bigint(coalesce(bytes_before - octet_length(text), 0)) AS n_deleted_bytes",
        "deleted_runs",
    )


def archived_pages(
    spark: SparkSession, tables_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC and return their metadata. Files are temporary unless ``archive_dir`` is set."""
    folder = archive_dir or create_scratch_folder(spark)
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    pages = warc.resolve_revisits(
        records, payload_bytes="bigint(octet_length(payload))", sha1="sha1(payload)"
    )
    base32_chunks = ", ".join(
        f"lpad(conv(substring(sha1, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    digest_expr = f"translate(concat({base32_chunks}), '{_CONV_DIGITS}', '{_BASE32_DIGITS}') AS payload_digest"
    return pages.selectExpr(
        "page_id", "payload_bytes", digest_expr, "record_type", "refers_to"
    )


def bpe_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, tables_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        decode_again=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster, and whether it is kept as the cluster's representative."""
    clusters = projection_forest.find_near_duplicate_vectors(
        read_table(spark, tables_dir, "embeddings")
    )
    return clusters.selectExpr("*", "vec_id <=> component_id AS kept")

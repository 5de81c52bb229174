"""Queries that run each corpus operator on its full table with production settings."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    to_json,
    when,
)

from tillhouse.llm.chunked_bpe import encode_documents
from tillhouse.llm.class_lm import train_class_bigrams
from tillhouse.llm.corpus import in_fold, read_documents, read_embeddings
from tillhouse.llm.language_id import train_language_identifier
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.quality_rules import (
    BASE_POLICY,
    STANDARD_POLICY,
    compute_ablations,
    apply_policy,
    build_quality_ledger,
)
from tillhouse.llm.sharding import shard_documents
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizer import TOKEN_ID_DTYPE, BpeTokenizer
from tillhouse.llm.top_k import quantize, top_inner_products

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
CONTEXT_TOKENS = 1024
NUM_SHARDS = 16


def load_reference_sql(name: str) -> str:
    """Load ``<name>.sql`` from this package, a straightforward DuckDB reference query for the expected result."""
    return (
        resources.files("tillhouse.llm")
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    pieces = tokenize_and_split(
        docs, BpeTokenizer.load(WORD_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_manifest(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict.

    Documents that fail exactly one rule also get the number of documents rejected by that rule alone.
    """
    ledger = build_quality_ledger(read_documents(spark, data_dir))
    verdicts = apply_policy(ledger, STANDARD_POLICY).withColumns(
        {
            "base_failed": ~BASE_POLICY.keeps(col("failure_bits")),
            "sole_rule": when(size("failed_rules") == 1, col("failed_rules")[0]),
        }
    )
    ablations = compute_ablations(ledger, STANDARD_POLICY).select(
        col("rule").alias("sole_rule"), "failing_alone"
    )
    return verdicts.join(broadcast(ablations), "sole_rule", "left").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "failure_bits",
            "policy_version",
            "sole_rule",
            col("failing_alone").alias("sole_rule_rejects"),
        ),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and holding out the rest to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = train_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), BpeTokenizer.load(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def class_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class bigram model trained on six sevenths of them, alongside a unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = train_class_bigrams(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    encoded = encode_documents(
        read_documents(spark, data_dir),
        BpeTokenizer.load(WORD_TOKENIZER),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating duplicates."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    sharded = shard_documents(docs, NUM_SHARDS, keep=["text_crc32"])
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product neighbors of every fiftieth embedding, quantized to eight fractional bits."""
    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors, is_query=col("vec_id") % 50 == 0, k=5)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, its highest-coverage match, and all matches as JSON."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    best_match = get(
        "matches",
        array_position("matches.coverage", array_max("matches.coverage")).cast("int")
        - 1,
    )
    return scanned.select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join("licenses", ",").alias("licenses"),
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        best_match["start"].alias("span_start"),
        best_match["end"].alias("span_end"),
        to_json("matches").alias("matches"),
    )


QUERIES: tuple[Callable[[SparkSession, str], DataFrame], ...] = (
    language_predictions,
    quality_verdicts,
    class_lm_scores,
    license_findings,
    simhash_groups,
    nearest_embeddings,
    token_counts,
    bpe_round_trip,
    packed_sequences,
    document_shards,
)

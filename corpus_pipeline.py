"""Convert raw documents to training sequences: language ID, quality filtering, near-deduplication and packing.

Every stage processes the full text and returns an empty DataFrame for empty input. The three filter stages pass
retained rows through unchanged, preserving all columns regardless of their names or null values.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_documents
from tillhouse.llm.language_id import train_language_identifier
from tillhouse.llm.quality_rules import STANDARD_POLICY, filter_by_policy
from tillhouse.llm.queries import build_packing_manifest
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.scratch import ScratchTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop the documents it rejects.

    Null texts and texts without letters are always dropped; if no document is labelled, nothing else is. Unlabelled
    documents and duplicate rows are classified like any other row. Ties between languages are rejected.
    """
    return train_language_identifier(docs).keep_accepted(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any rule of the standard quality policy.

    Null and empty texts fail the minimum word count. Ratio thresholds are inclusive; duplicates get the same result.
    """
    return filter_by_policy(docs, STANDARD_POLICY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id (nulls last).

    Identical rows are deduplicated too. Null texts and texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the manifest that assigns each document piece a position in a training sequence.

    A null or empty text yields one piece containing only the EOS token. Every row is packed, even if its id is null
    or duplicated. Pieces of equal length are ordered by content hash, and other columns are ignored.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    scratch_tables = ScratchTables()
    for _, stage in STAGES:
        docs = scratch_tables.materialize(stage(spark, docs, sf_dir))
        scratch_tables.keep_only(docs)
    return docs

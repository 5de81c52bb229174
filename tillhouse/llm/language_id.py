"""Identify document languages with a classifier trained on the corpus's own labels."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    xxhash64,
)

from tillhouse.llm.arrays import SLICE_BYTES, slice_bounds
from tillhouse.llm.corpus import sanitized_text
from tillhouse.llm.subword_classifier import SubwordClassifier
from tillhouse.operators.tasks import prepare_python_tasks

logger = logging.getLogger(__name__)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_STEPS_PER_TEXT, _FEWEST_STEPS = 8, 8000
_OVERSAMPLING = 4
_SAMPLE_KEY_RANGE = 2**48


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier whose scores are calibrated probabilities over the trained ``languages``.

    A prediction is rejected if its score, multiplied by the probability that the text is in any trained language,
    is below ``min_confidence``.
    """

    languages: tuple[str, ...]
    classifier: SubwordClassifier | None
    min_confidence: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row, in one scan without a shuffle.

        Predictions use the full text and no other features. Null texts and texts without letters are labelled ``und``
        with score 0 and rejected. If no languages were trained, all other texts are also ``und`` but are not
        rejected, since there is no evidence against them. Ties are broken alphabetically. Null IDs and duplicate
        rows are preserved, other columns are ignored, and empty input returns no rows.
        """
        return docs.select(
            "doc_id", self._verdict(docs.sparkSession).alias("verdict")
        ).select("doc_id", "verdict.*")

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rows whose prediction is rejected, leaving all columns unchanged."""
        return docs.filter(~self._verdict(docs.sparkSession).rejected)

    def _verdict(self, spark: SparkSession) -> Column:
        prepare_python_tasks(spark)
        model_bc = spark.sparkContext.broadcast(self)

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            slices = slice_bounds(pc.binary_length(texts).to_numpy(), SLICE_BYTES // 2)
            return pa.concat_arrays(
                [model_bc.value._judge(texts[start:end]) for start, end in slices]
            )

        return predict_language(sanitized_text())

    def _judge(self, texts: pa.Array) -> pa.Array:
        # Column 0 represents "undetermined", which argmax selects when all probabilities are zero.
        probs = np.zeros((len(texts), len(self.languages) + 1))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.classifier:
            probs[:, 1:] = self.classifier.probabilities(texts) * has_letter[:, None]
        language = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        max_prob = probs.max(axis=1)
        score = np.divide(
            max_prob, probs.sum(axis=1), out=np.zeros_like(max_prob), where=max_prob > 0
        )
        is_low_confidence = max_prob < self.min_confidence if self.classifier else False
        return pa.StructArray.from_arrays(
            [language, score, is_low_confidence | ~has_letter],
            ["lang_pred", "score", "rejected"],
        )


def train_language_identifier(
    docs: DataFrame,
    sample_rows: int = 2000,
    sample_bytes: int = 8 * 1024 * 1024,
    min_confidence: float = 0.65,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on a stratified sample of the rows that have a ``lang`` label and at least one letter in ``text``.

    Only the sampled texts are collected to the driver. Each language gets an equal share of ``sample_rows`` and
    ``sample_bytes``; only its last text may exceed the byte budget. Texts are deduplicated, and sampling depends
    only on content, not on row order or partitioning. If there are more languages than ``sample_rows``, only the
    most frequent are sampled.

    When two labels are indistinguishable from the text, such as a few ``EN`` among many ``en``, the more frequent
    one is predicted. Priors use the square root of the frequency so that majority languages do not dominate
    predictions on a minority language's texts.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    distinct_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("text").alias("count")
    )
    lang_counts = dict(distinct_counts.orderBy(desc("count"), "lang").take(sample_rows))
    sample = (
        _sample_per_language(labelled, lang_counts, sample_rows, sample_bytes, seed)
        if lang_counts
        else []
    )
    if not sample:
        return LanguageIdentifier((), None, min_confidence)
    lang_codes, texts = zip(*sample)
    languages, labels = np.unique(lang_codes, return_inverse=True)
    num_steps = max(_FEWEST_STEPS, _STEPS_PER_TEXT * len(texts))
    priors = np.sqrt([lang_counts[language] for language in languages])
    classifier = SubwordClassifier.fit(
        pa.array(texts), labels, num_steps, seed
    ).with_priors(priors)
    return LanguageIdentifier(tuple(languages.tolist()), classifier, min_confidence)


def _sample_per_language(
    labelled: DataFrame,
    lang_counts: dict[str, int],
    sample_rows: int,
    sample_bytes: int,
    seed: int,
) -> list[tuple]:
    """Sample each language's texts with the lowest hashes. Hashes far above the cutoff are filtered in the scan."""
    rows_per_lang = sample_rows // len(lang_counts)
    fractions = map_from_arrays(
        lit(list(lang_counts)),
        lit([_OVERSAMPLING * rows_per_lang / count for count in lang_counts.values()]),
    )
    hashed = labelled.withColumn(
        "ticket",
        pmod(xxhash64(lit(seed), "text"), lit(_SAMPLE_KEY_RANGE)) / _SAMPLE_KEY_RANGE,
    )
    candidates = hashed.filter(col("ticket") < fractions[col("lang")]).withColumn(
        "text", sanitized_text()
    )
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("ticket", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_bytes = coalesce(
        F.sum(octet_length("text")).over(preceding_window), lit(0)
    )
    within_budget = (F.count("*").over(preceding_window) < rows_per_lang) & (
        preceding_bytes < sample_bytes / len(lang_counts)
    )
    sampled = (
        candidates.filter(col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn("drawn", within_budget)
        .filter("drawn")
    )
    return sorted(map(tuple, sampled.select("lang", "text").collect()))

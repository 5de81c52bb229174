"""Fuzzy string matching by edit distance without a cross join.

If a string is split into ``max_edits + 1`` segments, any string within ``max_edits`` of it contains
one segment unchanged, near its original position (Li et al., "Pass-Join", 2011). An equi-join on
segments therefore finds all matches, and the edit distance is computed only for those candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    sequence,
    substring,
)


def join_by_edit_distance(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, max_edits: int
) -> DataFrame:
    """Join rows whose strings are at most ``max_edits`` apart, and add their Levenshtein ``distance``.

    A pair appears once per matching segment. The two sides must not share any column names.
    """
    num_segments = max_edits + 1
    length = col("_length")
    segment_index = col("_piece_no")
    shift = col("_shift")
    start, end = (
        floor(length * boundary / num_segments).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )

    def explode_range(low: Column, high: Column) -> Column:
        return explode(sequence(low, high))

    def extract_segment(col_name: str, offset: Column) -> Column:
        return substring(col(col_name), offset + 1, end - start)

    segment_indices = explode_range(lit(0), lit(max_edits))
    index_df = (
        right.withColumn("_length", F.length(right_on))
        .withColumn("_piece_no", segment_indices)
        .withColumn("_piece", extract_segment(right_on, start))
    )
    # Bound the shifts: at least one unchanged segment has no more edits than segments on each side of it.
    left_length = F.length(left_on)
    probe_df = (
        left.withColumn(
            "_length",
            explode_range(
                greatest(left_length - max_edits, lit(0)), left_length + max_edits
            ),
        )
        .withColumn("_piece_no", segment_indices)
        .withColumn("_shift", explode_range(-segment_index, segment_index))
        .filter(
            (F.abs(left_length - length - shift) <= max_edits - segment_index)
            & (start + shift >= 0)
        )
        .withColumn("_piece", extract_segment(left_on, start + shift))
    )
    distance = levenshtein(left_on, right_on).cast("long").alias("distance")
    candidates = probe_df.join(index_df, ["_length", "_piece_no", "_piece"])
    return candidates.select(*left.columns, *right.columns, distance).filter(
        col("distance") <= max_edits
    )

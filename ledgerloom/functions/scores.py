"""Z-scores and threshold checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

# Scores within this tolerance of a threshold are treated as equal to it.
SCORE_TOLERANCE = 1e-9


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score of a value, or null if the standard deviation is 0."""
    return try_divide(value.cast("double") - mean, std)


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Return true if the absolute score exceeds the threshold; false for a null score."""
    return coalesce(F.abs(score) > threshold + SCORE_TOLERANCE, lit(False))

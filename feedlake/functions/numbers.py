"""Expressions for counts and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round scores to this precision before ranking so that floating-point error doesn't affect order.
SCORE_DECIMALS = 9

# Round predictions to this precision so that retraining on the same data reproduces them.
PREDICTION_DECIMALS = 6


def null_to_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return F.coalesce(count, F.lit(0))


def wilson_lower_bound(successes_col: str, trials_col: str, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, or null if there are no trials."""
    successes = F.col(successes_col).cast("double")
    trials = F.col(trials_col)
    sqrt_term = F.sqrt(
        F.try_divide(successes * (trials - successes), trials) + z * z / 4
    )
    return (successes + z * z / 2 - z * sqrt_term) / (trials + z * z)


def score_desc(score: Column | str) -> Column:
    """Return a descending sort expression on the score rounded to `SCORE_DECIMALS`."""
    return F.round(score, SCORE_DECIMALS).desc()

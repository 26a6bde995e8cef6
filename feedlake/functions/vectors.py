"""Expressions for embeddings stored as array columns. Arguments are column names or SQL.

Expressions evaluated per rating or pair are unrolled element by element. Unlike higher-order
functions, these support codegen, and sums benefit from partial aggregation before the shuffle.
Expressions evaluated per user or item use higher-order functions to keep query plans small.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 32

# A sum of unit vectors with a norm below this is treated as zero, allowing for rounding error.
NORM_EPSILON = 1e-12


def elementwise(template: str, dimensions: int = DIMENSIONS) -> Column:
    """Build a vector by substituting each element's index for `{i}` in the SQL `template`."""
    return F.expr(
        f"array({', '.join(template.format(i=i) for i in range(dimensions))})"
    )


def dot(left: str, right: str, dimensions: int = DIMENSIONS) -> Column:
    """Return the dot product of two vectors."""
    return F.expr(
        " + ".join(f"get({left}, {i}) * get({right}, {i})" for i in range(dimensions))
    )


def vector_sum(
    vector: str, weight: str | None = None, dimensions: int = DIMENSIONS
) -> Column:
    """Aggregate a group's vectors into an optionally weighted sum, ignoring null vectors."""
    factor = f"({weight}) * " if weight else ""
    return elementwise(f"sum({factor}get({vector}, {{i}}))", dimensions)


def squared_norm(vector: str) -> Column:
    """Return the squared L2 norm of a vector."""
    return F.expr(f"aggregate({vector}, 0D, (sum, x) -> sum + x * x)")


def norm(vector: str) -> Column:
    """Return the L2 norm of a vector."""
    return F.sqrt(squared_norm(vector))


def distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return norm(f"zip_with({left}, {right}, (a, b) -> a - b)")


def divide_by_scalar(vector: str, divisor: str) -> Column:
    """Divide a vector by a scalar, returning null unless the divisor is positive."""
    return F.expr(
        f"if(({divisor}) > 0, transform({vector}, x -> x / ({divisor})), NULL)"
    )

"""The sums from which least-squares problems over any number of rows can be solved."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gram_matrix(rows: DataFrame, vector: Column, size: int, weight: str) -> np.ndarray:
    """The weighted sum over all rows of the products of every two elements of an array."""
    sums = (
        rows.select(vector.alias("vector"), F.col(weight).alias("weight"))
        .select("*", F.posexplode("vector").alias("position", "value"))
        .groupBy("position")
        .agg(
            *(F.expr(f"sum(weight * value * vector[{other}])") for other in range(size))
        )
    )
    matrix = np.zeros((size, size))
    for position, *products in sums.collect():
        matrix[position] = products
    return matrix


def fit_least_squares(
    gram: np.ndarray, target: int, features: Sequence[int]
) -> tuple[np.ndarray, float]:
    """Coefficients and squared error of the best fit of one column by others."""
    features = list(features)
    products = gram[np.ix_(features, features)]
    towards = gram[features, target]
    lengths = np.sqrt(np.diag(products))
    lengths[lengths == 0] = 1
    scaled = np.linalg.lstsq(
        products / np.outer(lengths, lengths), towards / lengths, rcond=1e-13
    )
    coefficients = scaled[0] / lengths
    return coefficients, float(gram[target, target] - coefficients @ towards)

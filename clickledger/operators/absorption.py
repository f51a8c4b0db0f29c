"""Absorption probabilities: how likely a Markov chain is to end in a payment from each state.

A chain is given as transition counts ``n`` from ``state`` to ``next``. A null ``next`` terminates
the path, in a payment if ``paid``. The probabilities x solve x = b + Qx, where Q is the transition
matrix between transient states and b holds the probabilities of immediate payment.
"""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.joins import fits_broadcast, join_lookup
from clickledger.operators.least_squares import gram_matrix, fit_least_squares
from clickledger.sources.folders import materialize

_MAX_SEARCH_DIRECTIONS = 30
_TOLERANCE = 1e-10


class DenseMarkovChain:
    """A Markov chain over a small, fixed state space (e.g. channels), solved on the driver."""

    def __init__(self, transitions: DataFrame):
        counts = transitions.select("state", "next", "paid", "n").toArrow().to_pandas()
        source, states = counts["state"].factorize(sort=True)
        target = states.get_indexer(counts["next"])
        n = counts["n"].to_numpy(float)
        is_terminal = target < 0
        self.states = list(states)
        self.visits = np.bincount(source, n, len(states))
        self.payments = np.bincount(
            source, n * is_terminal * counts["paid"].to_numpy(), len(states)
        )
        self.moves = np.zeros((len(states), len(states)))
        np.add.at(
            self.moves, (source[~is_terminal], target[~is_terminal]), n[~is_terminal]
        )

    def pay_chances(self, removed_state: str | None = None) -> np.ndarray:
        """Return each state's payment probability. Paths entering ``removed_state`` never pay."""
        keep_mask = np.array(
            [state != removed_state for state in self.states], dtype=bool
        )
        system_matrix = (np.diag(self.visits) - self.moves)[
            np.ix_(keep_mask, keep_mask)
        ]
        probabilities = np.zeros(len(keep_mask))
        probabilities[keep_mask] = np.linalg.solve(
            system_matrix, self.payments[keep_mask]
        )
        return probabilities

    def expected_payers(self, removed_state: str | None = None) -> float:
        """Return the expected number of paths that end in a payment."""
        start_counts = self.visits - self.moves.sum(axis=0)
        return float(start_counts @ self.pay_chances(removed_state))


def pay_chances(transitions: DataFrame) -> DataFrame:
    """Return each ``state`` with its payment probability as ``chance``, for any number of states.

    Uses the generalised conjugate residual method (Eisenstat, Elman and Schultz, 1983). Q is
    applied as a join, so ``transitions`` is read repeatedly. Fixed-point iteration needs about one
    iteration per step of a path, and a shared login's path has millions of steps. Here each
    iteration takes the residual as a new search direction, multiplies it by I - Q, and updates x
    by the linear combination of recent directions that minimizes the residual. Weighting states by
    their traffic makes Q a contraction, so every iteration reduces the error.
    """
    # Drop self-loops, which don't affect absorption probabilities.
    outgoing = transitions.where(~F.col("state").eqNullSafe(F.col("next")))
    transient_edges = outgoing.dropna(subset="next")
    vectors = materialize(
        outgoing.groupBy("state").agg(
            F.sum("n").alias("exits"),
            F.lit(0.0).alias("x"),
            F.expr("sum(IF(next IS NULL AND paid, n, 0)) / sum(n) AS residual"),
            *(
                F.array().cast("array<double>").alias(name)
                for name in ("directions", "effects")
            ),
        )
    )
    # Spark estimates the size of the residuals from files that also hold the search directions.
    # As those grow, it would shuffle and sort all transitions in every iteration without a hint.
    can_broadcast = fits_broadcast(vectors.select("state", "residual"))
    previous_error = float("inf")
    for iteration in count():
        residuals = vectors.selectExpr("state AS next", "residual")
        joined = join_lookup(
            transient_edges,
            F.broadcast(residuals) if can_broadcast else residuals,
            ["next"],
        )
        residual_sums = joined.groupBy("state").agg(
            F.expr("sum(n * residual) AS onward")
        )
        matvec = F.expr("residual - coalesce(onward, 0) / exits")
        new_vectors = {"directions": F.col("residual"), "effects": matvec}
        updated_arrays = {
            name: F.array_prepend(name, value) for name, value in new_vectors.items()
        }
        extended = vectors.join(residual_sums, "state", "left").withColumns(
            updated_arrays
        )
        vectors = materialize(extended.drop("onward"))

        size = min(iteration, _MAX_SEARCH_DIRECTIONS) + 1
        gram = gram_matrix(
            vectors, F.array_append("effects", F.col("residual")), size + 1, "exits"
        )
        # Stop on convergence, or when the error stalls at the limit of floating-point precision.
        if not _TOLERANCE**2 < gram[size, size] < previous_error:
            return vectors.selectExpr("state", "x AS chance")
        vectors = _apply_solver_step(vectors, gram)
        previous_error = gram[size, size]


def _apply_solver_step(vectors: DataFrame, gram: np.ndarray) -> DataFrame:
    """Take the minimum-residual step and orthogonalize the newest direction against older ones."""
    size = len(gram) - 1
    step_coeffs, _ = fit_least_squares(gram, target=size, features=range(size))
    projection_coeffs, _ = fit_least_squares(gram, target=0, features=range(1, size))

    def linear_combination(name: str, coeffs: np.ndarray) -> Column:
        terms = (f"{coeff!r}D * {name}[{i}]" for i, coeff in enumerate(coeffs.tolist()))
        return F.expr(" + ".join(terms))

    def update_basis(name: str) -> Column:
        older_vectors = F.slice(name, 2, _MAX_SEARCH_DIRECTIONS - 1)
        return F.array_prepend(
            older_vectors, linear_combination(name, np.append(1, -projection_coeffs))
        )

    return vectors.withColumns(
        {
            "x": F.col("x") + linear_combination("directions", step_coeffs),
            "residual": F.col("residual") - linear_combination("effects", step_coeffs),
            "directions": update_basis("directions"),
            "effects": update_basis("effects"),
        }
    )

"""Least squares with any design, collinear columns included, from triangular factors.

Each task reduces its rows to the triangular factor of their QR decomposition, which has no more
rows than columns.  Stacked factors are reduced again, so the last step sees one small matrix
whose singular values are those of the whole design, to full precision.
"""

import numpy as np
import pyarrow as pa

from ..session import ship_package

#: Tasks that reduce the factors of all others before the last step.
STEPS = 64


def _stacked(width):
    return lambda batch: np.concatenate([np.asarray(x.values).reshape(-1, width) for x in batch.column("factor")])


def _factor(batches, encode, width):
    """Triangular factor of all rows in ``batches``, or the rows themselves if they are fewer than columns."""
    held = np.zeros((0, width))
    for batch in batches:
        held = np.concatenate([held, encode(batch)])
        if len(held) > width:
            held = np.linalg.qr(held, mode="r")
    return held


def smallest_solution(rows, encode, terms, tolerance=1e-9):
    """Coefficients (term, coef) that minimise the squared error and, of all that do, have the least sum of squares.

    ``encode`` turns a record batch of ``rows`` into a matrix with a column for each of ``terms`` and
    the target as the last.  Singular values below ``tolerance`` of the largest count as 0.
    Without rows there is no result.
    """
    width = len(terms) + 1
    ship_package(rows.sparkSession)

    def reduced(read):
        def run(batches):
            held = _factor(batches, read, width)
            if len(held):
                yield pa.RecordBatch.from_arrays([pa.array([held.ravel()], pa.list_(pa.float64()))], ["factor"])

        return run

    def solved(batches):
        held = _factor(batches, _stacked(width), width)
        if len(held):
            coef = np.linalg.lstsq(held[:, :-1], held[:, -1], rcond=tolerance)[0]
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(coef)], ["term", "coef"])

    factors = rows.mapInArrow(reduced(encode), "factor array<double>").repartition(STEPS)
    factors = factors.mapInArrow(reduced(_stacked(width)), "factor array<double>")
    return factors.repartition(1).mapInArrow(solved, "term string, coef double")

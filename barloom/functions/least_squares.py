"""Least squares by QR decomposition of a design matrix whose last column is the response.

The R factor has one row per column regardless of the number of observations, and stacked factors
can replace their stacked design matrices. This allows one regression to be distributed across tasks.
"""

import numpy as np

# A column is collinear if less than this fraction of its norm remains after projecting out the preceding columns.
COLLINEARITY_TOLERANCE = 1e-10


def compute_r_factor(*blocks: np.ndarray) -> np.ndarray:
    """Stack the row blocks and return the R factor of their QR decomposition."""
    return np.linalg.qr(np.vstack(blocks), mode="r")


def is_degenerate(r_factor: np.ndarray) -> bool:
    """Return whether the regressors are linearly dependent or fit the response perfectly."""
    if r_factor.shape[0] < r_factor.shape[1]:
        return True
    return not np.all(
        np.abs(np.diag(r_factor))
        > COLLINEARITY_TOLERANCE * np.linalg.norm(r_factor, axis=0)
    )


def residual_sums_of_squares(r_factor: np.ndarray) -> np.ndarray:
    """Return an array whose entry k is the residual sum of squares of the fit on the first k regressors."""
    return np.cumsum(r_factor[::-1, -1] ** 2)[::-1]


def lag_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build a matrix with columns for lags 0 through `lags`, omitting rows with incomplete history."""
    if len(values) <= lags:
        return np.empty((0, lags + 1))
    return np.lib.stride_tricks.sliding_window_view(values, lags + 1)[:, ::-1]

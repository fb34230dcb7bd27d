"""Pearson correlation between two blocks of series with missing values, for use within a single task."""

import numpy as np

# A variance this small relative to its sum of squares indicates catastrophic cancellation.
_CANCELLATION_LIMIT = 1e-4


def pairwise_pearson(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and correlation for each pair of rows from `left` and `right`.

    The overlap is the set of positions where neither row is NaN. The correlation is NaN if the
    overlap has fewer than two observations or either row is constant over it.
    """
    with np.errstate(all="ignore"):
        return _pairwise_pearson(left, right)


def standardise_rows(series: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise rows so that their dot products are correlations.

    Rows must have no missing values. Constant rows become NaN.
    """
    with np.errstate(all="ignore"):
        centred = _centre_and_scale(series)
        return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _pairwise_pearson(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_x, has_y = ~np.isnan(left), ~np.isnan(right)
    mask_x = has_x.astype(float)
    mask_y = has_y.astype(float)
    x = _centre_and_scale(left)
    y = _centre_and_scale(right)

    n_obs = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    sq_dev_x = sum_sq_x - sum_x**2 / n_obs
    sq_dev_y = sum_sq_y - sum_y**2 / n_obs
    corr = (x @ y.T - sum_x * sum_y / n_obs) / np.sqrt(sq_dev_x * sq_dev_y)
    corr[n_obs < 2] = np.nan

    is_unstable = (n_obs >= 2) & (
        (sq_dev_x < _CANCELLATION_LIMIT * sum_sq_x)
        | (sq_dev_y < _CANCELLATION_LIMIT * sum_sq_y)
    )
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        unstable_cols = is_unstable[row]
        overlap = has_x[row] & has_y[unstable_cols]
        a = _centre_and_scale(np.where(overlap, left[row], np.nan))
        b = _centre_and_scale(np.where(overlap, right[unstable_cols], np.nan))
        corr[row, unstable_cols] = (a * b).sum(1) / np.sqrt(
            (a * a).sum(1) * (b * b).sum(1)
        )
    return n_obs.astype(np.int64), np.clip(corr, -1.0, 1.0)


def _centre_and_scale(series: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and divide by its range. NaNs and constant rows become exactly 0."""
    row_min = np.fmin.reduce(series, axis=1, keepdims=True)
    row_max = np.fmax.reduce(series, axis=1, keepdims=True)
    scaled = (series - row_min) / (row_max - row_min)
    n_obs = (~np.isnan(series)).sum(axis=1, keepdims=True)
    mean = (
        row_min + (row_max - row_min) * np.nansum(scaled, axis=1, keepdims=True) / n_obs
    )
    return np.nan_to_num((series - mean) / (row_max - row_min))

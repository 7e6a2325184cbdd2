"""Fit a Gaussian mixture model to the speed distribution.

Speeds have one decimal place and a maximum of 250, so Spark aggregates any number of trips into at most
2,501 histogram bins. The histogram is a sufficient statistic, so fitting needs no further pass over the data.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.operators.pairing import distinct_trips, filter_plausible_trips
from roadspan.settings import DEFAULT_RULES, Rules
from roadspan.sources.tables import read_detections

# Matches the speed resolution. A narrower component would collapse onto a single repeated value.
MIN_STDDEV_KMH = 0.1

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-7
_SCHEMA = (
    "component int, trips bigint, weight double, mean_kmh double, stddev_kmh double"
)

_log = logging.getLogger(__name__)


class Mixture(NamedTuple):
    """A fitted Gaussian mixture and its mean log-likelihood per observation."""

    log_likelihood: float
    weights: np.ndarray
    means: np.ndarray
    stddevs: np.ndarray
    converged: bool = False


def _run_em(
    values: np.ndarray, freqs: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> Mixture:
    """Run expectation-maximisation from one initialisation until convergence or the iteration limit."""
    fit = Mixture(
        -np.inf,
        np.full(len(means), 1 / len(means)),
        means,
        np.maximum(stddevs, MIN_STDDEV_KMH),
    )
    x = values[:, None]
    for _ in range(_MAX_ITERATIONS):
        z_scores = (x - fit.means) / fit.stddevs
        log_joint = (
            np.log(fit.weights / fit.stddevs / np.sqrt(2 * np.pi)) - z_scores**2 / 2
        )
        log_density = np.logaddexp.reduce(log_joint, axis=1)
        log_likelihood = float(freqs @ log_density)
        if log_likelihood - fit.log_likelihood < _CONVERGENCE_TOLERANCE:
            return fit._replace(converged=True)
        responsibilities = (
            np.maximum(np.exp(log_joint - log_density[:, None]), 1e-100)
            * freqs[:, None]
        )
        weights = responsibilities.sum(axis=0)
        means = values @ responsibilities / weights
        stddevs = np.sqrt((responsibilities * (x - means) ** 2).sum(axis=0) / weights)
        fit = Mixture(
            log_likelihood, weights, means, np.maximum(stddevs, MIN_STDDEV_KMH)
        )
    return fit


def fit_mixture(values: np.ndarray, counts: np.ndarray, n_components: int) -> Mixture:
    """Fit a sorted histogram from separated and nested initialisations and return the highest-likelihood mixture."""
    freqs = counts / counts.sum()
    stddev = np.sqrt(np.cov(values, aweights=freqs, ddof=0))

    def spaced_quantiles(lower: float, upper: float) -> np.ndarray:
        return np.quantile(
            values,
            np.linspace(lower, upper, n_components),
            weights=freqs,
            method="inverted_cdf",
        )

    initial_params = [
        (spaced_quantiles(0.05, 0.95), np.full(n_components, stddev / 2)),
        (spaced_quantiles(0.0, 1.0), np.full(n_components, stddev)),
        (spaced_quantiles(0.05, 0.7), np.geomspace(stddev / 4, stddev, n_components)),
        (
            spaced_quantiles(0.5, 0.5),
            np.geomspace(stddev / 4, stddev * 2, n_components),
        ),
    ]
    return max(
        (_run_em(values, freqs, *params) for params in initial_params),
        key=lambda fit: fit.log_likelihood,
    )


def fit_speed_components(trips: DataFrame, n_components: int = 3) -> DataFrame:
    """Fit plausible speeds and return one row per component, slowest first, or no rows if too few are distinct."""
    histogram = sorted(
        filter_plausible_trips(trips).groupBy("avg_speed_kmh").count().collect()
    )
    rows = []
    if len(histogram) >= n_components:
        speeds, counts = (np.array(column) for column in zip(*histogram, strict=True))
        fit = fit_mixture(speeds, counts, n_components)
        if not fit.converged:
            _log.warning(
                "the speed mixture was still improving after %d steps", _MAX_ITERATIONS
            )
        rows = [
            (
                component_id,
                int(counts.sum()),
                float(fit.weights[i]),
                float(fit.means[i]),
                float(fit.stddevs[i]),
            )
            for component_id, i in enumerate(np.argsort(fit.means), start=1)
        ]
    components = F.array(*[F.struct(*map(F.lit, row)) for row in rows]).cast(
        f"array<struct<{_SCHEMA}>>"
    )
    return trips.sparkSession.tvf.inline(components)


def speed_mixture(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit a three-component speed mixture, e.g. congested, free-flowing and high-variance traffic."""
    return fit_speed_components(distinct_trips(read_detections(spark, data_dir), rules))

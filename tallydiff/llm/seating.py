"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables serving each dish. A
Gibbs step therefore reseats all customers of a dish at once, sampling that number from its
conditional distribution with the table sizes marginalized out (Teh 2006):

    P(t tables) ~ S(c, t) * p^t * product over i < t of (strength + discount * (other_tables + i))

Here ``c`` is the number of customers, ``p`` the dish's probability in the parent restaurant,
``other_tables`` the restaurant's table count for other dishes, and ``S`` the generalised Stirling
number.
"""

from typing import NamedTuple

import numpy as np

from tallydiff.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sum_by_run,
    split_by_weight,
)

_MAX_EXACT_CUSTOMERS = 512
# Table counts further from the mode than this radius plus 8 * sqrt(mode) have negligible mass.
_MIN_WINDOW_RADIUS = 24
_CHOICES_PER_BATCH = 1 << 17


class PitmanYorPrior(NamedTuple):
    """The parameters of a Pitman-Yor process: ``0 < discount < 1`` and ``strength > 0``."""

    discount: float
    strength: float

    def escape_mass(self, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalized weight of backing off to the parent, given the table count."""
        return self.strength + self.discount * tables


class TableCountSampler:
    """Vectorized sampler of per-dish table counts."""

    def __init__(self, prior: PitmanYorPrior):
        if not (0 < prior.discount < 1 and prior.strength > 0):
            raise ValueError(f"Not a usable prior: {prior}")
        self.prior = prior
        self._exact_ratios = _exact_stirling_ratios(prior.discount)
        self._saddle_points = _saddle_points(prior.discount)

    def draw(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent_probs: np.ndarray,
        uniforms: np.ndarray,
    ) -> np.ndarray:
        """Sample table counts by inverse CDF, given one uniform random number per dish."""
        tables = np.minimum(customers, 1).astype(np.int64)
        active = np.flatnonzero(customers > 1)
        customers, other_tables, parent_probs = (
            customers[active].astype(np.int64),
            other_tables[active],
            parent_probs[active],
        )
        modes = self._modes(customers, other_tables, parent_probs)
        radius = _MIN_WINDOW_RADIUS + 8 * np.sqrt(modes).astype(np.int64)
        min_tables = np.maximum(modes - radius, 1)
        n_choices = np.minimum(modes + radius, customers) - min_tables + 1

        for batch in split_by_weight(n_choices, _CHOICES_PER_BATCH):
            sizes = n_choices[batch]
            dish_idx, starts = lengths_to_run_ids(sizes), lengths_to_offsets(sizes)[:-1]
            dish_params = (
                values[batch][dish_idx]
                for values in (customers, other_tables, parent_probs)
            )
            log_odds = self._log_odds(
                concat_ranges(min_tables[batch], sizes), *dish_params
            )
            log_weights = np.cumsum(log_odds) - log_odds
            weights = np.exp(
                log_weights - np.maximum.reduceat(log_weights, starts)[dish_idx]
            )
            cum_weights = np.cumsum(weights)
            thresholds = (
                cum_weights[starts]
                - weights[starts]
                + uniforms[active[batch]] * sum_by_run(weights, sizes)
            )
            choice_idx = sum_by_run(cum_weights <= thresholds[dish_idx], sizes)
            tables[active[batch]] = min_tables[batch] + np.minimum(
                choice_idx, sizes - 1
            )
        return tables

    def log_stirling_ratio(
        self, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return ``log S(c, t + 1) - log S(c, t)`` for ``t < c``.

        Uses a saddle-point approximation for large ``c``.
        """
        is_large = customers > _MAX_EXACT_CUSTOMERS
        ratios = self._exact_ratios[
            np.where(is_large, 0, customers), np.where(is_large, 0, tables)
        ]
        c, t = customers[is_large], tables[is_large]
        ratios[is_large] = np.interp(
            np.log((c - t) / t), *self._saddle_points
        ) - np.log(t)
        return ratios

    def _log_odds(
        self,
        tables: np.ndarray,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent_probs: np.ndarray,
    ) -> np.ndarray:
        """Return ``log P(t + 1) - log P(t)``, which decreases with the table count ``t``."""
        tables = np.minimum(tables, customers - 1)
        log_new_table_weight = np.log(
            self.prior.escape_mass(other_tables + tables) * parent_probs
        )
        return log_new_table_weight + self.log_stirling_ratio(customers, tables)

    def _modes(
        self, customers: np.ndarray, other_tables: np.ndarray, parent_probs: np.ndarray
    ) -> np.ndarray:
        """Find the most likely table counts by binary search.

        Dishes with few customers are skipped, since their sampling window covers every count.
        """
        low = np.ones_like(customers)
        high = customers.copy()
        active = np.flatnonzero(customers > _MIN_WINDOW_RADIUS)
        while len(active):
            mid = (low[active] + high[active]) // 2
            increasing = (
                self._log_odds(
                    mid, customers[active], other_tables[active], parent_probs[active]
                )
                > 0
            )
            low[active[increasing]], high[active[~increasing]] = (
                mid[increasing] + 1,
                mid[~increasing],
            )
            active = active[low[active] < high[active]]
        return low


def _exact_stirling_ratios(discount: float) -> np.ndarray:
    """Tabulate log ratios using ``S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t)``."""
    ratios = np.zeros((_MAX_EXACT_CUSTOMERS + 1, _MAX_EXACT_CUSTOMERS))
    log_stirling = np.zeros(1)
    for c in range(1, _MAX_EXACT_CUSTOMERS):
        existing_table_term = log_stirling + np.log(c - discount * np.arange(1, c + 1))
        log_stirling = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, log_stirling)
        )
        ratios[c + 1, 1 : c + 1] = np.diff(log_stirling)
    return ratios


def _saddle_points(discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Tabulate ``log(c / t - 1)`` and ``log g(z)`` on a grid of ``z``.

    ``S(c, t)`` is ``c! / t!`` times the coefficient of ``z^c`` in ``g(z)^t``, where ``g(z)`` is
    ``(1 - (1 - z)^discount) / discount``. The saddle point lies at ``z g'(z) / g(z) = c / t``.
    """
    logits = np.linspace(-18, 600, 12_000)
    log_z = -np.logaddexp(0, -logits)
    log_one_minus_z = -np.logaddexp(0, logits)
    log_g = np.log(-np.expm1(discount * log_one_minus_z) / discount)
    return np.log(np.expm1(log_z + (discount - 1) * log_one_minus_z - log_g)), log_g

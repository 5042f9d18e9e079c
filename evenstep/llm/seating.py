"""Gibbs step for the Pitman-Yor Chinese restaurant process: resample one dish's seating, conditioned on the rest.

Predictions depend on a seating arrangement only through its table count, so the count is sampled directly. The
arrangements of c customers at t tables have total weight S(c, t), a generalised Stirling number (Teh, 2006), times the
weight of each new table: (strength + discount * existing tables) * the parent's probability of the dish.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np

from evenstep.llm.arrays import splitmix64

# Stirling numbers are cached for up to this many customers and computed row by row beyond that.
_MAX_TABULATED = 512
_FIXED_POINT_ITERATIONS = 24


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Map each seed to a uniform sample in the open interval (0, 1)."""
    return ((splitmix64(seeds).view(np.uint64) >> 12) + 0.5) / 2**52


class TableCountSampler:
    """Samples table counts for restaurants that share a ``discount`` and ``strength``.

    Dishes with more than ``max_exact_customers`` customers use a normal approximation of the conditional
    distribution. Pass None to always sample exactly.
    """

    def __init__(
        self, discount: float, strength: float, max_exact_customers: int | None
    ) -> None:
        self._discount = discount
        self._strength = strength
        self._exact_customers = (
            np.inf if max_exact_customers is None else max(max_exact_customers, 1)
        )
        self._log_stirling = np.zeros((1, 1))

    def draw(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        p_parent: np.ndarray,
        p_step: float,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Sample a new table count for each dish. Results are deterministic per seed, so task retries are safe.

        Args:
            customers: Customer count of each dish in its restaurant.
            other_tables: Number of tables serving other dishes in the same restaurant.
            p_parent: Parent restaurant's probability of the dish when this restaurant has one table serving it.
            p_step: Increase in that probability per additional table, each of which adds a customer to the parent.
        """
        tables = np.minimum(customers, 1)
        base = self._strength + self._discount * other_tables

        def table_weight(dishes: np.ndarray, n_tables: np.ndarray) -> np.ndarray:
            return (base[dishes] + self._discount * n_tables) * (
                p_parent[dishes] + p_step * (n_tables - 1)
            )

        def sample_exact(dishes: np.ndarray, logits: np.ndarray) -> None:
            logits[:, 1:] += np.log(
                table_weight(dishes[:, None], np.arange(1, logits.shape[1]))
            ).cumsum(axis=1)
            cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            tables[dishes] += (
                cumulative < _uniform(seeds[dishes])[:, None] * cumulative[:, -1:]
            ).sum(axis=1)

        exact_dishes = np.flatnonzero(
            (customers > 1) & (customers <= self._exact_customers)
        )
        widths = 1 << np.frexp(customers[exact_dishes] - 1)[1].astype(np.int64)
        for width in np.unique(widths[widths <= _MAX_TABULATED])[::-1].tolist():
            dishes = exact_dishes[widths == width]
            sample_exact(
                dishes, self._stirling_up_to(width)[customers[dishes], 1 : width + 1]
            )
        uncached = exact_dishes[widths > _MAX_TABULATED]
        for n_customers, row in enumerate(
            islice(self._stirling_rows(), customers[uncached].max(initial=0) + 1)
        ):
            for dish in uncached[customers[uncached] == n_customers]:
                sample_exact(np.array([dish]), row[None, 1:].copy())
        if len(approx_dishes := np.flatnonzero(customers > self._exact_customers)):
            mean = np.ones(len(approx_dishes))
            # The weight of a new table grows with the table count, so solve for the mean by fixed-point iteration.
            for _ in range(_FIXED_POINT_ITERATIONS):
                mean, std = self._normal_limit(
                    customers[approx_dishes], table_weight(approx_dishes, mean)
                )
            u1 = _uniform(seeds[approx_dishes])
            u2 = _uniform(splitmix64(seeds[approx_dishes]))
            normal = np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)
            tables[approx_dishes] = np.clip(
                np.rint(mean + std * normal), 1, customers[approx_dishes]
            )
        return tables

    def _stirling_rows(self) -> Iterator[np.ndarray]:
        """Yield the rows log S(c, 0..c) for c = 0, 1, 2 and so on."""
        row = np.zeros(1)
        for c in count():
            yield row
            existing_table_term = row[1:] + np.log(
                c - self._discount * np.arange(1, c + 1)
            )
            row = np.append(
                -np.inf, np.logaddexp(row, np.append(existing_table_term, -np.inf))
            )

    def _stirling_up_to(self, n: int) -> np.ndarray:
        """Return the cached matrix of log S(c, t), growing it if needed to cover all c and t up to ``n``."""
        if len(self._log_stirling) <= n:
            self._log_stirling = np.full((n + 1, n + 1), -np.inf)
            for c, row in enumerate(islice(self._stirling_rows(), n + 1)):
                self._log_stirling[c, : c + 1] = row
        return self._log_stirling

    def _normal_limit(
        self, customers: np.ndarray, table_weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the asymptotic mean and standard deviation of the table count, for a fixed weight per new table.

        The numbers of tables of each size are independent Poisson variables, conditioned on the total customer count.
        They are exponentially tilted by z = 1 / (1 + exp(-tilt)) until that constraint holds in expectation, where the
        expected customer count is table_weight * z * (1 - z) ** (discount - 1).
        """
        discount = self._discount
        other_customers = customers - 1
        target = np.log(other_customers / table_weight)
        tilt = np.where(target > 0, target / (1 - discount), target)
        for _ in range(6):
            log_z = -np.logaddexp(0, -tilt)
            log_one_minus_z = -np.logaddexp(0, tilt)
            tilt -= (log_z + (discount - 1) * log_one_minus_z - target) / (
                1 - discount * np.exp(log_z)
            )
        mean = -table_weight / discount * np.expm1(discount * log_one_minus_z)
        variance = mean - other_customers * np.exp(log_one_minus_z) / (
            1 - discount * np.exp(log_z)
        )
        return 1 + mean, np.sqrt(np.maximum(variance, 0))

"""Vectorized Gibbs sampling of seating arrangements in Pitman-Yor Chinese restaurant processes.

In the standard terminology, a restaurant is an n-gram context, a dish is a word in that context,
and a customer is one observation of that word.

Predictions depend on a seating only through the number of tables that serve each dish. With
discount d, a dish with c customers has t tables with probability proportional to
S(c, t) * rate ** t, where S is a generalized Stirling number (Teh, 2006). The rate is the dish's
probability in the parent restaurant times one auxiliary variable per restaurant. Given those,
dishes are conditionally independent, so all of them are resampled in one step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Largest customer count sampled exactly; larger dishes use a saddle-point approximation.
MAX_EXACT_CUSTOMERS = 64
DISCOUNTS = np.array([*np.arange(1, 19) / 20, 0.92, 0.94, 0.96, 0.98, 0.99])
STRENGTHS = 2.0 ** np.arange(-4, 17)


@dataclass(frozen=True)
class Prior:
    discount: float = 0.75
    strength: float = 1.0


def log_stirling(discount: float | np.ndarray) -> np.ndarray:
    """Return log S(c, t) indexed by ``[c, t]``, with extra axes for an array of discounts."""
    size = MAX_EXACT_CUSTOMERS + 1
    stirling = np.zeros((size, size, *np.shape(discount)))
    stirling[0, 0] = 1
    table_discounts = np.multiply.outer(np.arange(1, size), discount)
    for c in range(size - 1):
        stirling[c + 1, 1:] = stirling[c, :-1] + (c - table_discounts) * stirling[c, 1:]
    return np.log(stirling, out=np.full_like(stirling, -1e9), where=stirling > 0)


def draw_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a new table count for each dish."""
    tables = np.minimum(customers, 1)
    stirling_logs = log_stirling(discount).T
    for max_customers in 2 ** np.arange(1, MAX_EXACT_CUSTOMERS.bit_length()):
        dishes = np.flatnonzero(
            (customers > max_customers // 2) & (customers <= max_customers)
        )
        cum_weights = _table_odds(
            customers[dishes], rates[dishes], stirling_logs[: max_customers + 1]
        ).cumsum(axis=0)
        tables[dishes] += (cum_weights < rng.random(len(dishes)) * cum_weights[-1]).sum(
            axis=0
        )
    large_dishes = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    extra_customers = customers[large_dishes].astype(np.int64) - 1
    tables[large_dishes] += rng.binomial(
        extra_customers,
        _new_table_probability(extra_customers, rates[large_dishes], discount),
    )
    return tables


def mean_tables(customers: np.ndarray, rate: float, discount: float) -> np.ndarray:
    """Return the expected value of ``draw_tables`` for dishes that all have the same rate."""
    weights = _table_odds(
        np.arange(MAX_EXACT_CUSTOMERS + 1), np.array([rate]), log_stirling(discount).T
    )
    means = np.arange(1, len(weights) + 1) @ weights / weights.sum(axis=0)
    tables = means[np.minimum(customers, MAX_EXACT_CUSTOMERS).astype(np.int64)] * (
        customers > 0
    )
    is_large = customers > MAX_EXACT_CUSTOMERS
    extra_customers = customers[is_large] - 1
    tables[is_large] = 1 + extra_customers * _new_table_probability(
        extra_customers, rate, discount
    )
    return tables


def draw_total_tables(
    customers: np.ndarray,
    n_dishes: np.ndarray,
    rate: float,
    discount: float,
    rng: np.random.Generator,
) -> int:
    """Sample the total table count, given ``n_dishes`` per customer count and a common rate."""
    is_small = customers <= MAX_EXACT_CUSTOMERS
    weights = _table_odds(
        customers[is_small], np.array([rate]), log_stirling(discount).T
    )
    table_hist = rng.multinomial(n_dishes[is_small], (weights / weights.sum(axis=0)).T)
    extra_customers = customers[~is_small] - 1
    extra_tables = rng.binomial(
        extra_customers * n_dishes[~is_small],
        _new_table_probability(extra_customers, rate, discount),
    )
    return int(
        n_dishes.sum()
        + (table_hist @ np.arange(MAX_EXACT_CUSTOMERS)).sum()
        + extra_tables.sum()
    )


def draw_rate_factors(
    tables: np.ndarray, prior: Prior, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary rate factor, with mean strength + discount * tables."""
    return prior.discount * rng.gamma(prior.strength / prior.discount + tables)


def draw_prior(
    dish_counts: np.ndarray, restaurant_counts: np.ndarray, rng: np.random.Generator
) -> Prior:
    """Sample a discount and strength from the grid, given counts for small, unsplit restaurants.

    Both arrays have a row of customer counts and a row of table counts. The weak hyperprior
    matters only if there are very few restaurants.
    """
    size = MAX_EXACT_CUSTOMERS + 1
    dish_hist, restaurant_hist = (
        np.bincount((c * size + t).astype(np.int64), minlength=size**2).reshape(
            size, size
        )
        for c, t in (dish_counts, restaurant_counts)
    )
    # For each n, count the restaurants with more than n customers, and with more than n tables.
    customers, tables = (
        restaurant_hist.sum() - restaurant_hist.sum(axis).cumsum() for axis in (1, 0)
    )
    discounts = DISCOUNTS[:, None, None]
    strengths = STRENGTHS[:, None]
    n = np.arange(size)
    log_posterior = (
        np.log(strengths + discounts * n) @ tables
        - np.log(strengths + n) @ customers
        + np.tensordot(dish_hist, log_stirling(DISCOUNTS))[:, None]
        - np.abs(np.log(STRENGTHS))
    )
    row, column = divmod(
        (log_posterior + rng.gumbel(size=log_posterior.shape)).argmax(), len(STRENGTHS)
    )
    return Prior(float(DISCOUNTS[row]), float(STRENGTHS[column]))


class Level:
    """Shard-local seating state for the restaurants of one n-gram order."""

    def __init__(
        self,
        restaurant: np.ndarray,
        parent: np.ndarray,
        train_counts: np.ndarray,
        prior: Prior,
    ):
        #: For each dish, the index of its restaurant and of the same dish in the parent restaurant.
        self.restaurant = restaurant
        self.parent = parent
        self.prior = prior
        #: Dishes to resample: only those seen more than once in training have multiple seatings.
        self.free = np.flatnonzero(train_counts > 1)
        self._changing, self._changing_of = unique_with_inverse(restaurant[self.free])
        #: Counts per dish and per restaurant: row 0 holds customers and row 1 holds tables.
        self.dishes = np.zeros((2, len(restaurant)))
        self.totals = np.zeros((2, restaurant.max() + 1))
        #: Indices and remote counts of the dishes and restaurants that are split across shards.
        self.dishes_outside = self.totals_outside = np.zeros(0, np.int64), np.zeros(
            (2, 0)
        )

    def seat_minimally(self, customers: np.ndarray) -> None:
        """Initialize the seating with one table for each dish that has customers."""
        self.dishes[0], self.dishes[1] = customers, customers > 0
        self.totals[:] = [np.bincount(self.restaurant, row) for row in self.dishes]

    def set_totals_outside(self, restaurants: np.ndarray, counts: np.ndarray) -> None:
        self.totals[:, self.totals_outside[0]] -= self.totals_outside[1]
        self.totals[:, restaurants] += counts
        self.totals_outside = restaurants, counts

    def reseat(
        self, customers: np.ndarray, parent_probs: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Gibbs step, given each free dish's customer count and parent probability."""
        rate_factors = draw_rate_factors(
            self.totals[1][self._changing], self.prior, rng
        )
        rates = rate_factors[self._changing_of] * parent_probs
        tables = draw_tables(customers, rates, self.prior.discount, rng)
        for dish_counts, totals, new_counts in zip(
            self.dishes, self.totals, (customers, tables)
        ):
            totals[self._changing] += np.bincount(
                self._changing_of, new_counts - dish_counts[self.free]
            )
            dish_counts[self.free] = new_counts

    def redraw_prior(self, rng: np.random.Generator) -> None:
        is_eligible = (self.totals[0] > 1) & (self.totals[0] <= MAX_EXACT_CUSTOMERS)
        is_eligible[self.totals_outside[0]] = False
        dish_counts = self.dishes[:, np.flatnonzero(is_eligible[self.restaurant])]
        self.prior = draw_prior(
            dish_counts, self.totals[:, np.flatnonzero(is_eligible)], rng
        )

    def parent_customers(self) -> np.ndarray:
        """Return the customer count of each parent dish: one customer per table at this level."""
        return np.bincount(self.parent, self.dishes[1])

    def predict(
        self,
        parent_probs: np.ndarray,
        dishes: np.ndarray | slice = slice(None),
        rng: np.random.Generator | None = None,
    ) -> np.ndarray:
        """Return the dishes' predictive probabilities, or posterior samples if ``rng`` is given."""
        discount = self.prior.discount
        strength = self.prior.strength
        mass = self.dishes[0] - discount * self.dishes[1]
        shared_dishes, (customers, tables) = self.dishes_outside
        mass[shared_dishes] += customers - discount * tables
        mass = rng.standard_gamma(mass[dishes]) if rng else mass[dishes]
        customers, tables = self.totals.take(self.restaurant[dishes], axis=1)
        mass += (strength + discount * tables) * parent_probs.take(self.parent[dishes])
        return mass / (strength + customers)


def unique_with_inverse(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices of an array of small non-negative integers."""
    is_present = np.bincount(indices) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[indices]


def _table_odds(
    customers: np.ndarray, rates: np.ndarray, stirling_logs: np.ndarray
) -> np.ndarray:
    """Return the unnormalized probabilities of 1, 2, ... tables, with one column per dish.

    ``stirling_logs`` is indexed by ``[t, c]``.
    """
    log_weights = stirling_logs[1:].take(customers.astype(np.int64), axis=1)
    log_weights += np.arange(1, len(stirling_logs))[:, None] * np.log(
        np.maximum(rates, 1e-300)
    )
    return np.exp(np.maximum(log_weights - log_weights.max(axis=0), -60))


def _new_table_probability(
    extra_customers: np.ndarray, rates: np.ndarray | float, discount: float
) -> np.ndarray:
    """Estimate the probability that each customer after a large dish's first opens a new table.

    The saddle point y of the Stirling numbers' generating function solves
    rate * (1 - y) * y ** (discount - 1) = extra_customers, and is found by bisection on log y.
    """
    low = np.full(len(extra_customers), -700.0)
    high = np.zeros(len(extra_customers))
    for _ in range(40):
        middle = (low + high) / 2
        too_low = rates * -np.expm1(middle) > extra_customers * np.exp(
            (1 - discount) * middle
        )
        low = np.where(too_low, middle, low)
        high = np.where(too_low, high, middle)
    return np.clip(rates * -np.expm1(discount * low) / discount / extra_customers, 0, 1)

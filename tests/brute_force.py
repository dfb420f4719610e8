"""Brute-force reference implementations of the models for small in-memory datasets."""

import math
import re
from collections import Counter, defaultdict, namedtuple

import numpy as np

from tests.support import collect_sorted_rows, run_sql

Rating = namedtuple("Rating", "item user year week rating")
TERMS = ("item", "user", "year", "week")


def parse_release_year(title):
    digits = (title or "")[-5:-1]
    return int(digits) if re.fullmatch("[0-9]+", digits) else None


def round_to_week(ts):
    first_sunday = 3 * 86_400
    week_seconds = 7 * 86_400
    return (
        None
        if ts is None
        else first_sunday
        + (ts - first_sunday + week_seconds // 2) // week_seconds * week_seconds
    )


def to_keyed_ratings(rows):
    """Convert ``(user, item, rating, ts, title)`` rows to ``Rating`` tuples, skipping null ratings."""
    return [
        Rating(item, user, parse_release_year(title), round_to_week(ts), rating)
        for user, item, rating, ts, title in rows
        if rating is not None
    ]


def load(data_dir, table="ratings"):
    return to_keyed_ratings(
        collect_sorted_rows(
            run_sql(
                f"SELECT r.*, title FROM {table} r LEFT JOIN movies USING (item_id)",
                data_dir,
            )
        )
    )


class ReferenceBiasModel:
    """Reference bias model. Effects start at zero, and each ``fit_round`` call updates them one term at a time."""

    def __init__(self, rows, lam=5.0, terms=TERMS):
        self.rows, self.lam = rows, lam
        self.mu = sum(row.rating for row in rows) / len(rows)
        self.effects = {
            term: {getattr(row, term): 0.0 for row in rows} for term in terms
        }

    def best_effects(self, term):
        """Return the optimal regularised effects for ``term``, holding the other terms fixed."""
        residual_sums = defaultdict(float)
        counts = Counter()
        for row in self.rows:
            key = getattr(row, term)
            residual_sums[key] += (
                row.rating - self.predict(row) + self.effects[term][key]
            )
            counts[key] += 1
        return {
            key: residual_sums[key] / (counts[key] + self.lam) for key in residual_sums
        }

    def fit_round(self):
        for term in self.effects:
            self.effects[term] = self.best_effects(term)
        return self

    def parts(self, row):
        return [effects[getattr(row, term)] for term, effects in self.effects.items()]

    def predict(self, row):
        return self.mu + sum(self.parts(row))

    def known(self, rows):
        return [
            row
            for row in rows
            if all(getattr(row, term) in keys for term, keys in self.effects.items())
        ]

    def rmse(self, rows):
        return math.sqrt(
            np.mean([(row.rating - self.predict(row)) ** 2 for row in rows])
        )


def assign_quartile_bands(labels):
    """Return the quartile band index of each label."""
    cut_points = sorted(set(np.quantile(labels, [0, 0.25, 0.5, 0.75, 1])))[1:-1]
    return [sum(label > cut_point for cut_point in cut_points) for label in labels]

"""Dense pandas reference implementations of RMSE and the neighborhood model for small inputs."""

import numpy as np
import pandas as pd

from starcast.operators.neighborhood import NeighborRules

RATINGS_DDL = "rating_id bigint, user_id string, business_id string, stars double"


def to_valid_ratings_frame(rows: list[tuple]) -> pd.DataFrame:
    """The usable ones among rows that start with rating_id, user_id, business_id and stars."""
    ratings = pd.DataFrame(
        [row[:4] for row in rows], columns=["id", "user", "business", "stars"]
    )
    return ratings[np.isfinite(ratings.stars)].dropna().sort_values("id")


def reference_rmse(predictions: pd.Series | float, stars: pd.Series) -> float:
    """Return the root mean squared error over rows with finite stars, aligned by index."""
    errors = (stars - predictions).loc[stars.index[np.isfinite(stars)]]
    return float(np.sqrt(np.mean(errors.to_numpy() ** 2)))


class DenseModel:
    """Reference model that computes all pairwise similarities from a dense user-business matrix."""

    def __init__(self, rows: list[tuple], rules: NeighborRules):
        ratings = to_valid_ratings_frame(rows)
        self.rules = rules
        self.user_means = ratings.groupby("user").stars.mean()
        self.business_means = ratings.groupby("business").stars.mean()
        self.stars = ratings.pivot_table("stars", "user", "business", aggfunc="last")
        centered = self.stars.sub(self.user_means, axis="index")
        self.similarity = (
            centered.corr(min_periods=rules.min_support).fillna(0).round(9)
        )

    def verdict(self, user: str | None, business: str | None) -> tuple[str, int, float]:
        global_mean = self.business_means.mean()
        if user not in self.stars.index:
            return "cold_user", 0, self.business_means.get(business, global_mean)
        if business not in self.stars.columns:
            return "cold_item", 0, self.user_means[user]
        user_ratings = self.stars.loc[user].dropna()
        weights = self.similarity[business][user_ratings.index]
        weights = weights[weights > self.rules.threshold]
        if len(weights) >= self.rules.min_neighbors and weights.any():
            route = "weighted"
            prediction = weights @ user_ratings[weights.index] / weights.abs().sum()
        else:
            route = "baseline"
            prediction = (
                self.user_means[user] + self.business_means[business] - global_mean
            )
        return route, len(weights), float(np.clip(prediction, 1, 5))

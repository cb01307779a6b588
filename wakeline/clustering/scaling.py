"""Feature standardisation: `z_<feature>` holds the feature's z-score.

Constant features are scaled to 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

Point = tuple[float, ...]

MOVEMENT_FEATURES = ("longitude", "latitude", "sog", "cog")


@dataclass(frozen=True)
class Scaling:
    """Fitted means and standard deviations, used to standardise other data consistently."""

    features: tuple[str, ...]
    means: Point
    deviations: Point

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str] = MOVEMENT_FEATURES
    ) -> "Scaling":
        """Compute the mean and sample standard deviation of each feature in a single pass."""
        means, stddevs = _compute_moments(df, features).first().moments
        return cls(tuple(features), tuple(means), tuple(stddevs))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the standardised features."""
        z_scores = (
            (
                f"({name} - ({mean!r}D)) / {stddev!r}D AS z_{name}"
                if stddev
                else f"0D AS z_{name}"
            )
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        )
        return df.selectExpr("*", *z_scores)

    def restore(self, point: Point) -> Point:
        """Convert a standardised point back to the original units."""
        return tuple(
            mean + z * stddev
            for z, mean, stddev in zip(point, self.means, self.deviations)
        )


def standardise(
    df: DataFrame, features: Sequence[str] = MOVEMENT_FEATURES
) -> DataFrame:
    """Add standardised features using means and standard deviations computed from `df` itself.

    Both passes are part of one query, so Spark shuffles the rows once and reuses the exchange.
    """
    z_scores = (
        f"coalesce(try_divide({name} - moments.means[{n}], moments.deviations[{n}]), 0D) AS z_{name}"
        for n, name in enumerate(features)
    )
    return df.withColumn("moments", _compute_moments(df, features).scalar()).selectExpr(
        *df.columns, *z_scores
    )


def standardised_column_names(features: Sequence[str] = MOVEMENT_FEATURES) -> list[str]:
    """Return the column names of the standardised features."""
    return [f"z_{name}" for name in features]


def _compute_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    means = ", ".join(f"coalesce(avg({name}), 0D)" for name in features)
    # Compare min and max because floating-point error can give a constant column a non-zero stddev.
    stddevs = ", ".join(
        f"IF(min({name}) < max({name}), stddev_samp({name}), 0D)" for name in features
    )
    return df.selectExpr(
        f"struct(array({means}) AS means, array({stddevs}) AS deviations) AS moments"
    )

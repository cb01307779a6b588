"""Finding each row's nearest centre with plain SQL arithmetic, in batches and on streams alike."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame

from wakeline.clustering.scaling import Point


def label(
    standardised: DataFrame, features: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    """Add the nearest `vessel_cluster` and the `distance` to it. A tie goes to the lowest cluster."""
    return assign_clusters_per_model(standardised, features, [centres]).drop("model")


def assign_clusters_per_model(
    standardised: DataFrame,
    features: Sequence[str],
    centre_sets: Sequence[Sequence[Point]],
) -> DataFrame:
    """`label` every row once per set of centres; `model` numbers the sets from 0."""
    numbers = range(max(map(len, centre_sets)))

    def constants(centres: Sequence[Point]) -> dict[str, float]:
        # A smaller set repeats its last centre, which then loses every tie.
        values = {}
        for n, centre in zip_longest(numbers, centres, fillvalue=centres[-1]):
            values |= point_to_constants(f"centre_{n}", features, centre)
        return values

    squares = {
        f"square_{n}": squared_distance_sql(f"centre_{n}", features) for n in numbers
    }
    cases = " ".join(f"WHEN square_{n} THEN {n}" for n in numbers)
    each_set = f"posexplode({constant_sets_sql(map(constants, centre_sets))}) AS (model, centres)"
    return (
        standardised.selectExpr("*", each_set)
        .selectExpr("*", "inline(array(centres))")
        .selectExpr("*", *(f"{square} AS {name}" for name, square in squares.items()))
        .selectExpr("*", f"least({', '.join(squares)}, double('inf')) AS nearest")
        .selectExpr(
            *standardised.columns,
            "model",
            f"CASE nearest {cases} ELSE 0 END AS vessel_cluster",
            "sqrt(nearest) AS distance",
        )
    )


def point_to_constants(
    name: str, features: Sequence[str], point: Point
) -> dict[str, float]:
    """A standardised point as named constants."""
    return {f"{name}_{feature}": score for feature, score in zip(features, point)}


def squared_distance_sql(name: str, features: Sequence[str]) -> str:
    """SQL for a standardised row's squared distance to the point with these `coordinates`."""
    gaps = (f"(z_{feature} - {name}_{feature})" for feature in features)
    return " + ".join(f"{gap} * {gap}" for gap in gaps)


def constant_sets_sql(sets: Iterable[Mapping[str, float]]) -> str:
    """SQL for an array with one struct per set of named numbers.

    Unlike plain literals, these are not written into the generated code. So the JVM compiles and
    optimises that code once, not again for every new set of centres.
    """
    structs = (
        ", ".join(f"{float(x)!r}D AS {name}" for name, x in each.items())
        for each in sets
    )
    return f"array({', '.join(f'struct({fields})' for fields in structs)})"

"""Test column expressions against Python's decimal arithmetic and CSV reader."""

import csv
import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest

from tests.building import csv_line, make_df, report
from wakeline.functions.csv_fields import is_simple_valid_line, is_record, split_fields
from wakeline.functions.geo import (
    great_circle_nm,
    grid_index,
    grid_cell_columns,
    circular_mean_longitude,
)
from wakeline.functions.numbers import are_safe_to_cast, exact_mean, parse_number
from wakeline.functions.sampling import is_drawn
from wakeline.functions.times import epoch_seconds, from_epoch_seconds, parse_timestamp
from wakeline.schema import CSV_HEADER


def evaluate(spark, column, inputs, data_type="string"):
    """Evaluate a column expression over the inputs and return the results in order."""
    df = make_df(spark, [{"x": value} for value in inputs], f"x {data_type}")
    return [value for (value,) in df.select(column).collect()]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_grid_index_matches_decimal_half_up_rounding_around_midpoints(spark, decimals):
    steps = range(-180 * 10**decimals, 180 * 10**decimals)
    midpoints = [float((step + Decimal("0.5")).scaleb(-decimals)) for step in steps]
    degrees = [
        x
        for mid in midpoints
        for x in (math.nextafter(mid, -200), mid, math.nextafter(mid, 200))
    ]
    expected = [
        int(Decimal(repr(x)).scaleb(decimals).quantize(1, ROUND_HALF_UP))
        for x in degrees
    ]
    assert evaluate(spark, grid_index("x", decimals), degrees, "double") == expected


def test_grid_cell_is_never_negative_zero(spark):
    cell = (
        make_df(spark, [report(latitude=-0.04, longitude=-0.0)])
        .select(*grid_cell_columns())
        .first()
    )
    assert [str(coordinate) for coordinate in cell] == ["0.0", "0.0"]


@pytest.mark.parametrize(
    ("measure", "places", "low"), [("sog", 2, 0), ("longitude", 4, -100)]
)
def test_exact_mean_matches_decimal_arithmetic(spark, measure, places, low):
    rng, groups = random.Random(1), {}
    for group in range(3000):
        input_decimals = rng.choice([1, 1, 3, 5, 5, 9])
        groups[group] = [
            round(rng.uniform(low, 100), input_decimals)
            for _ in range(rng.choice([1, 2, 4, 7]))
        ]
    groups[-1] = [1.005]
    groups[-2] = [0.1, 0.2, 0.1 + 0.2]

    def decimal_mean(numbers):
        with localcontext(prec=60):
            exact = sum(Decimal(repr(x)) for x in numbers) / len(numbers)
            return float(exact.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))

    rows = [
        {"g": group, measure: x}
        for group, numbers in groups.items()
        for x in [*numbers, None]
    ]
    grouped = make_df(spark, [*rows, {"g": -3}], f"g int, {measure} double").groupBy(
        "g"
    )
    expected = {group: decimal_mean(numbers) for group, numbers in groups.items()} | {
        -3: None
    }
    assert dict(grouped.agg(exact_mean(measure, places)).collect()) == expected


def test_number_parsing_is_strict(spark):
    doubles = {"1.5": 1.5, " -7 ": -7.0, "+.5": 0.5, "7.": 7.0, "1E2": 100.0}
    doubles |= dict.fromkeys(
        ["", " ", ".", "12,5", "1d", "1f", "0x1p3", "inf", "nan", "\t1", "1\n", "٣"]
    )
    ints = {"007": 7, " +7 ": 7, "-2147483648": -(2**31)}
    ints |= dict.fromkeys(["", "5.0", "1e1", "2147483648", "1L", "- 1", "٣"])
    assert evaluate(spark, parse_number("x", "double"), doubles) == list(
        doubles.values()
    )
    assert evaluate(spark, parse_number("x", "int"), ints) == list(ints.values())
    assert math.isnan(*evaluate(spark, parse_number("x", "double"), ["NaN"]))


@pytest.mark.parametrize("kind", ["double", "int"])
def test_cast_safe_strings_parse_identically_without_regex_check(spark, kind):
    strings = [
        "".join(chars)
        for length in range(6)
        for chars in product("-.07", repeat=length)
    ]
    assert all(evaluate(spark, are_safe_to_cast(["x"]), strings))
    assert not any(
        evaluate(spark, are_safe_to_cast(["x"]), ["1d", "1\n", " 1", "1e1", "NaN", "٣"])
    )
    expected = evaluate(spark, parse_number("x", kind), strings)
    assert evaluate(spark, parse_number("x", kind, plain="true"), strings) == expected


def test_timestamp_parsing_is_strict_and_timezone_naive(spark):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    timestamps = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    timestamps |= dict.fromkeys(
        [
            "2025-02-29 00:00:00",
            "2025-11-01 24:00:00",
            "2025-11-01",
            "2025-11-01 10:00:00 ",
            "now",
            None,
        ]
    )
    assert evaluate(spark, parse_timestamp("x"), timestamps) == list(
        timestamps.values()
    )


def test_epoch_seconds_ignore_session_timezone_and_round_trip(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
    ]
    seconds = evaluate(spark, epoch_seconds("x"), timestamps, "timestamp_ntz")
    assert seconds == [(ts - datetime(1970, 1, 1)).total_seconds() for ts in timestamps]
    assert evaluate(spark, from_epoch_seconds("x"), seconds, "bigint") == timestamps


def test_split_fields_matches_csv_reader(spark):
    rng = random.Random(2)
    names = ["".join(rng.choices('ab ,"\\$é', k=rng.randrange(7))) for _ in range(500)]
    lines = [
        csv_line(report(vessel_name=name, transceiver=name[::-1])) for name in names
    ]
    lines += [line[: rng.randrange(1, len(line))] for line in lines]
    lines.append(csv_line(report(vessel_name='"x",' * 20_000)))
    assert evaluate(spark, split_fields("x"), lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_headers_and_blank_lines_are_not_records(spark):
    lines = {
        CSV_HEADER: False,
        "": False,
        " \t\xa0": False,
        f"{CSV_HEADER},": True,
        ",": True,
    }
    assert evaluate(spark, is_record("x"), lines) == list(lines.values())


def test_fast_path_check_accepts_simple_lines_and_rejects_malformed_ones(spark):
    valid_line = csv_line(report())
    malformed_lines = [
        f"{valid_line},",
        valid_line[:-1],
        csv_line(report(cargo=2**31)),
        csv_line(report(sog="-")),
    ]
    assert evaluate(
        spark, is_simple_valid_line("x"), [valid_line, *malformed_lines]
    ) == [True] + [False] * len(malformed_lines)


@pytest.mark.parametrize(
    ("start", "end", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((89, 0), (89, 180), 2),
        ((30, 10), (-30, -170), 180),
        ((5, 5), (5, 5), 0),
    ],
)
def test_great_circle_distance_uses_shortest_arc(spark, start, end, degrees):
    columns = ("from_latitude", "from_longitude", "to_latitude", "to_longitude")
    leg_df = spark.range(1).selectExpr(
        *(f"{x}D AS {name}" for x, name in zip((*start, *end), columns))
    )
    assert leg_df.select(great_circle_nm()).first()[0] == pytest.approx(
        math.radians(degrees) * 3440.065
    )


def test_mean_longitude_wraps_at_antimeridian_and_is_null_when_undefined(spark):
    assert evaluate(spark, circular_mean_longitude("x"), [179.0, -177.0], "double") == [
        pytest.approx(-179)
    ]
    assert evaluate(spark, circular_mean_longitude("x"), [90.0, -90.0], "double") == [
        None
    ]


def test_sampling_is_uniform_and_depends_only_on_key_and_seed(spark):
    def sample_keys(num_partitions, **options):
        keys_df = spark.range(0, 400_000, 1, num_partitions).selectExpr(
            "string(id % 4) AS v", "string(id) AS t"
        )
        return set(keys_df.filter(is_drawn(("v", "t"), **options)).collect())

    sample = sample_keys(1)
    assert sample == sample_keys(7)
    assert len(sample & sample_keys(1, seed=43)) < 100
    for vessel in "0123":
        assert sum(row.v == vessel for row in sample) == pytest.approx(
            1000, abs=6 * math.sqrt(1000)
        )

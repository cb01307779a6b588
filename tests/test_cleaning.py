"""Tests for validation rules, deduplication, and incremental merges into cleaned data."""

import random

import pytest
from pyspark.sql.types import StructType

from tests.awkward_tables import generate_edge_case_reports
from tests.building import (
    NAN,
    timestamp_at,
    make_delivery,
    make_df,
    make_line_rows,
    report,
    values,
)
from tests.comparing import assert_same_rows
from wakeline.operators.audits import (
    audit_headers,
    audit_hourly_coverage,
    reconcile_cleaning,
    repeated_keys,
)
from wakeline.operators.changes import merge_reports
from wakeline.operators.cleaning import (
    as_received,
    clean,
    clean_with_originals,
    fixes,
    normalise_with_originals,
    rejected,
)
from wakeline.operators.fleet import traffic_by_station_kind
from wakeline.schema import CLEANED_SCHEMA, CSV_HEADER
from wakeline.session import create_empty_df
from wakeline.sources.tables import DELIVERY_SCHEMA, LINE_SCHEMA, RESENT_SCHEMA


@pytest.fixture(scope="module")
def reports(spark):
    return make_df(spark, generate_edge_case_reports(random.Random(3), 900))


def to_stored_format(reports_df):
    empty_df = create_empty_df(
        reports_df.sparkSession, StructType.fromDDL(CLEANED_SCHEMA)
    )
    return clean_with_originals(reports_df).unionByName(
        empty_df, allowMissingColumns=True
    )


def test_rules_enforce_boundaries_and_report_first_failure(spark):
    cases = [
        ({"latitude": 90.0, "longitude": -180.0}, None),
        ({"latitude": 90.5}, "position"),
        ({"longitude": 180.00001}, "position"),
        ({"latitude": None}, "position"),
        ({"longitude": NAN}, "position"),
        ({"sog": None}, None),
        ({"sog": -0.0}, None),
        ({"sog": 102.29}, None),
        ({"sog": 102.3}, "speed"),
        ({"sog": -0.5}, "speed"),
        ({"sog": NAN}, "speed"),
        ({"mmsi": "00000000x"}, None),
        ({"mmsi": "12345678"}, "mmsi"),
        ({"mmsi": "123456789 "}, "mmsi"),
        ({"mmsi": None}, "mmsi"),
        ({"latitude": 91.0, "sog": 102.3, "mmsi": None}, "position"),
        ({"sog": 102.3, "mmsi": None}, "speed"),
    ]
    rows = [
        report(base_date_time=f"case {n}", cargo=n, **overrides)
        for n, (overrides, _) in enumerate(cases)
    ]
    reasons = dict(values(rejected(make_df(spark, rows)), "cargo", "reason"))
    assert [reasons.get(n) for n in range(len(cases))] == [
        reason for _, reason in cases
    ]
    assert values(clean(make_df(spark, rows)), "cargo") == [
        n for n in range(len(cases)) if n not in reasons
    ]


def test_deduplication_keeps_first_valid_row_ordered_by_raw_values(spark):
    rows = [
        report(vessel_name="a"),
        report(vessel_name="Z"),
        report(vessel_name="A", latitude=-91.0),
    ]
    assert values(clean(make_df(spark, rows)), "vessel_name", "status") == [("Z", -1)]


def test_two_timestamp_formats_yield_two_reports_but_one_position_fix(spark):
    df = make_df(
        spark,
        [
            report(sog=9.0),
            report(base_date_time=timestamp_at().replace(" ", "T"), sog=1.0),
        ],
    )
    assert values(clean(df), "sog") == [1.0, 9.0]
    assert values(fixes(df), "sog") == [9.0]


def test_cleaning_is_independent_of_partitioning_and_idempotent(reports):
    expected = clean(reports.coalesce(1)).collect()
    assert_same_rows(clean(reports.repartition(13)).collect(), expected)
    assert_same_rows(clean(clean(reports)).collect(), expected)


@pytest.mark.parametrize("through", ["latitude", "sog", "status"])
def test_cleaning_column_subset_matches_full_cleaning(reports, through):
    subset_df = clean(reports, through)
    assert_same_rows(
        subset_df.collect(), clean(reports).select(*subset_df.columns).collect()
    )


def test_union_of_accepted_and_rejected_rows_equals_input(reports):
    accepted_df = as_received(clean_with_originals(reports)).select(*reports.columns)
    assert_same_rows(
        accepted_df.union(rejected(reports.repartition(5)).drop("reason")).collect(),
        reports.collect(),
    )


def test_audits_agree_on_duplicate_count(reports):
    totals = reconcile_cleaning(reports).filter("source_file IS NULL").first()
    assert (
        totals.duplicates
        == sum(copies - 1 for copies in values(repeated_keys(reports), "copies"))
        > 0
    )


def test_duplicate_counts_are_exact_for_skewed_key(spark):
    duplicates = [
        report(sog=float(n % 3), source_file=f"file {n % 2}") for n in range(3000)
    ]
    df = make_df(
        spark, [*duplicates, *[report(mmsi="200000002")] * 2, report(mmsi="200000003")]
    ).repartition(5)
    assert values(repeated_keys(df), "copies", "versions", "file_count") == [
        (2, 1, 1),
        (3000, 3, 2),
    ]
    rejected_counts_df = rejected(df).groupBy("sog").count()
    assert values(rejected_counts_df, "sog", "count") == [
        (0, 999),
        (1, 1000),
        (2, 1000),
        (10, 1),
    ]


def test_normalisation_is_reversible(reports):
    assert_same_rows(
        as_received(normalise_with_originals(reports)).collect(), reports.collect()
    )


def test_merging_late_reports_matches_full_recompute(reports):
    early_df = reports.filter("hash(heading, imo) < 0")
    late_df = reports.filter("hash(heading, imo) >= 0")
    assert_same_rows(
        merge_reports(to_stored_format(early_df), late_df).collect(),
        to_stored_format(reports).collect(),
    )


def test_correction_takes_precedence_over_older_corrections_and_late_originals(spark):
    def make_correction_df(resend_id, sog):
        return make_df(
            spark, [report(resend_id=resend_id, batch_no=1, sog=sog)], RESENT_SCHEMA
        )

    stored_df = to_stored_format(make_df(spark, []))
    for incoming_df, expected in [
        (make_correction_df(-5, 20.0), (20.0, -5, "inserted")),
        (make_correction_df(-9, 1.0), (20.0, -5, "inserted")),
        (make_correction_df(7, 102.3), (20.0, -5, "inserted")),
        (make_df(spark, [report(sog=0.0)]), (20.0, -5, "updated")),
        (make_correction_df(3, 30.0), (30.0, 3, "updated")),
    ]:
        stored_df = merge_reports(stored_df, incoming_df)
        assert values(stored_df, "sog", "resend_id", "action") == [expected]


def test_coverage_audit_flags_missing_hours_of_truncated_file(spark):
    rows = [
        report(
            base_date_time=f"2025-11-0{day} {hour:02d}:30:00",
            source_file=f"2025-11-0{day}.csv",
        )
        for day, num_hours in ((1, 24), (2, 21), (3, 24))
        for hour in range(num_hours)
    ]
    low_coverage_df = audit_hourly_coverage(make_df(spark, rows)).filter("is_thin")
    assert values(low_coverage_df, "source_file", "hour") == [
        ("2025-11-02.csv", hour) for hour in (21, 22, 23)
    ]


def test_coverage_audit_flags_every_hour_of_missing_day(spark):
    rows = [
        report(
            base_date_time=f"2025-11-0{day} {hour:02d}:00:00",
            source_file=f"2025-11-0{day}.csv",
        )
        for day in (1, 3)
        for hour in range(24)
    ]
    low_coverage_df = (
        audit_hourly_coverage(make_df(spark, rows))
        .filter("is_thin")
        .selectExpr("*", "day(file_date) AS day")
    )
    assert values(low_coverage_df, "source_file", "day", "hour") == [
        (None, 2, hour) for hour in range(24)
    ]


def test_headers_are_validated_against_expected_columns(spark):
    swapped_header = CSV_HEADER.replace("longitude,latitude", "latitude,longitude")
    malformed_header = (
        CSV_HEADER.replace("mmsi", '" MMSI "').replace("cargo", "sog") + ",,more"
    )
    lines_by_delivery = {
        1: [" ", CSV_HEADER, "a", CSV_HEADER],
        2: [swapped_header],
        3: [malformed_header],
        4: ["1,2"],
        5: [""],
        9: ["unknown"],
    }
    deliveries_df = make_df(
        spark,
        [make_delivery(delivery_id, "a.csv") for delivery_id in range(1, 6)],
        DELIVERY_SCHEMA,
    )
    audit_df = audit_headers(
        deliveries_df, make_df(spark, make_line_rows(lines_by_delivery), LINE_SCHEMA)
    )
    assert values(audit_df, "delivery_id", *audit_df.columns[3:]) == [
        (1, "ok", "", "", 0, 1),
        (2, "differs", "", "longitude,latitude", 0, 1),
        (3, "differs", "cargo", "", 3, 1),
        (4, "absent", CSV_HEADER, "", 2, 1),
        (5, "empty", CSV_HEADER, "", 0, 0),
    ]


def test_classifies_station_kind_by_mmsi(spark):
    kind_by_mmsi = {
        "200000001": "ship",
        "020000001": "group of ships",
        "002000001": "coast station",
        "111200001": "rescue aircraft",
        "820000001": "handheld radio",
        "972000001": "distress beacon",
        "982000001": "craft of a parent ship",
        "992000001": "aid to navigation",
        "111111111": "unassigned",
        "20000000x": "not a number",
    }
    rows = [report(mmsi=mmsi, sog=float(n)) for n, mmsi in enumerate(kind_by_mmsi)]
    actual = values(
        traffic_by_station_kind(make_df(spark, rows)), "avg_speed_knots", "station_kind"
    )
    assert actual == list(enumerate(kind_by_mmsi.values()))

"""Validation of the raw exports: every row is either a typed event or quarantined once."""

import datetime as dt

from uptake.sources import raw, schemas, warehouse


def raw_events(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def test_classification_reasons(spark):
    # Made-up rows covering each kind of defect.
    rows = [
        ("u1", "search", "engagement", "2025-01-06 10:00:00"),
        ("u1", "search", "engagement", " 2025-01-06 10:00:00\t"),
        ("u1", "search", None, "1970-01-01 00:00:08"),
        (None, "search", "engagement", "2025-01-06 10:00:00"),
        ("u1", None, "engagement", "junk"),
        ("u1", "search", "engagement", None),
        ("u1", "search", "engagement", ""),
        ("u1", "search", "engagement", "2024"),
        ("u1", "search", "engagement", "NULL"),
        ("u1", "search", "engagement", "2025-02-30 10:00:00"),
        ("u1", "search", "engagement", "2025-06-31 25:61:00"),
        ("u1", "search", "engagement", "2025-03-04T10:15:00"),
        ("u1", "search", "engagement", "04/03/2025 10:15"),
        ("u1", "Search ", "engagement", "2025-01-06 10:00:00"),
    ]
    classified = raw.classify_events(raw_events(spark, rows))
    valid = raw.valid_events(classified).collect()
    rejected = raw.rejected_events(classified).collect()
    assert len(valid) + len(rejected) == len(rows)
    assert len(valid) == 4
    assert {v.feature for v in valid} == {"search", "Search "}
    assert dt.datetime(1970, 1, 1, 0, 0, 8) in {v.event_time for v in valid}
    reasons = [r.reason for r in rejected]
    assert reasons.count("null_user") == 1 and reasons.count("null_feature") == 1
    assert reasons.count("bad_time") == len(rejected) - 2
    # Refused rows keep their original text.
    assert "2025-02-30 10:00:00" in {r.event_time for r in rejected}


def test_user_deduplication(spark):
    # Made-up account rows: repeats, re-exports with another type, broken dates.
    rows = [
        ("u1", "trial", "2025-03-01"), ("u1", "trial", "2025-03-01"), ("u1", "paid", "2025-04-01"),
        ("u2", "paid", "0000-00-00"), ("u2", "enterprise", "2025-01-02"),
        ("u3", None, "2025-01-01"), ("u3", "Trial", "2025-01-01"),
        ("u4", "trial", "2025-02-29"), ("u5", "trial", " 2025-01-05 "), ("u6", "paid", "2025/03/04"),
    ]
    got = {r.user_id: (r.user_type, r.signup_date) for r in
           raw.dedupe_users(spark.createDataFrame(rows, schemas.RAW_USERS)).collect()}
    d = dt.date.fromisoformat
    assert got == {
        "u1": ("trial", d("2025-03-01")), "u2": ("enterprise", d("2025-01-02")), "u3": ("Trial", d("2025-01-01")),
        "u4": ("trial", None), "u5": ("trial", d("2025-01-05")), "u6": ("paid", None),
    }


def test_warehouse_mapping(spark):
    ts = dt.datetime(2025, 1, 6, 10, 0, 0)
    ev = spark.createDataFrame([
        (5000000000, ts, "engagement", "search"), (5000000000, ts, "engagement", "search"),
        (1, ts, "signup_flow", "account_started"), (2, None, "engagement", "login"),
        (None, ts, "engagement", "login"), (3, ts, "engagement", None), (4, ts, "engagement", "home_view"),
    ], schemas.PRODUCT_EVENTS)
    got = sorted(map(tuple, warehouse.normalize_product_events(ev).collect()))
    assert got == [("4", "home_view", "engagement", ts), ("5000000000", "search", "engagement", ts),
                   ("5000000000", "search", "engagement", ts)]
    us = spark.createDataFrame([(1, ts, None), (2, ts, ts)], schemas.PRODUCT_USERS)
    got_users = {r.user_id: r.user_type for r in warehouse.normalize_product_users(us).collect()}
    assert got_users["1"] == "trial" and got_users["2"] not in ("trial", "unknown")


def test_csv_exports_round_trip(spark, small_dir, scratch):
    import os

    from tests.compare import assert_same_rows, rows_of
    from uptake.operators import funnel
    from uptake.plans.tables import write_table
    from uptake.sources.io import table_path

    events_csv = os.path.join(scratch, "feature_events_csv")
    users_csv = os.path.join(scratch, "app_users_csv")
    write_table(raw.read_feature_events(spark, table_path(small_dir, "feature_events")), events_csv, fmt="csv")
    write_table(raw.read_app_users(spark, table_path(small_dir, "app_users")), users_csv, fmt="csv")
    from_csv = funnel.adoption_funnel(raw.load_feature_events(spark, events_csv, "csv"),
                                      raw.load_app_users(spark, users_csv, "csv"))
    from_parquet = funnel.adoption_funnel(raw.load_feature_events(spark, table_path(small_dir, "feature_events")),
                                          raw.load_app_users(spark, table_path(small_dir, "app_users")))
    assert_same_rows(rows_of(from_csv), rows_of(from_parquet))

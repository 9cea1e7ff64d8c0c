"""Query tests with hand-computed expected results, covering nulls, ties and boundary values."""

from datetime import date, datetime, timedelta
from statistics import stdev

import pytest

from shelfcast.queries.catalog import discover_queries
from shelfcast.schemas import TABLES
from tests.support import (
    FRIDAY,
    NAN,
    assert_rows_equal,
    line,
    make_panel_records,
    write_parquet,
)

SALE_TS = line()["invoice_ts"]
MONDAY, MARCH = date(2011, 3, 7), date(2011, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables to Parquet and runs the named query on them."""

    def run_query(query_name, **tables):
        for table, records in tables.items():
            write_parquet(tmp_path / f"{table}.parquet", records, TABLES[table])
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def make_line_after(days, **overrides):
    return line(invoice_ts=SALE_TS + timedelta(days), **overrides)


def day(offset):
    return FRIDAY + timedelta(offset)


def make_forecast_record(
    forecast_id, day_offset, pred_qty, lead_hours=24, stock_code="a"
):
    issued_ts = datetime(2010, 1, 1) + timedelta(day_offset, hours=-lead_hours)
    return dict(
        zip(
            TABLES["forecast_log"],
            (forecast_id, stock_code, day(day_offset), issued_ts, pred_qty),
            strict=True,
        )
    )


SIX_CUSTOMERS = [
    line(
        customer_id=1, invoice_ts=datetime(2011, 12, 9, 23, 59), quantity=1, price=1.005
    ),
    line(customer_id=2, invoice_ts=datetime(2011, 12, 9), invoice=None),
    line(customer_id=3, invoice_ts=None),
    *[line(customer_id=4, invoice_ts=datetime(2011, 12, 1))] * 2,
    line(customer_id=5, invoice_ts=datetime(2011, 12, 10), invoice="700101"),
    line(customer_id=5, price=5.0),
    line(customer_id=6, invoice_ts=datetime(2011, 11, 10), quantity=1, price=13.995),
    line(customer_id=None),
    line(customer_id=7, invoice="C1"),
]


def test_customer_rfm_breaks_ties_by_id_and_puts_extra_row_in_first_quintile(run):
    expected = [
        (1, 1, 1, 1.01, 2, 1, 1),
        (2, 1, 0, 3.0, 3, 1, 1),
        (3, None, 1, 3.0, 5, 2, 2),
        (4, 9, 1, 6.0, 1, 3, 3),
        (5, 0, 2, 13.0, 4, 5, 4),
        (6, 30, 1, 14.0, 1, 4, 5),
    ]
    assert_rows_equal(run("customer_rfm", invoice_lines=SIX_CUSTOMERS), expected)


def test_rfm_segments_rounds_revenue_but_not_revenue_share(run):
    segments_df = run("rfm_segments", invoice_lines=SIX_CUSTOMERS)
    expected = [
        (3, 1, 1, 3.0, 0.075),
        (5, 2, 1, 3.0, 0.075),
        (1, 3, 1, 6.0, 0.15),
        (4, 5, 1, 13.0, 0.325),
    ]
    assert_rows_equal(
        segments_df, [*expected, (2, 1, 1, 1.01, 0.025125), (1, 4, 1, 14.0, 0.349875)]
    )


def test_country_revenue_breaks_rounded_revenue_ties_by_country_nulls_first(run):
    lines = [line(country=letter) for letter in "ABCDEFGHIJKLMN"]
    lines += [
        line(country=None, invoice=None, quantity=1, price=2.495),
        *[line(country="a ")] * 2,
    ]
    expected = [
        ("a ", 6.0, 1),
        (None, 3.0, 0),
        *((letter, 3.0, 1) for letter in "ABCDEFGHIJKLM"),
    ]
    assert_rows_equal(run("country_revenue", invoice_lines=lines), expected)


def test_demand_rollup_distinguishes_null_country_from_subtotal(run):
    lines = [
        line(),
        line(),
        line(country=None, invoice=None, invoice_ts=datetime(2011, 3, 31, 23, 59, 59)),
    ]
    expected = [
        (MARCH, "country_product", "Averland", "20001", 4, 6.0, 1),
        (MARCH, "country_product", None, "20001", 2, 3.0, 0),
        (MARCH, "country", "Averland", None, 4, 6.0, 1),
        (MARCH, "country", None, None, 2, 3.0, 0),
        (MARCH, "product", None, "20001", 6, 9.0, 1),
        (MARCH, "total", None, None, 6, 9.0, 1),
    ]
    assert_rows_equal(
        run("demand_rollup", invoice_lines=[*lines, line(invoice_ts=None)]), expected
    )


def test_demand_rollup_counts_distinct_orders_per_group(run):
    april = date(2011, 4, 1)
    lines = [
        line(),
        line(invoice_ts=datetime(2011, 3, 30)),
        line(country=None),
        line(stock_code="20002"),
    ]
    lines += [
        line(invoice=""),
        line(invoice=None),
        line(invoice_ts=datetime(2011, 4, 1)),
    ]
    expected = [
        (MARCH, "country_product", "Averland", "20001", 8, 12.0, 2),
        (MARCH, "country_product", "Averland", "20002", 2, 3.0, 1),
        (MARCH, "country_product", None, "20001", 2, 3.0, 1),
        (MARCH, "country", "Averland", None, 10, 15.0, 2),
        (MARCH, "country", None, None, 2, 3.0, 1),
        (MARCH, "product", None, "20001", 10, 15.0, 2),
        (MARCH, "product", None, "20002", 2, 3.0, 1),
        (MARCH, "total", None, None, 12, 18.0, 2),
        (april, "country_product", "Averland", "20001", 2, 3.0, 1),
        (april, "country", "Averland", None, 2, 3.0, 1),
        (april, "product", None, "20001", 2, 3.0, 1),
        (april, "total", None, None, 2, 3.0, 1),
    ]
    assert_rows_equal(run("demand_rollup", invoice_lines=lines), expected)


def test_demand_rollup_is_empty_without_dated_demand(run):
    assert_rows_equal(
        run("demand_rollup", invoice_lines=[line(invoice_ts=None), line(quantity=0)]),
        [],
    )


def test_second_source_period_starts_at_midnight_and_includes_null_timestamps(run):
    before_cutoff_ts = datetime(2010, 11, 30, 23, 59, 59)
    cutoff_ts = datetime(2010, 12, 1)
    lines = [
        *[line(invoice_ts=before_cutoff_ts)] * 2,
        line(invoice_ts=cutoff_ts, quantity=3),
    ]
    lines += [
        line(stock_code="20002", invoice_ts=before_cutoff_ts),
        line(stock_code="20000", invoice_ts=None, quantity=3),
    ]
    expected = [
        ("20001", 2, 3, 50.0, 1, 2),
        ("20002", 2, 0, -100.0, 2, None),
        ("20000", 0, 3, None, None, 1),
    ]
    assert_rows_equal(run("source_period_comparison", invoice_lines=lines), expected)


def test_intermittency_includes_partial_weeks_and_products_without_dated_sales(run):
    lines = [
        make_line_after(-1),
        make_line_after(0),
        make_line_after(0),
        make_line_after(8, stock_code="20002"),
        make_line_after(3, stock_code="20003"),
    ]
    lines.append(line(stock_code="20004", invoice_ts=None))
    expected = [("daily", 10, 0.9, 0.9), ("weekly", 3, 2 / 3, 2 / 3)]
    assert_rows_equal(run("intermittency", invoice_lines=lines), expected)


def test_weekday_profile_includes_zero_sales_days_and_duplicate_lines(run):
    lines = [
        make_line_after(0),
        make_line_after(0),
        make_line_after(1, quantity=7),
        make_line_after(7, quantity=10),
        line(invoice_ts=None),
    ]
    coeff_of_variation = stdev([7, 7, 0, 0, 0, 0, 0]) / 2
    expected = [
        (0, 2, 7.0),
        (1, 1, 7.0),
        *((weekday, 1, 0.0) for weekday in range(2, 7)),
    ]
    assert_rows_equal(
        run("weekday_profile", invoice_lines=lines),
        [(*row, 8, coeff_of_variation) for row in expected],
    )


def test_trading_day_audit_checks_sales_against_saturdays_and_listed_closures(run):
    lines = [
        make_line_after(2),
        make_line_after(2),
        make_line_after(2, stock_code="20002"),
        make_line_after(4, price=NAN),
        make_line_after(5),
        line(invoice_ts=None),
    ]
    closures = [
        {"closed_date": MONDAY + timedelta(offset), "reason": None}
        for offset in (3, 3, 6)
    ]
    expected_by_offset = {
        2: (3, 2, "open"),
        3: (0, 0, "closed"),
        4: (0, 0, "silent"),
        5: (1, 1, "traded_while_closed"),
    }
    expected = [
        (MONDAY + timedelta(offset), *values)
        for offset, values in expected_by_offset.items()
    ]
    assert_rows_equal(
        run("trading_day_audit", invoice_lines=lines, shop_closures=closures), expected
    )


def test_raw_quality_profile_treats_nan_as_null_and_counts_null_stock_codes(run):
    lines = [
        line(),
        line(),
        line(invoice="C7", quantity=-1),
        make_line_after(1, stock_code="POST", customer_id=None, price=1.0),
    ]
    lines += [line(price=0.0), line(price=-1.0)]
    lines += [
        line(stock_code=None, invoice_ts=None, price=price) for price in (NAN, None)
    ]
    last_ts = SALE_TS + timedelta(1)
    expected = [
        ("2011-03", 6, SALE_TS, last_ts, 1, 1, 1, 1, 1, 1, 1, 1, 2, 1, 1, 1 / 3, 0.25),
        ("undated", 2, None, None, 0, 0, 0, 0, 0, 0, 2, 1, 0, 1, 0, 0.0, None),
        ("all", 8, SALE_TS, last_ts, 1, 1, 1, 1, 1, 1, 3, 2, 2, 2, 1, 0.25, 0.25),
    ]
    assert_rows_equal(run("raw_quality_profile", invoice_lines=lines), expected)


def test_country_series_baseline_uses_global_date_range_and_keeps_null_country(run):
    lines = [
        make_line_after(0, quantity=6),
        make_line_after(0, quantity=6),
        make_line_after(9, quantity=28),
        make_line_after(64, country=None, quantity=14),
    ]
    expected = [
        ("20001", "Averland", 28, 1.0, 3.0, 1 / 3),
        ("20001", None, 14, 0.25, 0.0, None),
    ]
    assert_rows_equal(
        run("country_series_baseline", invoice_lines=[*lines, line(invoice_ts=None)]),
        expected,
    )


def test_holdout_drift_returns_null_on_division_by_zero(run):
    panel = make_panel_records(
        {"a": [4] * 56 + [0] * 308 + [4, 12] * 28, "new": [0] * 364 + [0, 2] * 28}
    )
    expected = [
        ("a", 8 / 13, 8.0, 4.0, 13.0, 2.0, 11 / 13),
        ("new", 0.0, 1.0, 0.0, None, None, 0.5),
    ]
    assert_rows_equal(run("holdout_drift", demand_panel=panel), expected)


def test_demand_pattern_at_threshold_is_assigned_to_upper_class(run):
    series = {
        "even": [2] * 26,
        "gaps": [2] * 25,
        "lumps": [3, 10, 17],
        "spike": [1] * 32 + [34],
        "once": [5],
        "no": [],
    }
    expected = [
        ("even", 26, 33 / 26, 0.0, "smooth"),
        ("gaps", 25, 1.32, 0.0, "intermittent"),
        ("lumps", 3, 11.0, 0.49, "lumpy"),
        ("spike", 33, 1.0, 8.25, "erratic"),
        ("once", 1, 33.0, None, "too_few"),
        ("no", 0, None, None, "too_few"),
    ]
    panel = make_panel_records(
        {code: sales + [0] * (33 - len(sales)) for code, sales in series.items()}
    )
    assert_rows_equal(run("demand_pattern_classes", demand_panel=panel), expected)


def test_backtest_scores_only_rows_with_all_forecasts_and_valid_scale(run):
    panel = make_panel_records({"a": [0] * 26 + [280] + [0] * 56, "flat": [3] * 83})
    mae_by_method = {"lag_1": 0.0, "lag_7": 280 / 55, "roll_mean_28": 270 / 55}
    expected = [
        (1, method, day(27), 55, mae, mae / 14) for method, mae in mae_by_method.items()
    ]
    assert_rows_equal(run("rolling_origin_backtest", demand_panel=panel), expected)


def test_closed_day_errors_prefers_saturday_over_closure_and_breaks_ties_by_highest_id(
    run,
):
    forecasts = [
        make_forecast_record(1, 15, -3.0),
        make_forecast_record(2, 16, 1.0),
        make_forecast_record(3, 16, 10.0),
        make_forecast_record(4, 17, 20.0),
        make_forecast_record(5, 17, NAN, 1),
    ]
    forecasts += [
        make_forecast_record(6, 14, 13.0),
        make_forecast_record(7, 13, 99.0),
        make_forecast_record(8, 18, None),
    ]
    closures = [{"closed_date": day(offset), "reason": None} for offset in (15, 16, 16)]
    panel = make_panel_records({"a": range(70)})
    expected = [
        ("saturday", 1, 15.0, 8.0, 0.0, 7.0, 15.0),
        ("closure", 1, 16.0, 9.0, 10.0, 7.0, 6.0),
        ("open", 2, 15.5, 8.5, 16.5, 7.0, 2.0),
    ]
    assert_rows_equal(
        run(
            "closed_day_errors",
            demand_panel=panel,
            forecast_log=forecasts,
            shop_closures=closures,
        ),
        expected,
    )


def test_forecast_error_by_lead_uses_calendar_days_and_counts_each_version_once(run):
    forecasts = [
        *[make_forecast_record(1, 1, 8.0, 1)] * 2,
        make_forecast_record(2, 1, -2.0, 24),
        make_forecast_record(3, 0, 5.0, 0),
        make_forecast_record(4, 0, 4.0, -24),
    ]
    forecasts += [
        make_forecast_record(5, 1, None),
        make_forecast_record(6, 1, NAN),
        make_forecast_record(7, 1, 9.0, stock_code="a "),
        make_forecast_record(8, 2, 9.0),
    ]
    expected = [(1, 2, 6.0, 4.0, 4.0), (0, 1, 4.0, 5.0, 1.0), (-1, 1, 4.0, 4.0, 0.0)]
    assert_rows_equal(
        run(
            "forecast_error_by_lead",
            demand_panel=make_panel_records({"a": [4, 6]}),
            forecast_log=forecasts,
        ),
        expected,
    )


def test_forecast_issued_at_start_of_target_date_is_flagged_late(run):
    forecasts = [
        make_forecast_record(1, 0, 1.0, 1),
        make_forecast_record(2, 0, NAN, -5),
        make_forecast_record(3, 1, 1.0, 0),
        *[make_forecast_record(4, 2, None)] * 2,
        make_forecast_record(5, 2, NAN),
    ]
    forecasts += [
        make_forecast_record(6, 0, 1.0, stock_code="A"),
        make_forecast_record(7, -52, 1.0),
        make_forecast_record(8, -53, 1.0),
        make_forecast_record(9, 4, 1.0),
    ]
    expected = [
        ("a", day(1), 1, "issued_late"),
        ("a", day(2), 2, "unusable"),
        ("a", day(3), 0, "no_forecast"),
        ("A", day(0), 1, "no_actual"),
        ("a", day(-52), 1, "no_actual"),
    ]
    assert_rows_equal(
        run(
            "forecast_coverage_audit",
            demand_panel=make_panel_records({"a": [1] * 4}),
            forecast_log=forecasts,
        ),
        expected,
    )

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators import demand, panel_analysis
from shelfcast.operators.panel import (
    apply_changes,
    daily_panel,
    diff_panels,
    get_top_products,
)
from shelfcast.operators.spans import EMPTY_SPAN, Span, get_date_span
from shelfcast.schemas import DEMAND_PANEL
from tests.support import (
    assert_rows_equal,
    make_df,
    line,
    make_lines_df,
    make_panel_df,
    make_panel_records,
)


def sale(code, day, quantity):
    return line(
        stock_code=code,
        quantity=quantity,
        invoice_ts=day and datetime(2011, 3, day, 23, 59),
    )


def test_top_products_breaks_ties_by_stock_code_byte_order(spark):
    lines_df = make_lines_df(
        spark, sale("20001a", 1, 5), sale("20001B", 1, 5), sale("30000", None, 9)
    )
    assert_rows_equal(
        get_top_products(lines_df, 2), [(1, "30000", 9), (2, "20001B", 5)]
    )


def test_panel_date_range_uses_only_selected_products(spark):
    lines_df = make_lines_df(
        spark,
        sale("20001", 4, 9),
        sale("20001", 6, 1),
        sale("20002", None, 8),
        sale("20003", 20, 1),
    )
    expected_df = make_panel_df(
        spark, {"20001": [9, 0, 1], "20002": [0, 0, 0]}, date(2011, 3, 4)
    )
    assert_rows_equal(daily_panel(lines_df, 2), expected_df)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ABC"), st.none() | st.integers(1, 9), st.integers(1, 50)
        ),
        max_size=12,
    )
)
def test_panel_has_daily_total_for_every_product_and_date(spark, sales):
    totals = Counter()
    for code, day, quantity in sales:
        totals[code, day] += quantity
    days = [day for _, day in totals if day]
    expected = [
        (code, date(2011, 3, day), float(totals[code, day]))
        for code in {code for code, _ in totals}
        for day in range(min(days, default=1), max(days, default=0) + 1)
    ]
    assert_rows_equal(
        daily_panel(make_lines_df(spark, *(sale(*values) for values in sales)), None),
        expected,
    )


def test_applying_diff_reproduces_new_panel(spark):
    old_df = make_panel_df(spark, {"stays": [1, 2], "leaves": [3, 0]})
    new_df = make_panel_df(spark, {"stays": [1, 5, 0], "enters": [0, 0, 4]})
    changes_df = diff_panels(old_df, new_df)
    assert_rows_equal(
        changes_df.groupBy("change_type").count(),
        [("insert", 4), ("update", 1), ("delete", 2)],
    )
    assert_rows_equal(apply_changes(old_df, changes_df), new_df)


@pytest.mark.parametrize(
    ("alter", "is_complete"),
    [
        pytest.param(lambda rows: rows, True, id="untouched"),
        pytest.param(lambda rows: rows[:5] + rows[6:], False, id="gap"),
        pytest.param(lambda rows: rows + rows[:1], False, id="repeat"),
        pytest.param(
            lambda rows: rows[:5] + rows[4:5] + rows[6:], False, id="repeat_hides_gap"
        ),
        pytest.param(
            lambda rows: [r for r in rows if r["sale_date"].day != 9],
            False,
            id="day_missing_for_all",
        ),
    ],
)
def test_panel_shape_reports_completeness(spark, alter, is_complete):
    records = alter(
        make_panel_records({"a": [1] * 130, "A": [0] * 130}, date(1969, 11, 1))
    )
    assert (
        panel_analysis.panel_shape(make_df(spark, records, DEMAND_PANEL))
        .first()
        .is_complete
        is is_complete
    )


def test_weekday_demand_rounds_half_up(spark):
    single_day_df = make_panel_df(
        spark, {str(code): [1 + (code == 0)] for code in range(200)}
    )
    assert (
        panel_analysis.weekday_demand(panel_analysis.compute_daily_stats(single_day_df))
        .first()
        .avg_qty
        == 1.01
    )


def test_shares_are_null_when_total_demand_is_zero(spark):
    stats_df = panel_analysis.compute_product_stats(
        make_panel_df(spark, {"a": [0, 0], "b": [0, 0]})
    )
    assert_rows_equal(
        panel_analysis.abc_classes(stats_df),
        [("a", 0.0, 1, None, "C"), ("b", 0.0, 2, None, "C")],
    )
    assert_rows_equal(
        panel_analysis.pareto_concentration(stats_df),
        [(1, "a", 0.0, None), (2, "b", 0.0, None)],
    )


def test_abc_class_ends_when_cumulative_share_reaches_threshold(spark):
    stats_df = panel_analysis.compute_product_stats(
        make_panel_df(spark, {"a": [80], "b": [15], "c": [5]})
    )
    assert_rows_equal(
        panel_analysis.abc_classes(stats_df).select("stock_code", "abc_class"),
        ["aA", "bB", "cC"],
    )


def test_autocorrelation_is_null_for_constant_demand(spark):
    totals_df = demand.daily_totals(make_panel_df(spark, {"a": [0.1] * 30}))
    assert_rows_equal(demand.total_autocorrelation(totals_df), [(None, None)])


def test_empty_table_has_empty_date_span(spark):
    assert get_date_span(make_panel_df(spark, {})) == EMPTY_SPAN
    assert (
        EMPTY_SPAN.days,
        EMPTY_SPAN.weeks,
        EMPTY_SPAN.dates(),
        EMPTY_SPAN.months(),
    ) == (0, 0, [], [])


@given(st.dates(date(2000, 1, 1), date(2030, 1, 1)), st.integers(0, 800))
@settings(database=None)
def test_span_includes_partial_weeks_and_months(start_date, offset_days):
    span = Span(start_date, start_date + timedelta(offset_days))
    assert span.weeks == len({day.isocalendar()[:2] for day in span.dates()})
    assert len(span.months()) == len({(day.year, day.month) for day in span.dates()})
    assert [day for month in span.months() for day in month.dates()] == span.dates()

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.functions.rules import CleaningRules
from shelfcast.operators import audit, cleaning, quality
from shelfcast.operators.returns import match_cancellations
from tests.support import NAN, assert_rows_equal, line, make_lines_df

VALID_LINES = [
    line(),
    line(customer_id=None),
    line(invoice=None),
    line(invoice="c700100"),
    line(invoice=" C700100"),
    line(stock_code="20001ab"),
    line(invoice_ts=None, description=None, country=None),
    line(description="TEAPOT "),
    line(quantity=10**12),
]
REJECTED_CASES = [
    (line(invoice="C700100"), "is_cancellation"),
    *((line(quantity=quantity), "bad_quantity") for quantity in (0, -2, None)),
    *((line(price=price), "bad_price") for price in (0.0, -1.0, NAN, None)),
    *(
        (line(stock_code=code), "non_product")
        for code in ("POST", None, "2000", "200011", "20001\n", "２０００１")
    ),
]


@pytest.fixture
def raw(spark):
    return make_lines_df(
        spark, *VALID_LINES, *VALID_LINES[:3], *(record for record, _ in REJECTED_CASES)
    )


def test_clean_lines_returns_distinct_valid_lines_unchanged(spark, raw):
    assert_rows_equal(cleaning.clean_lines(raw), make_lines_df(spark, *VALID_LINES))


def test_demand_lines_preserves_duplicates(raw):
    assert cleaning.demand_lines(raw).count() == len(VALID_LINES) + 3


def test_rejected_lines_flags_violated_rules(raw):
    flags = cleaning.rejected_lines(raw).drop(*raw.columns).collect()
    violation_counts = Counter(
        name
        for row in flags
        for name, is_violated in row.asDict().items()
        if is_violated
    )
    assert violation_counts == Counter(rule for _, rule in REJECTED_CASES)
    assert None not in {value for row in flags for value in row}


def test_report_counts_rules_independently(spark):
    lines = make_lines_df(
        spark,
        line(),
        line(),
        line(customer_id=None),
        line(invoice="C1", quantity=-4),
        line(quantity=-1),
        line(quantity=0),
        line(stock_code="POST"),
        line(price=0.0),
        line(price=NAN),
    )
    assert audit.cleaning_report(
        audit.aggregate_cleaning_counts(lines)
    ).first().asDict() == {
        "raw_rows": 9,
        "cancellations": 1,
        "negative_qty": 2,
        "non_product_codes": 1,
        "nonpositive_price": 1,
        "duplicates": 1,
        "missing_customer_kept": 1,
        "clean_rows": 2,
        "missing_customer_share": 0.5,
    }
    assert audit.cleaning_funnel(lines).first().nonpositive_qty == 3


def test_clean_lines_supports_custom_rules(spark):
    rules = CleaningRules(cancellation_prefix="RET-", product_pattern=r"\ASKU[0-9]+\z")
    lines = make_lines_df(
        spark,
        line(),
        line(invoice="C1", stock_code="SKU7"),
        line(invoice="RET-1", stock_code="SKU7"),
    )
    assert [row.invoice for row in cleaning.clean_lines(lines, rules).collect()] == [
        "C1"
    ]


def test_source_period_changes_at_midnight_and_assigns_nulls_to_last_period(spark):
    timestamps = [
        datetime(2010, 11, 30, 23, 59, 59, 999999),
        datetime(2010, 12, 1),
        None,
    ]
    tagged = cleaning.tag_source_period(
        make_lines_df(spark, *(line(invoice_ts=ts) for ts in timestamps))
    )
    periods = ["Year 2009-2010", "Year 2010-2011", "Year 2010-2011"]
    assert_rows_equal(
        tagged.select("invoice_ts", "source_period"),
        zip(timestamps, periods, strict=True),
    )


def test_nan_and_null_prices_count_as_duplicates(spark):
    assert_rows_equal(
        quality.count_duplicate_lines(
            make_lines_df(spark, line(price=NAN), line(price=None))
        ),
        [(1, 0.5)],
    )


def test_bulk_order_detection_uses_median_of_distinct_lines(spark):
    quantities = [1, 2, 3, 4, 35, 36, 36, 36, 36]
    bulk_orders = audit.find_bulk_orders(
        make_lines_df(spark, *(line(quantity=quantity) for quantity in quantities))
    )
    assert_rows_equal(bulk_orders.select("quantity", "median_qty"), [(36, 3.5)])


def test_return_matches_latest_sale_at_or_before_its_timestamp(spark):
    def make_ts(day, hour):
        return datetime(2011, 3, day, hour)

    sales = [
        line(invoice_ts=make_ts(2, 9)),
        line(invoice_ts=make_ts(2, 9)),
        line(invoice_ts=make_ts(5, 12), quantity=7),
    ]
    return_timestamps = [make_ts(1, 9), make_ts(2, 9), make_ts(5, 8), make_ts(5, 13)]
    returns = [
        line(invoice="C1", quantity=-1, price=None, invoice_ts=ts)
        for ts in return_timestamps
    ]
    other_customer_sale = line(invoice_ts=make_ts(1, 8), customer_id=2)
    assert_rows_equal(
        match_cancellations(
            make_lines_df(spark, *sales, *returns, other_customer_sale)
        ).drop("customer_id", "stock_code"),
        [
            (make_ts(1, 9), 1, None, None, None),
            (make_ts(2, 9), 1, make_ts(2, 9), 4, 0),
            (make_ts(5, 8), 1, make_ts(2, 9), 4, 3),
            (make_ts(5, 13), 1, make_ts(5, 12), 7, 0),
        ],
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(VALID_LINES + [record for record, _ in REJECTED_CASES]),
        max_size=25,
    )
)
def test_cleaning_is_idempotent_and_accounts_for_every_line(spark, records):
    lines = make_lines_df(spark, *records)
    cleaned = cleaning.clean_lines(lines)
    assert_rows_equal(cleaning.clean_lines(cleaned), cleaned)
    assert cleaning.demand_lines(lines).count() + cleaning.rejected_lines(
        lines
    ).count() == len(records)

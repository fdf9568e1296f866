"""Test conversion, promotion uplift and after-sales metrics against hand-computed results."""

from decimal import Decimal

from tallyhouse.plans import aftersales, engagement, pricing
from tests.support import assert_same_rows, at, make_event, write_tables


def purchase(event_id, day, **columns):
    return make_event(event_id, at(days=day), event_type="purchase", **columns)


def test_refunds_are_prorated_across_lines_and_capped_at_order_value(spark, tmp_path):
    order_lines = [("A", 1, 30), ("A", 2, 10), ("B", 2, 10), ("C", 1, 10), ("A", 1, -5)]
    events = [
        purchase(n, 0, order_ref=order, product_id=product, amount=Decimal(amount))
        for n, (order, product, amount) in enumerate(order_lines)
    ]
    # Synthetic settlements: a corrected refund, a refund above the order value, and a payment.
    payments = [("P1", "A", -40), ("P1", "A", -20), ("P2", "B", -99), ("P3", "C", 10)]
    settlements = [
        (n, "file", f"{ref},{order},2024-01-02 00:00:00,{amount}.00,")
        for n, (ref, order, amount) in enumerate(payments)
    ]
    data_dir = write_tables(
        tmp_path,
        activity_log=events * 2,
        products=[(1, 7), (2, 8)],
        payment_lines=settlements,
    )
    expected = [
        (at().date(), 7, 40, 15.0, 15 / 40),
        (at().date(), 8, 20, 15.0, 15 / 20),
    ]
    assert_same_rows(aftersales.refund_rates(spark, data_dir), expected)


def test_survival_censors_recent_buyers_at_end_of_log(spark, tmp_path):
    purchases = [(1, 0), (1, 2), (1, 3), (2, 0), (2, 5), (3, 7), (3, 7), (4, 0)]
    events = [
        purchase(n, day, account_id=account)
        for n, (account, day) in enumerate(purchases)
    ]
    data_dir = write_tables(
        tmp_path, activity_log=[*events, make_event(99, at(days=10))], accounts=[]
    )
    early_std_error = 0.75 * (1 / 12) ** 0.5
    late_std_error = 0.375 * (1 / 12 + 1 / 2) ** 0.5
    expected = [
        (None, 2, 4, 1, 0.75, early_std_error),
        (None, 3, 3, 0, 0.75, early_std_error),
        (None, 5, 2, 1, 0.375, late_std_error),
        (None, 10, 1, 0, 0.375, late_std_error),
    ]
    assert_same_rows(aftersales.repeat_purchase_survival(spark, data_dir), expected)


def test_uplift_baseline_is_bounded_by_previous_promotion_and_start_of_log(
    spark, tmp_path
):
    events = [
        purchase(n, day, product_id=1)
        for n, day in enumerate([0, 4, 5, 6, 8, 9, 9, 10])
    ]
    promotions = [(1, 1, at(days=4), at(days=6)), (2, 1, at(days=8), None)]
    promotions += [(3, 2, at(days=-5), at(days=1)), (4, 2, at(days=11), None)]
    data_dir = write_tables(tmp_path, activity_log=events * 2, promotions=promotions)
    expected = [
        (1, 1, 2.0, 2, 4.0, 1, 3.0),
        (1, 2, 2.0, 3, 2.0, 1, 2.0),
        (2, 1, 1.0, 0, 0.0, 0, None),
    ]
    assert_same_rows(pricing.promotion_uplift(spark, data_dir), expected)


def test_settlement_delay_uses_earliest_payment_after_corrections(spark, tmp_path):
    orders = [("A", 0), ("A", 1), ("B", 0), ("C", 0), ("D", 7)]
    events = [
        purchase(n, day, order_ref=order) for n, (order, day) in enumerate(orders)
    ]
    # Synthetic settlements: a payment with a corrected date, a split payment, and a refund.
    payments = [
        ("P1", "A", 2, 9),
        ("P1", "A", 4, 9),
        ("P2", "B", 6, 5),
        ("P3", "B", 2, 5),
    ]
    settlements = [
        (n, "file", f"{ref},{order},2024-01-0{day} 00:00:00,{amount}.00,")
        for n, (ref, order, day, amount) in enumerate([*payments, ("P4", "C", 2, -5)])
    ]
    data_dir = write_tables(
        tmp_path, activity_log=events * 2, payment_lines=settlements
    )
    day_us = 86_400_000_000
    expected = [
        (at().date(), 3, 1, day_us, 3 * day_us, 3 * day_us),
        (at(days=7).date(), 1, 1, *[None] * 3),
    ]
    assert_same_rows(aftersales.settlement_delays(spark, data_dir), expected)


def test_search_attribution_ends_at_next_search_or_session_end(
    spark, either_scale, tmp_path
):
    def make_search(minute, props):
        return make_event(minute, at(minutes=minute), event_type="search", props=props)

    def make_purchase(minute):
        return make_event(
            minute, at(minutes=minute), event_type="purchase", amount=Decimal(minute)
        )

    events = [
        make_search(0, '{"term": "Red  Hat"}'),
        make_event(1, at(minutes=1)),
        make_purchase(2),
        make_purchase(32),
    ]
    events += [make_search(33, '{"term": "scarf"}'), make_purchase(64)]
    events += [
        make_search(65, '{"term": "red hat "}'),
        make_search(66, '{"ter'),
        make_purchase(67),
    ]
    data_dir = write_tables(tmp_path, activity_log=events * 2)
    expected = [("red hat", 2, 1, 1, 0.5, 34), ("scarf", 1, 0, 0, 0.0, 0)]
    assert_same_rows(engagement.search_conversion(spark, data_dir), expected)

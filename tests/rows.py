"""Factories for test input rows. All IDs, names and text in the tests are synthetic."""

from datetime import date, datetime


def order(
    order_id,
    status="delivered",
    purchased="2018-03-02 09:00:00",
    approved="2018-03-02 10:00:00",
    handed_over="2018-03-05 12:00:00",
    delivered="2018-03-09 16:00:00",
    promised="2018-03-15 00:00:00",
    customer="c1",
):
    return (
        order_id,
        customer,
        status,
        purchased,
        approved,
        handed_over,
        delivered,
        promised,
    )


def make_item(
    order_id,
    item_number="1",
    price="40.00",
    freight="8.00",
    seller="s1",
    product="p1",
    limit="2018-03-06 00:00:00",
):
    return order_id, item_number, product, seller, limit, price, freight


def make_review(
    review_id, order_id, score="5", comment=None, answered="2018-03-10 08:00:00"
):
    return review_id, order_id, score, comment, answered


def make_change(change_id, commit_ts, order_row, operation="update", arrived=None):
    return (
        change_id,
        operation,
        datetime.fromisoformat(commit_ts),
        datetime.fromisoformat(arrived or commit_ts),
        *order_row,
    )


def make_delete_change(change_id, commit_ts, order_id, arrived=None):
    return make_change(change_id, commit_ts, (order_id, *[None] * 7), "delete", arrived)


def make_rate(rate_date, rate, currency="BRL"):
    return date.fromisoformat(rate_date), currency, rate


def make_response(file_name, payload, currency="BRL", fetched="2018-03-09 18:00:00"):
    return file_name, currency, datetime.fromisoformat(fetched), payload


def make_rate_csv(rates):
    return "TIME_PERIOD,OBS_VALUE\n" + "".join(
        f"{rate_date},{rate}\n" for rate_date, rate in rates.items()
    )


def make_check_result(run_ts, check_id, failed_rows, total_rows):
    return (
        datetime.fromisoformat(run_ts),
        check_id,
        "orders",
        f"check {check_id}",
        "Validity",
        failed_rows,
        total_rows,
        failed_rows == 0,
    )

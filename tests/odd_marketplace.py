"""A small marketplace dataset in which nearly every row is an edge case. All values, valid or not, are synthetic."""

from tests.rows import (
    make_change,
    make_check_result,
    make_delete_change,
    make_rate_csv,
    make_item,
    order,
    make_rate,
    make_response,
    make_review,
)

ORDERS = [
    order("plain"),
    order("plain"),
    order(
        "weekend",
        purchased="2018-03-03 23:59:59",
        approved="2018-03-06 00:00:00",
        customer="c2",
    ),
    order(
        "just in time",
        " Delivered ",
        delivered="2018-03-15 23:59:59",
        promised="2018-03-15T00:00:00",
    ),
    order("late", delivered="2018-03-16 00:00:00", customer="c3"),
    order(
        "very late",
        handed_over="2018-03-20 08:00:00",
        delivered="2018-04-20 08:00:00",
        customer=None,
    ),
    order("late, no items", delivered="2018-03-20 08:00:00", customer="nobody"),
    order("two versions", "shipped", delivered=None),
    order("two versions", None, customer=None),
    order("two versions"),
    order("canceled", "CANCELED", approved=None, handed_over=None, delivered=None),
    order("unavailable", "unavailable"),
    order("no status", None, delivered=None, promised=None),
    order("tab", "delivered\t", promised="2018-02-30 00:00:00"),
    order("no arrival", delivered="2018-03-09 24:00:00"),
    order("undated", purchased="2018-03-02 09:00:00 ", delivered="2018-03-17 10:00:00"),
    order(
        "backwards",
        handed_over="2018-03-01 08:00:00",
        delivered="2018-02-28 08:00:00",
        promised="2018-02-01",
    ),
    order("zero rate", purchased="2018-03-06 10:00:00"),
    order("before rates", purchased="2015-06-01 10:00:00", customer="c2"),
    order("after rates", "created", purchased="2019-03-01 10:00:00", delivered=None),
    order("last year", purchased="2017-03-04 10:00:00", customer="c3"),
    order("new year", purchased="2017-01-01 00:00:00"),
    order(
        "clock change", purchased="2018-03-11 02:30:00", delivered="2018-03-25 02:30:00"
    ),
    order("last day", "shipped", purchased="2018-08-31 23:59:59", delivered=None),
    order("", customer=""),
    order(None),
    order(None, "shipped"),
    (None,) * 8,
]

ITEMS = [
    make_item("plain"),
    make_item("plain", "01", price="39.00", seller="s2"),
    make_item("plain", " 2 ", price=" 0.02 ", freight="0", product="p2"),
    make_item("plain", "a", price="1e2", product="p3"),
    make_item("plain", "2.0", price="12,50", product="p4"),
    make_item("plain", "-1", price="-10.005", freight="-1"),
    make_item("plain", "2147483647", price="99999999999999.00", freight="100.01"),
    make_item("weekend", price="50", seller="s2", product="p2"),
    make_item("weekend", price="50", seller="s2", product="p2"),
    make_item("just in time", limit="2018-03-05 12:00:00", seller="é"),
    make_item("late", limit="2018-03-05 11:59:59", seller="Z"),
    make_item("late", "2", limit=None, seller=None, product=None),
    make_item("very late", price="NaN", freight=None),
    make_item("very late", "2", seller="", product=""),
    make_item("two versions", price=None),
    make_item("two versions", price="41.00"),
    make_item("canceled", product="p5"),
    make_item("no status", product="p6", seller="stranger"),
    make_item("undated", limit="06/03/2018"),
    make_item("zero rate"),
    make_item("before rates", price="35.50"),
    make_item("after rates", price="45.25"),
    make_item("last year", price="9999999999.99", seller="s2"),
    make_item("last year", "2", price="30", seller="s2", limit="2017-03-08 00:00:00"),
    make_item("clock change", limit="2018-03-11 02:30:00"),
    make_item("last day", product="p2"),
    make_item("only in feed", limit="2018-07-01 00:00:00", seller="s2"),
    make_item("nowhere"),
    make_item(""),
    make_item(None),
    (None,) * 7,
]

REVIEWS = [
    make_review("r1", "plain", comment='fine, "really"\r\nno \\ complaints 📦'),
    make_review("r1", "plain", comment='fine, "really"\r\nno \\ complaints 📦'),
    make_review("r1", "weekend", " 2 ", "NULL"),
    make_review("r2", "weekend", "4.0", " "),
    make_review("r2", "late", "1", "never again", "2018-05-01 00:00:00"),
    make_review("r3", "very late", "0", answered="2018-03-10 23:59:59"),
    make_review("r4", "just in time", "10", answered="soon"),
    make_review("r5", "canceled", "★★"),
    make_review("r6", "nowhere", "-3"),
    make_review("r6", None, "1"),
    make_review(None, "no status", "3"),
    make_review(None, "undated", "+2"),
    (None,) * 5,
]

CHANGES = [
    make_change(
        1,
        "2018-07-01 08:00",
        order("only in feed", "created", "2018-07-01 08:00:00", promised=None),
        "insert",
    ),
    make_change(
        3,
        "2018-07-02 08:00",
        order(
            "only in feed",
            "Shipped",
            handed_over="2018-07-02 08:00:00",
            promised="2018-07-10",
        ),
    ),
    make_change(
        2,
        "2018-07-02 08:00",
        order("only in feed", "approved", promised="2018-07-09"),
        arrived="2018-10-02",
    ),
    make_change(4, "2018-07-03 08:00", order("plain", purchased="2018-04-02 09:00:00")),
    make_change(4, "2018-07-03 08:00", order("plain", purchased="2018-04-02 09:00:00")),
    make_delete_change(6, "2018-07-05 08:00", "last year"),
    make_change(5, "2018-07-04 08:00", order("last year"), arrived="2018-08-15"),
    make_delete_change(7, "2018-07-06 08:00", "weekend"),
    make_change(
        8, "2018-08-02 08:00", order("weekend", None, purchased="unknown"), "insert"
    ),
    make_change(
        9, "2018-08-03 08:00", order("weekend", None, purchased="unknown"), "DELETE"
    ),
    make_change(
        10,
        "2018-07-01 09:00",
        order("saved", "shipped", delivered=None, promised="2018-07-20"),
        "insert",
    ),
    make_change(
        11,
        "2018-07-20 23:59:59",
        order("saved", promised="2018-07-20"),
        arrived="2018-10-05",
    ),
    make_change(
        12,
        "2018-07-01 09:00",
        order("missed", "shipped", delivered=None, promised="2018-07-20"),
        "insert",
    ),
    make_change(
        13, "2018-07-21 00:00", order("missed", delivered=None, promised="2018-08-20")
    ),
    make_change(
        14,
        "2018-10-01 00:00",
        order("due today", "created", promised="2018-10-01"),
        "insert",
    ),
    make_delete_change(15, "2018-09-01 00:00", "never seen"),
]

RATES = [
    make_rate("2015-12-31", 9.0),
    make_rate("2017-03-02", float("nan")),
    make_rate("2017-03-03", 0.5),
    make_rate("2018-03-02", 4.0),
    make_rate("2018-03-02", 4.0),
    make_rate("2018-03-05", float("nan")),
    make_rate("2018-03-06", 0.0),
    make_rate("2018-03-07", 5.0),
    make_rate("2018-08-31", 4.5),
    make_rate("2018-03-01", 2.0, "QAA"),
    make_rate("2018-03-03", float("inf"), "QAA"),
    make_rate("2018-03-09", -1.0, "QAA"),
    make_rate("2018-03-12", 3.0, "QAA"),
    make_rate("2018-03-02", 7.0, "brl"),
]

RESPONSES = [
    make_response(
        "first",
        make_rate_csv({"2018-03-02": 4.0, "2018-03-05": "NaN", "2018-03-06": " 4.25 "}),
        "brl",
    ),
    make_response(
        "revision",
        make_rate_csv({"2018-03-02": 4.1, "2019-01-02": 4.4}),
        fetched="2018-03-16 18:00:00",
    ),
    make_response(
        "early", make_rate_csv({"2016-12-29": 3.4}), fetched="2016-12-30 18:00:00"
    ),
    make_response(
        "back-dated",
        make_rate_csv({"2016-12-28": 3.3, "2016-12-29": 3.5}),
        fetched="2017-01-06 18:00:00",
    ),
    make_response(
        "quoted",
        '\r\nTITLE,"OBS_VALUE",TIME_PERIOD\r\n"a, ""b""","2.5",2018-03-01\r\n\r\nc,"1,5",2018-03-02',
        "QAA",
    ),
    make_response("bad day", make_rate_csv({"2018-03-01": 4.0, "2018-02-30": 4.0})),
    make_response("short line", "OBS_VALUE,TIME_PERIOD\n4.0"),
    make_response("renamed", "TIME_PERIOD,VALUE\n2018-03-01,4.0"),
    make_response("error page", "<html>\n</html>"),
    make_response("header only", make_rate_csv({})),
    make_response("blank", " \n"),
    make_response("failed", None),
]

DQ_HISTORY = [
    make_check_result("2018-09-01 03:00", 1, 0, 10),
    make_check_result("2018-09-02 03:00", 1, 0, 0),
    make_check_result("2018-09-03 03:00", 1, 1, 3),
    make_check_result("2018-09-03 03:00", 2, 10**17, 3 * 10**17 + 1),
    make_check_result("2018-09-17 03:00", 1, 2, 6),
    make_check_result("2018-09-17 03:00", 1, 2, 6),
    make_check_result("2018-09-17 03:00", 2, 10**17, 3 * 10**17),
]

TABLES = {
    "raw_orders": ORDERS,
    "raw_order_items": ITEMS,
    "raw_order_reviews": REVIEWS,
    "raw_customers": [
        ("c1", "ana", "Vila Nova", "xa"),
        ("c1", None, 'vila "nova", sul', "XB"),
        ("c2", "ana", None, " xa"),
        ("c3", "bo", "Porto Azul", None),
        ("c3", "bo", "Porto Azul", None),
        ("", "", "", ""),
        (None, "cy", "Serra", "xç"),
    ],
    "raw_sellers": [
        ("s1", "Serra", "xa"),
        ("s2", "Serra", None),
        ("s2", "Lago", "xb"),
        (None, None, "XC"),
    ],
    "raw_products": [
        ("p1", "brinquedos", "450"),
        ("p1", "lampadas", "450 g"),
        ("p2", "pc_gamer", " 0 "),
        ("p3", "sem_traducao", "50001"),
        ("p4", None, "50000"),
        ("p5", "Brinquedos", "-1"),
        ("p6", None, "2147483648"),
        (None, "lampadas", None),
    ],
    "raw_category_translation": [
        ("brinquedos", "toys"),
        ("brinquedos", "games"),
        ("lampadas", "lamps"),
        ("lampadas", "lamps"),
        ("sem_traducao", None),
        (None, "nothing"),
    ],
    "order_changes": CHANGES,
    "rate_feed_files": RESPONSES,
    "rate_snapshot": RATES,
    "dq_history": DQ_HISTORY,
}

# CSV cannot distinguish empty strings from nulls, so CSV-based tests exclude rows that contain an empty string.
CSV_SAFE_TABLES = {
    table: [row for row in rows if "" not in row] for table, rows in TABLES.items()
}

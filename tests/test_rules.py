"""Tests for business rules on individual synthetic rows, with hand-computed expected values."""

import re
import time
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetloom.functions import contacts, flags, places, products, sql_text
from fleetloom.sources.schemas import LOCATIONS, SCHEMAS, SNAPSHOT
from fleetloom.views.references import REFERENCE_NAME_COLUMNS, references

AS_OF = date(2025, 2, 28)
B2B_CONTACT = "[B2B] | DE | Kurvenblitz"


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, rows, table=SNAPSHOT):
        df = spark.createDataFrame(rows, SCHEMAS[table])
        return [row[0] for row in df.select(column).collect()]

    return evaluate_column


def test_channel_and_customer(evaluate):
    cases = {
        None: ("Unassigned", None),
        "": ("B2C", ""),
        "a [B2B] b": ("B2C", "a [B2B] b"),
        "[B2B] | US": ("B2B", None),
        "[B2B] | US | ": ("B2B", ""),
        "[B2B] | US | Big Firm  | depot": ("B2B", "Big Firm "),
        "[B2B]|US|x": ("B2B", None),
    }
    rows = [{"contact_full_name": name} for name in cases]
    assert evaluate(F.struct(contacts.channel(), contacts.customer()), rows) == list(
        cases.values()
    )


def test_product_family(spark):
    leap_day = datetime(2024, 2, 29, 23)
    expired = datetime(2024, 2, 27, 23)
    cases = [
        ("B2B|Buffer-Paid", None, None, "Rental"),
        ("Plan 1-rent", "rider for [B2B]", None, "Rental"),
        ("Plan 1-rent", "rider", None, "B2C"),
        ("B2B|Buffer-Unpaid", B2B_CONTACT, None, "Unpaid Buffer"),
        ("Plan 2-own", "[B2B] | AU | Tessomar", None, "Maintenance Contracts"),
        ("Plan 3-buy", "[B2B] | UK | Nuvelkin", leap_day, "New Outright Sale"),
        ("Plan 3-buy", B2B_CONTACT, leap_day, "B2C"),
        ("B2B|Buy", "second owner", leap_day, "Used Outright Sale"),
        ("B2B|Buy", None, leap_day, "B2C"),
        ("B2B|Buy", B2B_CONTACT, None, "B2C"),
        ("B2B|Buy", "[B2B] | UK | BrindlevoNoMaintenance", leap_day, "B2C"),
        (
            "B2B|Buy",
            "[B2B] | UK | BrindlevoNoMaintenance",
            expired,
            "Expired Outright Sale",
        ),
        ("Default", None, None, "Not Allocated"),
        (None, B2B_CONTACT, leap_day, "B2C"),
    ]
    df = spark.createDataFrame(
        [(*case[:3], 2 if case[1] == "second owner" else None) for case in cases],
        "type_name string, contact_full_name string, "
        "vehicle_assignment_created_at timestamp_ntz, operator_count long",
    )
    families_df = df.select(
        products.adjust_for_operator_count(products.base_product_family(AS_OF))
    )
    assert families_df.collect() == [case[3:] for case in cases]


def test_flags_for_rented_vehicle_variants(evaluate):
    base_row = {
        "vehicle_name": "V1",
        "contact_full_name": B2B_CONTACT,
        "historically_current": True,
        "type_name": "B2B|Rent",
        "vehicle_status_name": "S10. Active",
    }
    # Digit order: customer uptime and true uptime (numerator, then denominator, for each),
    # live, moved. A dash means null.
    cases = [
        ({}, "111111"),
        ({"vehicle_status_name": "S11. Maintenance"}, "010111"),
        ({"vehicle_status_name": "S24. Awaiting Pick-up"}, "011111"),
        ({"vehicle_status_name": "S24. Awaiting Pickup"}, "010011"),
        ({"vehicle_status_name": "S18. Asset Sold"}, "000001"),
        ({"vehicle_status_name": None}, "000000"),
        ({"vehicle_name": "ACJ1"}, "000011"),
        ({"type_name": None}, "001110"),
        ({"archived_at": datetime(2024, 1, 1)}, "001111"),
        ({"historically_current": None}, "001100"),
        ({"contact_full_name": "rider"}, "11111-"),
        ({"contact_full_name": None}, "00000-"),
        ({"contact_full_name": "[B2B] | US"}, "000001"),
    ]
    all_flags = F.array(
        flags.customer_uptime_numerator(),
        flags.customer_uptime_denominator(),
        flags.true_uptime_numerator(),
        flags.true_uptime_denominator(),
        flags.is_live(),
        flags.is_moved_to_business(AS_OF),
    )
    digits = F.array_join(all_flags.cast("array<int>").cast("array<string>"), "", "-")
    assert evaluate(digits, [base_row | overrides for overrides, _ in cases]) == [
        c[1] for c in cases
    ]


def test_display_location(evaluate):
    site = {"country_short": "DE", "site_owner": "Partner", "site": "North"}
    cases = [
        ({"maintenance_type": "Onsite"}, "DE - Partner - North"),
        ({"maintenance_type": "Remote", "site": None}, "DE - Partner - Remote"),
        ({"maintenance_type": "Onsite", "site_owner": None}, None),
        ({"maintenance_type": None}, "DE - Other Sites"),
        ({"country_short": None}, None),
    ]
    rows = [site | overrides for overrides, _ in cases]
    assert evaluate(places.display_location(), rows, LOCATIONS) == [
        case[1] for case in cases
    ]


def test_extracts_references_from_sql_text(spark):
    cases = {
        "select * from `p-x1.ds.tb` v\ncross JOIN d2.t2 B": ["p-x1.ds.tb", "own.d2.t2"],
        "from `pp`.`dd`.`tt`": ["pp.dd.tt"],
        "/* from z.z \n */ select 1 -- from y.y\nfrom [pp:ds.t]": ["pp.ds.t"],
        "select extract(day from o.ts ) from ds.a, ds.b": ["own.o.ts"],
        "select '--' from q.r \n# from h.h \n": ["own.h.h"],
        "notfrom a.bé\N{NBSP}FROM a.bé": ["own.a.bé", "own.a.bé"],
        "/* unclosed from a.b -- from c.d ": ["own.a.b"],
        f"/*{'from x.y ' * 50_000}*/ from a./**/b": ["own.a.b"],
        "from `example` join ds.t) join ds.t; join a.b,c.d join `p`.`d`.`t` join aa.bb.cc.dd": [],
        None: [],
    }
    views = [("own", "d", str(index), text) for index, text in enumerate(cases)]
    df = spark.createDataFrame(views, ["project", "dataset", "view_name", "sql_text"])
    actual = (
        references(df)
        .select("view_name", F.concat_ws(".", *REFERENCE_NAME_COLUMNS))
        .collect()
    )
    assert actual == [
        (str(n), name) for n, names in enumerate(cases.values()) for name in names
    ]


def test_strip_comments_matches_reference_regex(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["/", "*", "-", "/*", "\n", "x"], k=14))
        for _ in range(3000)
    ]
    df = spark.createDataFrame([(text,) for text in texts], ["text"])
    stripped = dict(df.select("text", sql_text.strip_comments("text")).collect())
    assert stripped == {
        text: re.sub(sql_text.COMMENT_PATTERN, "", text) for text in texts
    }


def test_unclosed_comments_take_linear_time(spark):
    df = spark.createDataFrame([("/* " * 350_000 + "from a.b -- from c.d",)], ["text"])
    start_time = time.perf_counter()
    checks = sql_text.extract_references("text"), sql_text.is_single_query("text")
    assert df.select(*checks).collect() == [(["from a.b "], False)]
    assert time.perf_counter() - start_time < 20


def test_detects_single_queries(spark):
    cases = {
        "-- note\n (SELECT ')', \";\", `a'b` FROM t);\n": True,
        "with a as (select 'it\\'s') select * from a": True,
        "select '" + "\\x" * 50_000 + "'": True,
        "select 1; drop table t": False,
        "drop table t": False,
        "selected": False,
        "select (1": False,
        "select 'open": False,
        "select 1 /* open": False,
        "select , from where group": False,
        "select a from t group by": False,
        "with": False,
        "select t.from, 'a', `by` from t order by 1": True,
    }
    df = spark.createDataFrame([(text,) for text in cases], ["text"])
    assert dict(df.select("text", sql_text.is_single_query("text")).collect()) == cases

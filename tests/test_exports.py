import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from hypothesis import example, given, settings
from hypothesis import strategies as st

from stayledger.plans.bills import export_monthly_bills
from stayledger.sources.exports import BILL_SCHEMA, MonthlyExport
from tests.support.folders import (
    assert_same_rows,
    collect_as_dict,
    read_folder,
    rows_of,
)

# Synthetic names and addresses are built from the characters most likely to break a CSV round trip.
SPECIAL_CHARS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "\uffff",
    "𠀋",
    "a",
]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from(SPECIAL_CHARS) | st.characters(codec="utf-8")),
        min_size=30,
    )
)
@example(
    [
        "",
        *SPECIAL_CHARS,
        *(
            a + b + c
            for a in SPECIAL_CHARS
            for b in SPECIAL_CHARS
            for c in ["", *SPECIAL_CHARS]
        ),
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    rows = [
        (i, date(2024, 1, 1), text, texts[i - 1], text, Decimal("-0.10"))
        for i, text in enumerate(texts)
    ]
    bills = spark.createDataFrame(rows, BILL_SCHEMA)
    export = MonthlyExport(spark, None)
    export.write(bills)
    assert_same_rows(export.read(), bills)


def test_export_writes_standard_csv_partitioned_by_month(spark, rough_dir, out):
    bills = rows_of(export_monthly_bills(spark, rough_dir, out))
    exported_rows = []
    for month, path in MonthlyExport(spark, out).folders().items():
        for file in Path(path).glob("*.csv"):
            with file.open(newline="", encoding="utf-8") as stream:
                rows = list(csv.DictReader(stream))
            assert {row["bill_month"] for row in rows} == {f"{month}-01"}
            exported_rows += rows
    assert_same_rows(
        exported_rows,
        [{name: str(value) for name, value in bill.items()} for bill in bills],
    )


def test_reexport_overwrites_only_selected_months(spark, rough_dir, folder, out):
    data = read_folder(rough_dir)
    before = export_monthly_bills(spark, rough_dir, out)
    remaining = [row for row in data["bookings"][::2] if row["check_in"].year != 2023]
    corrected_dir = folder(**data | {"bookings": remaining})
    after = export_monthly_bills(
        spark, corrected_dir, out, months=["2024-03", "2023-03"]
    )

    month_filter = "bill_month IN ('2024-03-01', '2023-03-01')"
    assert before.where(month_filter).select("bill_month").distinct().count() == 2
    assert_same_rows(
        after.where(month_filter),
        export_monthly_bills(spark, corrected_dir).where(month_filter),
    )
    assert_same_rows(
        after.where(f"NOT {month_filter}"), before.where(f"NOT {month_filter}")
    )


def test_full_export_drops_stale_month_partitions(spark, rough_dir, folder, out):
    data = read_folder(rough_dir)
    export_monthly_bills(spark, rough_dir, out)
    single_month_bookings = [
        row | {"check_out": datetime(2025, 5, 1)} for row in data["bookings"]
    ]
    bills = export_monthly_bills(
        spark, folder(**data | {"bookings": single_month_bookings}), out
    )
    assert set(collect_as_dict(bills, "booking_id", "bill_month").values()) == {
        date(2025, 5, 1)
    }

"""Small test tables covering edge cases. All rows, names and malformed values are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillfare.plans.mobility.schema import COLUMNS
from tillfare.plans.retail.schema import LINE_COLUMNS, ORDER_COLUMNS


def load_date(day_number: int) -> date:
    """Return the date of the given daily load; day 1 is a Monday."""
    return date(2023, 4, 30) + timedelta(days=day_number)


def order(
    order_id,
    order_date="15-01-2023",
    customer="Asha Rao",
    state="Goa",
    city="Panaji",
    loaded=1,
) -> tuple:
    return order_id, order_date, customer, state, city, load_date(loaded)


def line(
    order_id,
    amount="100",
    profit="10",
    quantity="1",
    product=("Toys", "Kites"),
    mode="UPI",
    loaded=1,
) -> tuple:
    return order_id, amount, profit, quantity, *product, mode, load_date(loaded)


def make_report(month, license_class, trips="1,000", loaded=1, **overrides) -> tuple:
    defaults = (
        month,
        license_class,
        trips,
        "12,500",
        "300",
        "200",
        "150",
        "20.5",
        "8",
        "19",
        "6.5",
        "15",
        "70%",
        "100",
    )
    return *(dict(zip(COLUMNS, defaults)) | overrides).values(), load_date(loaded)


def make_order_change(
    change_id, change_type, order_id, new_order_id=None, hour=12
) -> tuple:
    return change_id, change_type, order_id, new_order_id, datetime(2023, 6, 1, hour)


ORDERS = [
    *[order("A-1", loaded=loaded) for loaded in (1, 1, 2, 20)],
    order(
        " a-1",
        "2-2-2023",
        "  o'NEIL d'souza-émile ",
        "jammu & kashmir",
        "sri\tnagar",
        loaded=2,
    ),
    order("A-2", "31-12-2018", "ÜBER 3m_x", "Assam", "new\u00a0town"),
    order("A-3", " 06-05-2018 ", "कविता rao", "Atlantis", 'the "old", town\nEAST'),
    order("A-4", "30-12-2011", "Tie One", "Delhi", "Panaji", loaded=9),
    order("A-5", "29-02-2024", "Tie Two", "Delhi", "Agra", loaded=8),
    order("A-6", "01-03-2023", "Nets Zero", "Kerala", "Kochi"),
    order("A-7", "01-04-2023", "Big Spender", "Bihar", "Patna"),
    order("MOVED", "10-07-2023", "First Name"),
    order("MOVED", "10-09-2023", "Second Name", loaded=20),
    order("MOVED", "junk", "Third Name", loaded=30),
    order("NO-LINES", "01-11-2020"),
    order("DISPLACED", "00-01-2023"),
    order("DISPLACED", "01-01-2023"),
    order("DISPLACED", "01-01-2023", loaded=20),
    order("NULL-LAST", None),
    order("NULL-LAST", "05-01-2022"),
    order("X" * 20, customer="é" * 100),
    order("X" * 21),
    order("LONG", city="c" * 101),
    *[order(blank) for blank in (None, None, "", "  ", "  ")],
    order("\tTAB"),
    *[order(f"BLANK-{n}", customer=blank) for n, blank in enumerate((None, "", " "))],
    *[
        order(f"DATE-{n}", text)
        for n, text in enumerate(
            (
                "31-02-2023",
                "29-02-2023",
                "2023-01-05",
                "1/3/2023",
                "01-13-2023",
                "01-01-23",
                "01-01-2023\n",
                "",
            )
        )
    ],
    (None, None, None, None, None, load_date(1)),
]

INVALID_AMOUNTS = (
    " 12",
    "1e3",
    ".5",
    "5.",
    "+5",
    "1,299.00",
    "N/A",
    "NaN",
    "12\n",
    "२",
    "--1",
    "",
    None,
)
LINES = [
    *[line("A-1", loaded=loaded) for loaded in (1, 1, 1, 2, 30)],
    line("a-1 "),
    line("A-1", product=(" toys", "KITES "), mode=" upi"),
    *[
        line(
            "A-1",
            str(100 + n),
            str(n - 20),
            str(1 + n % 3),
            ("Clothing", "t-SHIRT"),
            "cod",
            n,
        )
        for n in range(1, 40)
    ],
    line(
        "A-2", "1.005", "-0.005", "02", ("Electronics", "Accessories"), " credit CARD "
    ),
    line("A-2", "8", "0.01", "3", ("Furniture", "Accessories"), "e-wallet"),
    line("A-2", "0.05", "0", "2", ("home décor", "men's lamps"), "debit card"),
    line("A-3", "0", "-7", "4", ("Toys", "Gifts"), "Emi"),
    line("A-3", "-0.00", "50", "1", ("Toys", "Windfalls")),
    line("A-4", "5000", "0", "24", ("Toys", "Tied A")),
    line("A-5", "5000", "1", "1", ("Toys", "Tied B")),
    line("A-6", "2000", "5", "1", ("Books", "Refunded")),
    line("A-6", "-2000", "-3", "1", ("Books", "Refunded")),
    line(
        "A-7", "9999999999.994", "-0009999999999.99", "2147483647", ("Cars", "Fleets")
    ),
    line("A-7", "9999999999.995"),
    line("A-7", "8901234567890"),
    line("A-7", "-" + "9" * 60),
    line("A-7", "0." + "0" * 60 + "1"),
    *[line("A-7", text) for text in INVALID_AMOUNTS],
    *[line("A-7", profit=text) for text in ("x", None)],
    *[
        line("A-7", quantity=text)
        for text in ("0", "-1", "2.0", "3 pcs", "2147483648", " 1", None)
    ],
    line("A-7", product=("c" * 50, " " + "s" * 50 + " "), mode="m" * 30),
    line("A-7", product=("c" * 51, "s")),
    line("A-7", mode="m" * 31),
    *[line("A-7", product=(blank, "Kites")) for blank in (None, None, "", " ")],
    line("MOVED", "70"),
    line("MOVED", "80", loaded=30),
    line("DISPLACED"),
    line("NULL-LAST"),
    line("X" * 20),
    line("X" * 21),
    line("\ttab"),
    *[line("UNKNOWN", loaded=loaded) for loaded in (1, 1, 3)],
    *[line(blank) for blank in (None, "", " ")],
    (None, None, None, None, None, None, None, load_date(7)),
]

EDGE_CASE_NUMBERS = (
    "-",
    "n/a",
    "1,200*",
    "2.5",
    "-2.5",
    " 7 ",
    "+1e2",
    ".5",
    "5.",
    "1e12",
    "nan",
    "1d",
    "0x1",
    "7\n",
    "",
)
REPORTS = [
    *[
        make_report(
            f"{2019 + n // 12}-{n % 12 + 1:02d}",
            "Seasonal",
            f"{900 + 7 * n + 60 * (n % 12 % 5):,}",
            1 + n % 9,
        )
        for n in range(55)
        if n not in (30, 47)
    ],
    *[make_report(f"2022-{n + 1}", "Doubling", trips) for n, trips in enumerate("137")],
    *[
        make_report(f"2021-{n}", "Idle", "0", vehicles_per_day="0", unique_drivers="0")
        for n in range(1, 6)
    ],
    make_report(
        "2022-09",
        "Idle",
        "0",
        vehicles_per_day="0",
        unique_vehicles="0",
        farebox_per_day="-",
    ),
    make_report("2020-01", "Sparse", "500"),
    make_report(
        "2023-06",
        "Sparse",
        "400",
        unique_drivers="-3",
        unique_vehicles="-1",
        avg_minutes_per_trip="0.5",
    ),
    make_report("2023-01", "Once", farebox_per_day="-", trips_per_day_shared="-"),
    make_report(
        "2023-1", "Once", "1000", 9, farebox_per_day="NA", trips_per_day_shared=None
    ),
    *[
        make_report("2023-01", name)
        for name in (
            "ONCE",
            " Once ",
            'Say "hi", \\ twice\nnow',
            "a\r\nb",
            "NA",
            "",
            None,
        )
    ],
    make_report("2023-02", "Revised", "10"),
    make_report("2023-02", "Revised", "20", 20, farebox_per_day="-"),
    make_report("2023-02", "Revised", "-", 20),
    make_report("2023-02", "Revised", "20", 20),
    make_report("2023-03", "Revised", "30"),
    make_report("2023-03", "Revised", "30", 30, avg_days_drivers_on_road=None),
    make_report("2023-04", "Revised", "40"),
    make_report("2023-04", "Revised", "-40", 30),
    make_report("2023-05", "No Trips", None, avg_minutes_per_trip="NULL"),
    *[
        make_report(month, "Bad Month")
        for month in (
            "2024-13",
            "2024-0",
            "Total",
            " 2024-01",
            "2024-01-01",
            "",
            None,
            None,
        )
    ],
    *[
        make_report("2018-01", f"Odd {n}", text, avg_days_vehicles_on_road=text)
        for n, text in enumerate(EDGE_CASE_NUMBERS)
    ],
    (*[None] * len(COLUMNS), load_date(1)),
]

ORDER_HEADER = "Order ID,Order Date,CustomerName,State,City"
LINE_HEADER = "Order ID,Amount,Profit,Quantity,Category,Sub-Category,PaymentMode"
REPORT_HEADER = (
    "License Class, MONTH/YEAR ,Trips Per Day,Farebox Per Day,Unique Drivers,Unique Vehicles,Vehicles Per Day,"
    "Avg Hours Per Day Per Vehicle,Avg Minutes Per Trip,Trips Per Day Shared"
)
ORDER_FILE = f'\ufeff{ORDER_HEADER}\r\n\r\nB-1,01-01-2023,"Rao, ""Asha""\r\nJr",,""\r\nB-2,short\r\n,,,,\r\n \r\n1,2,3,4,5'
REPORT_FILE = "\n".join(
    [
        f"{REPORT_HEADER},% of Trips Paid with Credit Card,Notes",
        *[
            f'"Cab, {n}",2024-{n},"1,00{n}",-,3,2,1,8.5,15,,7{n}%,x'
            for n in (1, 2, 2, 3, 4, 5)
        ],
        "Cab,Total,1,1,1,1,1,1,1,1,1,x",
        "ragged,2024-01",
    ]
)
FILES = [
    (7, "orders", "orders.csv", load_date(1), ORDER_FILE),
    (2, "orders", "orders.csv", load_date(20), ORDER_FILE),
    (3, "orders", "orders.csv", load_date(2), "\n\nORDER ID,,x,X,City\nB-3,a,b,c,d\n"),
    (
        4,
        "details",
        "lines.csv",
        load_date(2),
        f'{LINE_HEADER}\nB-1,"1,299.00",5,1,Toys,Kites,UPI\nB-1,1,2,3,4,5,6,7\n',
    ),
    (5, "details", "none.csv", load_date(2), None),
    (6, "details", "none.csv", load_date(30), None),
    (8, "details", "none.csv", load_date(9), ""),
    (9, "details", "bare.csv", load_date(9), LINE_HEADER),
    (10, "mobility", "good.csv", load_date(9), REPORT_FILE),
    (11, "mobility", "good.csv", load_date(9), REPORT_FILE),
    (
        12,
        "mobility",
        "twice.csv",
        load_date(9),
        f"{REPORT_HEADER},trips per day\nCab,2020-01,1,1,1,1,1,1,1,1,1",
    ),
    (13, "mobility", "few.csv", load_date(9), '"Month/Year",\n2020-01,1'),
    (14, "mobility", "mark.csv", load_date(9), "\ufeff\r\n"),
    (15, "mobility", "none.csv", load_date(9), None),
    (
        17,
        "orders",
        "sound.csv",
        load_date(9),
        f"{ORDER_HEADER}\nB-4,02-01-2023,Asha Rao,Goa,Panaji",
    ),
    (
        18,
        "details",
        "sound.csv",
        load_date(2),
        f"{LINE_HEADER}\nB-4,12.50,5,1,Toys,Kites,UPI",
    ),
    (16, "Orders", "other.csv", load_date(9), "a,b,c,d,e\n1,2,3,4,5"),
]

CHANGES = [
    make_order_change(1, "delete", " a-2 "),
    make_order_change(2, "delete", "A-2"),
    *[
        make_order_change(3 + n, "delete", text)
        for n, text in enumerate((None, "", "UNKNOWN"))
    ],
    make_order_change(6, "Delete", "A-3"),
    make_order_change(7, "rekey", "a-1", "OLD", hour=9),
    make_order_change(8, "rekey", "A-1", "TIED"),
    make_order_change(9, "rekey", "A-1 ", " r-1"),
    make_order_change(10, "rekey", "A-1", "A-1", hour=20),
    make_order_change(11, "rekey", "A-3", "A-4"),
    make_order_change(12, "rekey", "A-4", "WANTED"),
    make_order_change(13, "rekey", "A-5", "WANTED"),
    make_order_change(14, "rekey", "A-6", "R-6"),
    make_order_change(15, "rekey", "GHOST", "R-6"),
    make_order_change(16, "rekey", "A-7", "Y" * 21),
    make_order_change(17, "rekey", "A-7", None),
    make_order_change(18, "rekey", "LOOP-1", "LOOP-2"),
    make_order_change(19, "rekey", "LOOP-2", "LOOP-1"),
    make_order_change(20, "rekey", "INTO-LOOP", "LOOP-1"),
    *[make_order_change(30 + n, "rekey", f"C-{n}", f"C-{n + 1}") for n in range(9)],
]

SHIPMENTS = [
    (1, 1, 1, 2.0, 100.0, 0.05, "N", datetime(2020, 1, 20)),
    (1, 1, 2, 1.0, 30.0, 0.0, "R", datetime(2020, 6, 1)),
    (2, 2, 1, 3.0, 90.5, 0.1, "A", datetime(2019, 1, 1)),
    (2, 3, 2, 3.0, 0.0, 0.0, None, None),
    (3, 9, None, None, 10.0, None, "R", datetime(2020, 3, 1)),
    (4, None, 9, 1.0, 10.0, 0.0, "N", datetime(2020, 3, 1)),
]


def make_shipment(
    shipment_id,
    product=1,
    supplier=1,
    dates=(1, 9, 2, 5),
    quantity=10,
    defects=1,
    price=250,
    freight=100,
    via="Air",
):
    """Build a ``supply_shipments`` row. ``dates`` holds the order, promised, ship and delivery dates as day numbers."""
    date_values = [
        None if day_number is None else load_date(day_number) for day_number in dates
    ]
    return (
        shipment_id,
        product,
        supplier,
        via,
        via,
        *date_values,
        quantity,
        defects,
        price,
        freight,
    )


MAX_INT32 = 2**31 - 1
EDGE_CASE_DATES = [
    (1, None, 2, 5),
    (9, 1, 9, 9),
    (1, 9, 6, 5),
    (5, 9, None, 4),
    (5, 9, 1, None),
    (1, 9, None, None),
    (1, 9, None, 9),
]
SUPPLY_SHIPMENTS = [
    make_shipment(1),
    make_shipment(2, dates=(40, 45, 41, 60), quantity=30, defects=None, via=" égal "),
    make_shipment(
        3,
        product=2,
        dates=(45, 50, 46, 47),
        quantity=MAX_INT32,
        price=MAX_INT32,
        defects=-1,
        via=None,
    ),
    make_shipment(4, product=3, supplier=2, price=0, defects=9999, via="  "),
    *[
        make_shipment(10 + n, product=6, dates=dates)
        for n, dates in enumerate(EDGE_CASE_DATES)
    ],
    make_shipment(19, product=6, dates=(-200, -190, -199, -195)),
    *[
        make_shipment(20 + n, product=product)
        for n, product in enumerate([None, 99, 4])
    ],
    make_shipment(23, supplier=99),
    make_shipment(24, dates=(None, 9, 2, 5)),
    make_shipment(25, quantity=0),
    make_shipment(26, price=-1),
    make_shipment(27, freight=None),
]
SUPPLY_PRODUCTS = [
    (1, "Rope", " tools", 100, 12, 2),
    (2, " ", None, MAX_INT32, 0, 120),
    (3, None, "Tools", 0, -1, 5),
    (4, "Wax", "", None, 5, 5),
    (5, "Rope", "Toys", 10, 5, 0),
    (6, "Oil", "Toys", 240, 3, 1),
]

ROWS_BY_TABLE = {
    "stg_orders": ORDERS,
    "stg_details": LINES,
    "stg_mobility": REPORTS,
    "inbox_files": FILES,
    "order_changes": CHANGES,
    "retail_policies": [
        ("baseline", 0.0, 1.1, 0.0, 0.05, 1.0),
        ("lean", 0.3, 0.6, -0.1, 0.2, 1.4),
    ],
    "mobility_policies": [
        ("baseline", *[0.0] * 7),
        ("upheaval", 0.2, -0.3, -0.7, 0.1, 0.05, 12.0, -0.2),
    ],
    "run_factors": [
        (3, 1, 1.2, 0.9, 1.3, 1.1),
        (3, 2, None, float("nan"), 0.2, None),
        (5, 8, float("nan"), 1.1, 1.0, 0.01),
        (5, 12, -1.0, 1.0, 1.0, 1.0),
        (9, 13, 5.0, 5.0, 5.0, 5.0),
    ],
    "lineitem": SHIPMENTS,
    "orders": [
        (1, datetime(2020, 1, 1), "1-URGENT"),
        (2, datetime(2020, 1, 1), "5-LOW"),
        (3, None, None),
    ],
    "part": [(1, "bolt", 20.0), (2, "gear", 40.0), (3, None, None)],
    "supplier": [(1, "North Works"), (2, None)],
    "supply_shipments": SUPPLY_SHIPMENTS,
    "supply_products": SUPPLY_PRODUCTS,
    "supply_suppliers": [(1, " North Works "), (2, None), (3, "Idle")],
}


def _make_fields(data_type: pa.DataType, names: str | tuple[str, ...]) -> list[tuple]:
    return [
        (name, data_type)
        for name in (names.split() if isinstance(names, str) else names)
    ]


_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_LOADED_DATE_FIELDS = _make_fields(pa.date32(), "loaded_date")
_FIELDS_BY_TABLE = {
    "stg_orders": _make_fields(_TEXT, ORDER_COLUMNS) + _LOADED_DATE_FIELDS,
    "stg_details": _make_fields(_TEXT, LINE_COLUMNS) + _LOADED_DATE_FIELDS,
    "stg_mobility": _make_fields(_TEXT, COLUMNS) + _LOADED_DATE_FIELDS,
    "inbox_files": [
        ("file_id", _LONG),
        *_make_fields(_TEXT, "feed file_name"),
        *_LOADED_DATE_FIELDS,
        ("csv_text", _TEXT),
    ],
    "order_changes": [
        ("change_id", _LONG),
        *_make_fields(_TEXT, "change_type order_id new_order_id"),
        ("requested_at", _TIME),
    ],
    "retail_policies": [
        ("scenario", _TEXT),
        *_make_fields(
            _DOUBLE,
            "demand_change inventory_cover price_change return_rate replenishment_multiplier",
        ),
    ],
    "mobility_policies": [
        ("scenario", _TEXT),
        *_make_fields(
            _DOUBLE,
            "demand_change active_vehicle_change driver_supply_change trip_time_change",
        ),
        *_make_fields(
            _DOUBLE, "productivity_change shared_trip_change emission_factor_change"
        ),
    ],
    "run_factors": [
        ("run_id", _LONG),
        ("month_of_year", pa.int32()),
        *_make_fields(
            _DOUBLE, "demand_factor vehicle_factor driver_factor minutes_factor"
        ),
    ],
    "lineitem": [
        *_make_fields(_LONG, "l_orderkey l_partkey l_suppkey"),
        *_make_fields(_DOUBLE, "l_quantity l_extendedprice l_discount"),
        ("l_returnflag", _TEXT),
        ("l_shipdate", _TIME),
    ],
    "orders": [
        ("o_orderkey", _LONG),
        ("o_orderdate", _TIME),
        ("o_orderpriority", _TEXT),
    ],
    "part": [("p_partkey", _LONG), ("p_name", _TEXT), ("p_retailprice", _DOUBLE)],
    "supplier": [("s_suppkey", _LONG), ("s_name", _TEXT)],
    "supply_shipments": [
        *_make_fields(_LONG, "shipment_id product_id supplier_id"),
        *_make_fields(_TEXT, "carrier ship_mode"),
        *_make_fields(pa.date32(), "order_date promised_date ship_date delivered_date"),
        *_make_fields(
            pa.int32(), "quantity defective_units unit_price_cents freight_cents"
        ),
    ],
    "supply_products": [
        ("product_id", _LONG),
        *_make_fields(_TEXT, "product_name product_type"),
        *_make_fields(pa.int32(), "unit_cost_cents stock_units lead_time_days"),
    ],
    "supply_suppliers": [("supplier_id", _LONG), ("supplier_name", _TEXT)],
}


def add_parquet_file(folder: Path, table: str, rows: list[tuple]) -> None:
    """Append the rows to a table in a data directory as one new Parquet file."""
    schema = pa.schema(_FIELDS_BY_TABLE[table])
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def write_data_dir(folder: Path, **overrides: list[tuple]) -> str:
    """Write all test tables to a data directory. Keyword arguments override the rows of the named tables."""
    for table, rows in (ROWS_BY_TABLE | overrides).items():
        add_parquet_file(folder, table, rows)
    return str(folder)

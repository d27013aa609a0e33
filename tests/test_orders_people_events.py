import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewater.plans import events as E
from tidewater.plans import orders as O
from tidewater.plans import people as P
from tidewater.session import table

ORACLE = [
    (O.order_product_lookup, O.ORDER_PRODUCT_LOOKUP_SQL),
    (O.order_lines_unknown_products, O.ORDER_LINES_UNKNOWN_PRODUCTS_SQL),
    (O.products_never_ordered, O.PRODUCTS_NEVER_ORDERED_SQL),
    (O.order_price_vs_list, O.ORDER_PRICE_VS_LIST_SQL),
    (O.order_value_by_product, O.ORDER_VALUE_BY_PRODUCT_SQL),
    (O.order_stock_allocation, O.ORDER_STOCK_ALLOCATION_SQL),
    (P.people_invalid_birthdays, P.PEOPLE_INVALID_BIRTHDAYS_SQL),
    (P.people_birth_month_counts, P.PEOPLE_BIRTH_MONTH_COUNTS_SQL),
    (E.event_date_parsing, E.EVENT_DATE_PARSING_SQL),
    (E.event_date_rejects, E.EVENT_DATE_REJECTS_SQL),
    (E.event_counts_by_month, E.EVENT_COUNTS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_birthdays(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = P.people_birthdays(spark, data_dir)
    rows = out.collect()
    assert len({r.id for r in rows}) == len(rows)
    days = [r.birthday for r in rows]
    present = [d for d in days if d is not None]
    assert present == sorted(present, reverse=True)
    assert all(d is None for d in days[len(present):])
    assert_same_rows(out.drop("id"), data_dir, P.PEOPLE_BIRTHDAYS_WITHOUT_ID_SQL)


def test_birthday_rules(spark):
    rows = [("Zed", "1", "1", "0"), ("Zed", "1", "1", "21"), ("Zed", "01", "1", "2000"), ("Zed", "1", "1", "99"), ("Zed", "1", "1", "100"),
            ("Bad", "31", "2", "2001"), ("Bad", "x", "2", "2001"), ("Pad", " 05", "03", " 1999"),
            ("Bad", "1", "Feb", "19O5"), ("Bad", None, "1", "2000"), ("Bad", "5\n", "1", "2000")]
    df = spark.createDataFrame(rows, "name string, day string, month string, year string")
    got = [(r.name, str(r.birthday) if r.birthday else None) for r in P.with_birthday(df).collect()]
    assert [b for _, b in got] == ["2000-01-01", "1921-01-01", "2000-01-01", "1999-01-01", "0100-01-01", None, None,
                                   "1999-03-05", None, None, None]
    assert P.birthdays(df).count() == 6


def test_event_date_rules(spark):
    rows = [("1/5/2020",), ("01/5/2020",), ("1/05/2020",), ("01/05/2020",), ("3/4/21",), (" 1/5/2020",),
            ("2020-01-05",), ("13/45/2020",), ("2/30/2020",), ("1/5/2020\n",), ("",), (None,)]
    df = spark.createDataFrame([("i", r[0]) for r in rows], "ID string, EventDate string")
    got = [str(r.EventDate) if r.EventDate else None for r in E.parse_event_dates(df).collect()]
    assert got == ["2020-01-05"] * 4 + ["0021-03-04"] + [None] * 7


def test_lookup_keeps_every_line(spark, odd_dir):
    lines = table(spark, odd_dir, O.ORDER_LINES)
    looked = O.order_product_lookup(spark, odd_dir)
    assert looked.count() >= lines.count()
    matched = lines.join(table(spark, odd_dir, O.PRODUCTS).select("prod_id").distinct(), "prod_id", "left_semi")
    assert matched.count() + O.order_lines_unknown_products(spark, odd_dir).count() == lines.count()


def test_discount_rounding_made_up(spark):
    rows = [(800, 799), (3, 2), (3, 1), (0, 5), (200, 300), (7, 7)]
    df = spark.createDataFrame(rows, "list_price int, unit_price int")
    got = [r[0] for r in df.select((O.discount_hundredths(F.col("list_price"), F.col("unit_price")) / 100)
                                   .cast("double")).collect()]
    assert got == [0.13, 33.33, 66.67, None, -50.0, 0.0]


def test_stock_is_served_in_order_of_ids(spark):
    lines = [("o2", "a", 4), ("o1", "a", 3), ("o1", "a", 2), ("o10", "a", 9), ("o3", "a", -5), ("o3", "b", 1), ("o3", None, 1), ("o3", "x", 1)]
    stock = [("a", 10), ("a", 2), ("b", -1), ("c", 5)]
    got = O.stock_allocation(spark.createDataFrame(lines, "order_id string, prod_id string, qty int"),
                             spark.createDataFrame(stock, "prod_id string, qty int"))
    assert sorted(map(tuple, got.collect())) == [("o1", "a", 5, 5, 0), ("o10", "a", 9, 7, 2), ("o2", "a", 4, 0, 4), ("o3", "a", 0, 0, 0),
                                                 ("o3", "b", 1, 0, 1)]


def test_one_row_per_key_keeps_whole_rows_without_sorting(spark, odd_dir):
    products = table(spark, odd_dir, O.PRODUCTS)
    once = O.product_catalog_once(spark, odd_dir)
    assert "Sort" not in once._jdf.queryExecution().executedPlan().toString()
    rows = once.collect()
    assert len({r.prod_id for r in rows}) == len(rows) == products.select("prod_id").distinct().count() < products.count()
    assert {tuple(r) for r in rows} <= {tuple(r) for r in products.collect()}


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_order_documents_hold_every_line_once(spark, request, which):
    data_dir = request.getfixturevalue(which)
    catalog = {}
    for p in table(spark, data_dir, O.PRODUCTS).collect():
        catalog[p.prod_id] = min(catalog.get(p.prod_id, (1, "")), (-p.list_price, p.prod_name))
    want = {}
    for r in table(spark, data_dir, O.ORDER_LINES).collect():
        price, name = catalog.get(r.prod_id, (None, None))
        want.setdefault(r.order_id, []).append((r.prod_id, name, None if price is None else -price, r.unit_price, r.qty))
    documents = O.order_documents(spark, data_dir)
    assert [t for _, t in documents.dtypes] == ["string", "array<struct<prod_id:string,prod_name:string,list_price:int,unit_price:int,qty:int>>", "bigint"]
    got = {r.order_id: (list(map(tuple, r.lines)), r.total) for r in documents.collect()}
    assert got == {o: (sorted(lines, key=lambda x: (x[0] is not None, x[0] or "", x[3], x[4])), sum(x[3] * x[4] for x in lines))
                   for o, lines in want.items()}


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def name_pairs(names):
    rows = {}
    for name in names:
        if name is not None:
            clean = name.strip(" ").lower()
            rows[clean] = rows.get(clean, 0) + 1
    return sorted((a, b, rows[a], rows[b]) for a in rows for b in rows if a < b and one_edit_apart(a, b))


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_name_variants_match_all_pairs(spark, request, which):
    people = table(spark, request.getfixturevalue(which), P.PEOPLE)
    assert sorted(map(tuple, P.name_variants(people).collect())) == name_pairs(r.name for r in people.collect())


def test_name_variants_of_odd_names(spark):
    names = ["", " ", "a", "b ", "B", "aa", "aaa", "ba", "ab", "\u00e9a", "ea", "x\U0001f600y", "xy", "x\U0001f601y", "yx", "\ta", None, "z" * 300, "z" * 299]
    got = P.name_variants(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert sorted(map(tuple, got)) == name_pairs(names)

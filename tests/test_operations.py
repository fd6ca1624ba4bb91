"""Reports on operations: hand-made rows with known answers, and plain Python
versions over a whole small data set.  All rows written here are made up."""

import datetime
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

from marketlens import schemas
from marketlens.plans import cleaning, operations
from marketlens.plans.trusted import KEYS, judge_keys
from marketlens.sources.marketplace import read_items, read_orders, read_products, read_table
from tests.builders import item, items_df, order, orders_df, product, products_df, seller, sellers_df


def at(day, hour=12, month=5):
    return datetime.datetime(2018, month, day, hour)


def test_peak_of_orders_that_touch_is_one(spark):
    orders = orders_df(spark, [order("a", purchase=at(1), carrier=at(3)), order("b", purchase=at(3), carrier=at(5)),
                               order("c", purchase=at(4), carrier=at(4)), order(None, purchase=at(1), carrier=at(9))])
    items = items_df(spark, [item("a"), item("a", pos=2), item("b"), item("c"), item(None), item("a", seller_id=None)])
    assert [tuple(r) for r in operations.seller_peak_open_orders(orders, items).collect()] == [("s1", 1, at(1))]


def test_peaks_match_a_plain_sweep(spark, sf001):
    orders, items = read_orders(spark, sf001), read_items(spark, sf001)
    spans = defaultdict(lambda: ([], []))
    for r in orders.where("order_id IS NOT NULL").collect():
        spans[r.order_id][0].append(r.order_purchase_timestamp)
        spans[r.order_id][1].append(r.order_delivered_carrier_date)
    sellers = defaultdict(set)
    for r in items.where("order_id IS NOT NULL AND seller_id IS NOT NULL").collect():
        if r.order_id in spans:
            start, end = ([t for t in side if t] for side in spans[r.order_id])
            if start and end and max(end) > min(start):
                sellers[r.seller_id].add((r.order_id, min(start), max(end)))
    wanted = {}
    for name, orders_ in sellers.items():
        changes = Counter()
        for _, start, end in orders_:
            changes[start] += 1
            changes[end] -= 1
        open_, best = 0, (0, None)
        for moment in sorted(changes):
            open_ += changes[moment]
            best = (open_, moment) if open_ > best[0] else best
        wanted[name] = best
    got = {r.seller_id: (r.peak_open_orders, r.first_peak_at) for r in operations.seller_peak_open_orders(orders, items).collect()}
    assert got == wanted and len(got) > 20


def test_repurchase_counts_those_still_watched(spark):
    rows = [order("a1", "a", purchase=at(1)), order("a2", "a", purchase=at(3)), order("b1", "b", purchase=at(1)),
            order("b2", "b", purchase=at(6)), order("c1", "c", purchase=at(3)), order("c1", "c", purchase=at(3)), order("d", None, purchase=at(20))]
    curve = operations.customer_repurchase_curve(orders_df(spark, rows)).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.returned, round(r.repurchase_share, 4)) for r in curve] == [(2, 3, 1, 0.3333), (5, 1, 1, 1.0)]


def test_same_day_return_is_after_no_days(spark):
    rows = [order("a1", "a", purchase=at(1, 8)), order("a2", "a", purchase=at(1, 9)), order("b", "b", purchase=at(2))]
    curve = operations.customer_repurchase_curve(orders_df(spark, rows)).collect()
    assert [(r.days, r.at_risk, r.returned, r.repurchase_share) for r in curve] == [(0, 2, 1, 0.5)]


def test_backlog_follows_an_order(spark):
    rows = [order("a", purchase=at(1), approved=at(2), carrier=at(2), delivered=at(4)),
            order("b", status="canceled", purchase=at(1), approved=None, carrier=None, delivered=None),
            order("c", status=None, purchase=at(5), approved=None, carrier=None, delivered=None)]
    got = [tuple(r)[1:] for r in operations.fulfilment_backlog(orders_df(spark, rows)).orderBy("day").collect()]
    assert got == [(1, 0, 0), (0, 0, 1), (0, 0, 1), (0, 0, 0), (1, 0, 0)]
    assert operations.fulfilment_backlog(orders_df(spark, [])).count() == 0


def test_backlog_matches_a_day_by_day_count(spark, sf0001):
    judged = judge_keys(cleaning.clean_orders(read_orders(spark, sf0001)), KEYS[schemas.ORDERS], schemas.MILESTONES).where("outcome = 'trusted'")
    rows = [r for r in judged.collect() if r.order_purchase_timestamp and r.order_status not in ("canceled", "unavailable", "ambiguous")]
    day = min(r.order_purchase_timestamp for r in rows).date()
    last, wanted = max(r.order_purchase_timestamp for r in rows).date(), []
    while day <= last:
        midnight = datetime.datetime.combine(day + datetime.timedelta(1), datetime.time())
        counts = Counter()
        for r in rows:
            past = lambda t: t is not None and t < midnight
            if past(r.order_purchase_timestamp) and not past(r.order_delivered_customer_date):
                counts["d" if past(r.order_delivered_carrier_date) else "h" if past(r.order_approved_at) else "a"] += 1
        wanted.append((day, counts["a"], counts["h"], counts["d"]))
        day += datetime.timedelta(1)
    assert [tuple(r) for r in operations.fulfilment_backlog(judged).orderBy("day").collect()] == wanted


def revenue_by_hand(spark, data_dir):
    """Unusual days of each category, from plain loops over exact fractions."""
    days = defaultdict(list)
    for r in cleaning.clean_orders(read_orders(spark, data_dir)).where("order_id IS NOT NULL").collect():
        if r.order_purchase_timestamp:
            days[r.order_id].append(r.order_purchase_timestamp.date())
    categories = defaultdict(list)
    for r in cleaning.clean_categories(read_products(spark, data_dir)).collect():
        categories[r.product_id].append(r.product_category_name)
    revenue = defaultdict(Fraction)
    for r in read_items(spark, data_dir).where("order_id IS NOT NULL AND product_id IS NOT NULL").collect():
        for day in days.get(r.order_id, []):
            for category in categories.get(r.product_id, []):
                revenue[category, day] += Fraction(r.price or Decimal(0))
    found = set()
    for category in {c for c, _ in revenue}:
        mine = [d for c, d in revenue if c == category]
        judged, week = {}, datetime.timedelta(7)
        for i in range(56, (max(mine) - min(mine)).days + 1):
            day = min(mine) + datetime.timedelta(i)
            past = sorted(revenue.get((category, day - k * week), Fraction(0)) for k in range(1, 9))
            judged[day] = revenue.get((category, day), Fraction(0)) - (past[3] + past[4]) / 2
        if not judged:
            continue
        values = sorted(judged.values())

        def quartile(q):
            place = Fraction(q, 4) * (len(values) - 1)
            low = int(place)
            return values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low])

        q1, q3 = quartile(1), quartile(3)
        if q1 < q3:
            fence = (q3 - q1) * Fraction(3, 2)
            found |= {(category, day, float(d)) for day, d in judged.items() if d < q1 - fence or d > q3 + fence}
    return found


def test_anomalies_match_plain_loops(spark, sf001):
    got = operations.revenue_anomalies(cleaning.clean_orders(read_orders(spark, sf001)), read_items(spark, sf001),
                                       cleaning.clean_categories(read_products(spark, sf001))).collect()
    assert {(r.product_category_name, r.day, r.deviation) for r in got} == revenue_by_hand(spark, sf001)
    assert len(got) > 10 and all(abs(r.revenue - r.expected - r.deviation) < 1e-6 for r in got)


def test_cleaning_changes_lists_values(spark):
    raw = {schemas.ORDERS: orders_df(spark, [order("a", approved=None), order("b")]),
           schemas.PRODUCTS: products_df(spark, [product("p", category=" "), product("q", weight=None), product("r", weight=7)]),
           schemas.SELLERS: sellers_df(spark, [seller("s", city="Curitiba"), seller("t", city="Curitiba"), seller("u", city="sp")])}
    got = {tuple(r) for r in operations.cleaning_changes(raw).collect()}
    assert {g for g in got if g[0] != schemas.PRODUCTS} == {
        (schemas.ORDERS, "order_status", "delivered", "ambiguous", 1), (schemas.SELLERS, "seller_city", "Curitiba", "curitiba", 2),
        (schemas.SELLERS, "seller_city", "sp", None, 1)}
    assert (schemas.PRODUCTS, "product_category_name", " ", "unknown", 1) in got
    assert any(g[1:3] == ("product_weight_g", None) for g in got)


def test_customers_are_counted_with_every_subtotal(spark, sf001, scratch_dir):
    clean, items = cleaning.clean_orders(read_orders(spark, sf001)), read_items(spark, sf001)
    products, customers = cleaning.clean_categories(read_products(spark, sf001)), read_table(spark, sf001, schemas.CUSTOMERS)
    sketches = operations.publish_sketches(operations.customer_sketches(clean, items, products, customers), f"{scratch_dir}/sketches")
    got = {tuple(r)[:6]: r.customers for r in operations.distinct_customers_cube(sketches).collect()}

    states, categories, bought = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in customers.where("customer_id IS NOT NULL").collect():
        states[r.customer_id].add(r.customer_state)
    for r in products.where("product_id IS NOT NULL").collect():
        categories[r.product_id].add(r.product_category_name)
    for r in items.collect():
        bought[r.order_id] |= categories.get(r.product_id, set())
    wanted = defaultdict(set)
    for r in clean.where("order_id IS NOT NULL AND customer_id IS NOT NULL").collect():
        month = r.order_purchase_timestamp.date().replace(day=1) if r.order_purchase_timestamp else None
        for category in bought.get(r.order_id, set()):
            for state in states.get(r.customer_id, {None}):
                for k in range(8):
                    by = bool(k & 1), bool(k & 2), bool(k & 4)
                    wanted[*by, *(v if b else None for b, v in zip(by, (state, category, month), strict=True))].add(r.customer_id)
    assert got.keys() == wanted.keys()
    assert all(abs(got[k] - len(v)) <= max(2, 0.05 * len(v)) for k, v in wanted.items())


def test_new_months_leave_other_sketches_alone(spark, scratch_dir):
    def sketches(day, month):
        name = f"o{month}"
        return operations.customer_sketches(
            orders_df(spark, [order(name, f"c{month}", purchase=at(day, month=month))]), items_df(spark, [item(name)]), products_df(spark, [product()]),
            spark.createDataFrame([], schemas.SCHEMAS[schemas.CUSTOMERS]))

    folder = f"{scratch_dir}/sketches"
    operations.publish_sketches(sketches(1, 4), folder)
    both = operations.publish_sketches(sketches(2, 5), folder)
    total = operations.distinct_customers_cube(both).where("NOT by_state AND NOT by_category AND NOT by_month").collect()
    assert [r.customers for r in total] == [2]


def test_reports_do_not_depend_on_the_time_zone(spark, sf0001):
    jobs = (operations.fulfilment_backlog_job, operations.seller_peak_open_orders_job, operations.revenue_anomalies_job)
    before = spark.conf.get("spark.sql.session.timeZone")
    here = [Counter(map(tuple, job(spark, sf0001).collect())) for job in jobs]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert [Counter(map(tuple, job(spark, sf0001).collect())) for job in jobs] == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

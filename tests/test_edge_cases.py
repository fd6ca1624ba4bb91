"""Boundary cases and quirks of the queries, on small hand-made tables."""

import datetime
from decimal import Decimal

import pytest

from marketlens.plans import cleaning, explore, lifecycle, quality, reports, similarity, spending
from tests.builders import item, items_df, order, orders_df, product, products_df, seller, sellers_df

# Seller cities as typed (made up for the test), and what the ordered city
# rules must turn each into.
CITY_CASES = [
    ("sao paulo", "sao paulo"),
    ("são paulo", "são paulo"),
    (" Sao Paulo ", "sao paulo"),
    ("sao  paulo", "sao paulo"),
    ("sao paulo - sp", "sao paulo"),
    ("sao paulo sp", "sao paulo"),
    ("sao paulo / sao paulo", "sao paulo"),
    ("sp", None),
    ("04482255", None),
    ("rio de janeiro rio de janeiro", "rio de janeiro"),
    ("santa barbara d oeste", "santa barbara d'oeste"),
    ("santa barbara d´oeste", "santa barbara d'oeste"),
    ("sao paluo", "sao paluo"),
    ("sp / sp", "sp"),
    ("rio de janeiro", "rio de janeiro"),
    ("santa fe", "santa"),
    ("curitiba/", "curitiba"),
    ("CURITIBA/PR", "curitiba"),
    ("", ""),
    (None, None),
    ("it", "it"),
    ("itu", "itu"),
    (" Sao Paulo - SP", "sao paulo"),
    ("sao\tpaulo\t", "sao paulo"),
    ("sao paulo", "sao paulo"),
]


def test_city_rules(spark):
    rows = [seller(f"s{i}", city=c) for i, (c, _) in enumerate(CITY_CASES)]
    out = cleaning.clean_sellers(sellers_df(spark, rows)).orderBy("seller_id").collect()
    got = {r.seller_id: r.seller_city for r in out}
    for i, (raw, want) in enumerate(CITY_CASES):
        assert got[f"s{i}"] == want, (raw, got[f"s{i}"], want)


def test_city_placeholders_counted_midway(spark):
    rows = [seller("a", city="sp"), seller("b", city="SP "), seller("c", city="sp /"),
            seller("d", city="sp/"), seller("e", city="sao paulo")]
    got = {r.seller_city: r.total_sellers
           for r in cleaning.city_placeholder_counts(sellers_df(spark, rows)).collect()}
    # 'sp/' loses its slash before the count; 'sp /' keeps a space and ends as 'sp '.
    assert got == {"sp": 3}


PAIRS = [
    ("sao paulo", "Sao Paulo", 1.0),
    ("sao paulo", "sao paulo sp", 0.83),
    ("sao paulo", "são paulo", 0.54),
    ("sao paulo", "sao paluo", 0.43),
    ("it", "itu", 0.4),
    ("word", "two words", None),
    ("santos", "santo andre", None),
]


@pytest.mark.parametrize("a,b,score", PAIRS)
def test_trigram_pairs(spark, a, b, score):
    df = sellers_df(spark, [seller("1", city=a, state="SP"), seller("2", city=b, state="SP")])
    out = similarity.similar_city_pairs(df).collect()
    if score is None:
        assert out == []
    else:
        lo, hi = sorted([a, b])
        assert [(r.city_1, r.city_2, r.sim_score) for r in out] == [(lo, hi, score)]


def test_pairs_need_same_state_and_report_once(spark):
    df = sellers_df(spark, [
        seller("1", city="sao paulo", state="SP"), seller("2", city="sao paluo", state="RJ"),
        seller("3", city="itu", state="SP"), seller("4", city="it", state="SP"),
        seller("5", city="itu", state="MG"), seller("6", city="it", state="MG"),
        seller("7", city="it", state=None), seller("8", city="itu", state=None),
    ])
    out = [(r.city_1, r.city_2) for r in similarity.similar_city_pairs(df).collect()]
    assert out == [("it", "itu")]


def test_spelling_clusters_follow_chains(spark):
    cities = ["barra alegre", "barra alegra", "barra alegrb", "zzz"]
    df = sellers_df(spark, [seller(str(i), city=c, state="SP") for i, c in enumerate(cities)]
                    + [seller("x", city="barra alegrb", state="RJ")])
    out = {r.seller_city: (r.cluster_city, r.cluster_size)
           for r in similarity.city_spelling_clusters(df).collect()}
    assert out == {c: ("barra alegra", 3) for c in cities[:3]}


def test_imputation_uses_medians_of_the_table(spark):
    rows = [product("a", weight=100, length=10, height=2, width=5),
            product("b", weight=200, length=11, height=3, width=6),
            product("c", weight=None, length=30, height=4, width=7),
            product("d", weight=400, length=20, height=1, width=8)]
    out = {r.product_id: (r.product_weight_g, r.product_length_cm, r.product_height_cm, r.product_width_cm)
           for r in cleaning.impute_product_dimensions(products_df(spark, rows)).collect()}
    # Medians 200, 15.5, 2.5, 6.5 round half to even to 200, 16, 2, 6.
    assert out["c"] == (200, 16, 2, 6)
    assert out["a"] == (100, 10, 2, 5)


def test_category_cleaning(spark):
    rows = [product("a", category=""), product("b", category="  "), product("c", category=None),
            product("d", category="\t"), product("e", category=" Cama "), product("f", category="unknown")]
    out = {r.product_id: r.product_category_name for r in
           cleaning.fill_unknown_category(cleaning.blank_category_to_null(products_df(spark, rows))).collect()}
    assert out == {"a": "unknown", "b": "unknown", "c": "unknown", "d": "\t", "e": " Cama ", "f": "unknown"}


def _spending_tables(spark, amounts):
    orders = orders_df(spark, [order(f"o{i}", f"c{i}") for i in range(len(amounts))])
    items = items_df(spark, [item(f"o{i}", price=a) for i, a in enumerate(amounts)])
    return orders, items


def test_spending_quartiles_and_segments(spark):
    orders, items = _spending_tables(spark, ["10", "20", "30", "40", "50"])
    q = spending.customer_spending_quartiles(orders, items).first()
    assert (q.q1, q.median, q.q3) == (20.0, 30.0, 40.0)
    seg = {r.customer_segment: r.total_customers
           for r in spending.customer_spending_segments(orders, items).collect()}
    assert seg == {"low": 1, "medium": 2, "High": 2}


def test_spending_stats_half_cent_median(spark):
    orders, items = _spending_tables(spark, ["1.00", "1.01"])
    s = spending.customer_spending_stats(orders, items).first()
    assert s.median == 1.01 and s.total_customer == 2
    orders, items = _spending_tables(spark, ["5.00"])
    assert spending.customer_spending_stats(orders, items).first().stddev is None


def test_price_fences(spark):
    items = items_df(spark, [item(f"o{i}", price=p) for i, p in enumerate(["1", "2", "3", "4", "7"])])
    assert quality.price_outlier_items(items).count() == 0
    items = items_df(spark, [item(f"o{i}", price=p) for i, p in enumerate(["1", "2", "3", "4", "7.01"])])
    assert [r.price for r in quality.price_outlier_items(items).collect()] == [Decimal("7.01")]


def test_mean_comparisons(spark):
    items = items_df(spark, [item(f"o{i}", price=p) for i, p in enumerate(["10", "20", "30"])] + [item("n", price=None)])
    assert [float(r.price) for r in explore.items_above_avg_price(items).collect()] == [30.0]
    labels = {(r.order_id): r.price_category for r in explore.item_price_category(items).collect()}
    assert labels == {"o0": "Low Price", "o1": "High Price", "o2": "High Price", "n": "Low Price"}


def test_global_rank_ties_and_nulls(spark):
    items = items_df(spark, [item("a", price=None), item("b", price="30"), item("c", price="30"),
                             item("d", price="10")])
    got = sorted((r.price_rank, None if r.price is None else float(r.price))
                 for r in explore.item_price_rank(items).collect())
    assert got == [(1, None), (2, 30.0), (2, 30.0), (4, 10.0)]


def test_top_seller_ties(spark):
    items = items_df(spark, [item(seller_id="s1", price="5"), item(seller_id="s2", price="5"),
                             item(seller_id="s3", price="1")])
    sellers = sellers_df(spark, [seller("s1"), seller("s2"), seller("s3")])
    got = sorted(r.seller_id for r in explore.top_seller_per_state(items, sellers).collect())
    assert got == ["s1", "s2"]


def test_monthly_lag_skips_months_without_sales(spark):
    jan, mar = datetime.datetime(2018, 1, 5), datetime.datetime(2018, 3, 5)
    orders = orders_df(spark, [order("a", purchase=jan), order("b", purchase=mar)])
    items = items_df(spark, [item("a", price="10"), item("b", price="20")])
    got = {r.month: r.previous_month for r in explore.monthly_revenue_lag(orders, items).collect()}
    assert got == {"2018-01": None, "2018-03": 10.0}


def test_order_size_segments(spark):
    rows = []
    for n, oid in zip([1, 2, 3, 4, 5, 6], "abcdef"):
        rows += [item(oid, pos=i + 1) for i in range(n)]
    got = {r.segment: r.total_orders for r in explore.order_size_segments(items_df(spark, rows)).collect()}
    assert got == {"Single Item": 1, "Small Order": 2, "Medium Order": 2, "Large Order": 1}


def test_delivery_on_the_promised_day(spark):
    est = datetime.datetime(2018, 2, 1)
    delivered = datetime.datetime(2018, 2, 1, 9, 0)
    orders = orders_df(spark, [order("a", delivered=delivered, estimated=est)])
    assert explore.avg_delivery_delay_interval(orders).first().avg_delay == 32400.0
    clean = cleaning.clean_orders(orders)
    assert [tuple(r) for r in reports.on_time_vs_late(clean).collect()] == [("Late", 1)]
    assert reports.avg_delay_days(clean).first().avg_delay_days == 0.0


def test_ambiguous_orders_leave_completed_reports(spark):
    p = datetime.datetime(2018, 2, 1)
    carrier = datetime.datetime(2018, 2, 3, 8)
    orders = orders_df(spark, [order("a", approved=None, purchase=p, carrier=carrier),
                               order("b", status="Delivered", approved=None)])
    clean = cleaning.clean_orders(orders)
    assert {r.order_id: r.order_status for r in clean.collect()} == {"a": "ambiguous", "b": "Delivered"}
    assert reports.on_time_vs_late(clean).count() == 0
    assert reports.avg_shipping_prep_days(clean).first().avg_shipping_prep_days == 1.0


def test_duplicate_keys_count_keys_not_rows(spark):
    orders = orders_df(spark, [order(k) for k in ["a", "a", "a", "b", None, None]])
    items = items_df(spark, [item(k) for k in ["a", "a", "a", "b"]])
    products = products_df(spark, [product(k) for k in ["a", "a", "a", "b"]])
    sellers = sellers_df(spark, [seller(k) for k in ["a", "a", "a", "b"]])
    row = quality.duplicate_key_counts({"shop_orders": orders, "order_items": items,
                                        "products": products, "sellers": sellers}).first()
    assert tuple(row) == (2, 1, 1, 1)


def test_null_ids_in_validation_and_delete(spark, scratch_dir):
    orders = orders_df(spark, [order(None), order("1"), order("2")])
    items = items_df(spark, [item("2", product_id=None), item("2", product_id="ghost")])
    products = products_df(spark, [product("p1")])
    sellers = sellers_df(spark, [seller("s1")])
    v = {r.column_name: r.violations for r in lifecycle.validate_constraints(
        {"shop_orders": orders, "order_items": items, "products": products, "sellers": sellers}).collect()}
    assert v == {"shop_orders.order_id": 1, "order_items.order_id": 0,
                 "order_items.product_id": 1, "order_items.seller_id": 0}
    assert explore.items_with_category(items, products).count() == 2
    from marketlens.operators.relations import orphans
    assert orphans(items, "product_id", products).count() == 2
    from marketlens.operators.mutations import delete_where
    kept = [r.order_id for r in delete_where(orders, lifecycle.is_order("1")).collect()]
    assert sorted(kept, key=str) == sorted([None, "2"], key=str)


def test_freight_ratio_skips_zero_price(spark):
    items = items_df(spark, [item(freight="5", price="10"), item(freight="10", price="100"),
                             item(freight="3", price="0")])
    assert reports.avg_freight_ratio(items).first().avg_freight_ratio == 0.3


def test_union_collapses_identical_rows(spark):
    p = product("a", category="moveis_decoracao", length=2, height=3, width=4)
    out = explore.category_volume_union(products_df(spark, [p, p])).collect()
    assert [(r.product_id, r.volume) for r in out] == [("a", 24)]


def test_strict_validation_fails(spark):
    orders = orders_df(spark, [order(None)])
    empty_items = items_df(spark, [])
    with pytest.raises(lifecycle.ConstraintViolation):
        lifecycle.validate_constraints({"shop_orders": orders, "order_items": empty_items,
                                        "products": products_df(spark, []),
                                        "sellers": sellers_df(spark, [])}, strict=True)


def test_require_not_null_counts_every_column_in_one_pass(spark):
    orders = orders_df(spark, [order(None, customer_id=None), order("o2", customer_id=None), order("o3")])
    out = {r.column_name: r.violations
           for r in lifecycle.require_not_null(orders, ["order_id", "customer_id"], "shop_orders").collect()}
    assert out == {"shop_orders.order_id": 1, "shop_orders.customer_id": 2}
    with pytest.raises(lifecycle.ConstraintViolation):
        lifecycle.require_not_null(orders, ["order_id"], "shop_orders", strict=True)


def test_require_foreign_keys_lets_null_keys_pass(spark):
    orders = orders_df(spark, [order("o1")])
    items = items_df(spark, [item("o1"), item(None), item("missing"), item("missing", pos=2)])
    out = lifecycle.require_foreign_keys(items, {"order_id": orders}, "order_items").collect()
    assert [(r.column_name, r.violations) for r in out] == [("order_items.order_id", 2)]
    ok = lifecycle.require_foreign_keys(items_df(spark, [item("o1"), item(None)]), {"order_id": orders},
                                        "order_items", strict=True)
    assert ok.first().violations == 0

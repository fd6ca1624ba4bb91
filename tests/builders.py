"""Small hand-made tables for edge-case tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

from marketlens import schemas

T0 = datetime.datetime(2018, 1, 10, 12, 0, 0)


def order(order_id="o1", customer_id="c1", status="delivered", purchase=T0,
          approved=T0, carrier=T0, delivered=T0, estimated=T0):
    return (order_id, customer_id, status, purchase, approved, carrier, delivered, estimated)


def item(order_id="o1", pos=1, product_id="p1", seller_id="s1", price="10.00", freight="1.00",
         limit=T0):
    p = None if price is None else Decimal(price)
    f = None if freight is None else Decimal(freight)
    return (order_id, pos, product_id, seller_id, limit, p, f)


def product(product_id="p1", category="cat", name=10, desc=100, photos=1, weight=100,
            length=10, height=10, width=10):
    return (product_id, category, name, desc, photos, weight, length, height, width)


def seller(seller_id="s1", zip_code="01000", city="sao paulo", state="SP"):
    return (seller_id, zip_code, city, state)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS_SCHEMA)


def items_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_ITEMS_SCHEMA)


def products_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCTS_SCHEMA)


def sellers_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SELLERS_SCHEMA)

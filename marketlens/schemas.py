"""Declared schemas of the marketplace tables: the four that are audited and
cleaned, and the customers and payments that some reports add.

Every field is nullable: the audits must be able to read bad rows.  Money is
decimal(12,2) so that sums are exact and independent of partition order;
timestamps carry no zone.
"""

from pyspark.sql import types as T

ORDERS = "shop_orders"
ORDER_ITEMS = "order_items"
PRODUCTS = "products"
SELLERS = "sellers"

CUSTOMERS = "customers"
PAYMENTS = "order_payments"

TABLE_NAMES = (ORDERS, ORDER_ITEMS, PRODUCTS, SELLERS)

MONEY = T.DecimalType(12, 2)

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
    T.StructField("order_approved_at", T.TimestampNTZType()),
    T.StructField("order_delivered_carrier_date", T.TimestampNTZType()),
    T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
    T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
])

ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.TimestampNTZType()),
    T.StructField("price", MONEY),
    T.StructField("freight_value", MONEY),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_name_lenght", T.IntegerType()),
    T.StructField("product_description_lenght", T.IntegerType()),
    T.StructField("product_photos_qty", T.IntegerType()),
    T.StructField("product_weight_g", T.IntegerType()),
    T.StructField("product_length_cm", T.IntegerType()),
    T.StructField("product_height_cm", T.IntegerType()),
    T.StructField("product_width_cm", T.IntegerType()),
])

SELLERS_SCHEMA = T.StructType([
    T.StructField("seller_id", T.StringType()),
    T.StructField("seller_zip_code_prefix", T.StringType()),
    T.StructField("seller_city", T.StringType()),
    T.StructField("seller_state", T.StringType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_sequential", T.LongType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", MONEY),
])

SCHEMAS = {
    ORDERS: ORDERS_SCHEMA,
    ORDER_ITEMS: ORDER_ITEMS_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    SELLERS: SELLERS_SCHEMA,
    CUSTOMERS: CUSTOMERS_SCHEMA,
    PAYMENTS: PAYMENTS_SCHEMA,
}

ORDER_COLUMNS = ORDERS_SCHEMA.fieldNames()
ITEM_COLUMNS = ORDER_ITEMS_SCHEMA.fieldNames()
PRODUCT_COLUMNS = PRODUCTS_SCHEMA.fieldNames()
SELLER_COLUMNS = SELLERS_SCHEMA.fieldNames()

# The four product measures, in table order.
MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")

# The three order milestones whose absence makes a delivered order ambiguous.
MILESTONES = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")

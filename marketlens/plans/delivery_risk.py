"""How likely each order is to arrive late, predicted when it is purchased.

A logistic regression learns from completed orders that were purchased and delivered
before a cutoff.  It sees only what is known at purchase: the promised days, the time
the seller has, the basket's size, value and weight, the route, the category and the
seller.  The promised days enter as a piecewise linear curve, since their effect is
strongest where the promise is tight.  Names of routes, categories and sellers are hashed, so
their number does not bound the input, and a penalty keeps rare ones near the average.

Missing values count as 0 or as a name of their own.  Without orders to learn from,
every order gets a probability of one half.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.expressions import day_diff
from marketlens.operators.relations import left_join_nullable, single_values
from marketlens.plans.cleaning import clean_orders
from marketlens.plans.reports import completed_orders, on_time
from marketlens.sources.marketplace import Marketplace, read_marketplace, read_table
from marketlens.sources.run_tables import RunTables
from marketlens.sources.workspace import fresh_folder

CUTOFF = datetime.datetime(2018, 7, 1)

#: Days between the knots of the curve over the promised days, and its last knot.
KNOT_DAYS, LAST_KNOT = 5, 60
NAMES = ["route", "category", "seller_id"]
LEAST = 1e-6

#: Of an order row, what is known at purchase.
PURCHASE = ("order_id", "customer_id", "order_purchase_timestamp AS purchased_at", "order_estimated_delivery_date AS promised_at")


def baskets(tables: Marketplace) -> DataFrame:
    """What the items of each order tell.  Of several sellers or categories the first by name counts."""
    products = tables.products.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.min("product_category_name").alias("category"), F.max("product_weight_g").alias("weight"))
    items = left_join_nullable(tables.items.where("order_id IS NOT NULL"), products, "product_id")
    orders = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.sum("weight").alias("weight"), F.min("category").alias("category"), F.min("seller_id").alias("seller_id"),
        F.min("shipping_limit_date").alias("ship_by"))
    return left_join_nullable(orders, single_values(tables.sellers, "seller_id", "seller_state"), "seller_id")


def purchase_features(purchases: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``purchases`` (order_id, customer_id, purchased_at, promised_at, ...) with ``known``, a vector
    of numbers, and the names.  ``orders`` comes from :func:`baskets`."""
    rows = left_join_nullable(purchases, single_values(customers, "customer_id", "customer_state"), "customer_id")
    rows = left_join_nullable(rows, orders, "order_id")
    days = day_diff("promised_at", "purchased_at")
    promised = F.least(F.greatest(F.coalesce(days, F.lit(0)), F.lit(0)), F.lit(LAST_KNOT))
    curve = [F.greatest(1.0 - F.abs(promised - knot) / KNOT_DAYS, F.lit(0.0)) for knot in range(0, LAST_KNOT + 1, KNOT_DAYS)]
    sizes = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) / 5 for c in ("items", "price", "freight", "weight")]
    to_ship = F.least(F.greatest(F.coalesce(day_diff("ship_by", "purchased_at"), F.lit(0)), F.lit(0)), F.lit(30)) / 10.0
    flags = [days.isNull().cast("double"), F.coalesce(days < 0, F.lit(False)).cast("double")]
    route = F.concat_ws(">", F.coalesce("seller_state", F.lit("?")), F.coalesce("customer_state", F.lit("?")))
    return rows.select(*purchases.columns, array_to_vector(F.array(*curve, *sizes, to_ship, *flags)).alias("known"), route.alias("route"),
                       F.coalesce("category", F.lit("?")).alias("category"), F.coalesce("seller_id", F.lit("?")).alias("seller_id"))


def learn(examples: DataFrame, name_slots: int = 1 << 12, penalty: float = 0.01) -> PipelineModel:
    """A model of ``late`` (0 or 1) from the features of completed orders."""
    # Two examples of almost no weight, one late and one not, let it learn from any table.
    width = LAST_KNOT // KNOT_DAYS + 8
    any_order = examples.sparkSession.range(2).select(
        F.col("id").cast("double").alias("late"), F.lit(1e-3).alias("weight"),
        array_to_vector(F.array_repeat(F.lit(0.0), width)).alias("known"), *[F.lit("?").alias(n) for n in NAMES])
    rows = examples.select("late", F.lit(1.0).alias("weight"), "known", *NAMES).unionByName(any_order)
    return Pipeline(stages=[
        FeatureHasher(inputCols=NAMES, outputCol="names", numFeatures=name_slots),
        VectorAssembler(inputCols=["known", "names"], outputCol="features"),
        LogisticRegression(labelCol="late", weightCol="weight", regParam=penalty, maxIter=50),
    ]).fit(rows)


def late_probabilities(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(order_id, late_probability), strictly between 0 and 1."""
    probability = vector_to_array("probability")[1]
    return model.transform(features).select(
        "order_id", F.least(F.greatest(probability, F.lit(LEAST)), F.lit(1 - LEAST)).alias("late_probability"))


def prediction_quality(predicted: DataFrame, completed: DataFrame, late_share: float) -> DataFrame:
    """Mean log loss over ``completed`` orders, and that of giving each the ``late_share``."""
    share = min(max(late_share, LEAST), 1 - LEAST)
    loss = lambda p: F.avg(-F.log(F.when(on_time(), 1 - p).otherwise(p)))
    return completed.join(predicted, "order_id").agg(
        F.count(F.lit(1)).alias("orders"), loss(F.col("late_probability")).alias("log_loss"), loss(F.lit(share)).alias("plain_log_loss"))


def publish_delivery_risk(tables: Marketplace, customers: DataFrame, store: RunTables, cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """Learn from before the cutoff and score the orders purchased since.

    Publishes ``late_delivery_risk`` and ``late_delivery_quality``, and saves the model under
    ``<store.root>/model-<time>``, from where ``PipelineModel.load`` reads it to score new orders."""
    clean, since, orders = clean_orders(tables.orders), F.lit(cutoff).cast("timestamp_ntz"), baskets(tables)
    done = completed_orders(clean)
    past = done.where((F.col("order_purchase_timestamp") < since) & (F.col("order_delivered_customer_date") < since))
    examples = past.withColumn("late", (~on_time()).cast("double")).selectExpr(*PURCHASE, "late")
    # Repeated rows of an order are one purchase.
    new = clean.where(F.col("order_id").isNotNull() & (F.col("order_purchase_timestamp") >= since))
    purchases = new.selectExpr(*PURCHASE).groupBy("order_id").agg(
        *[F.min(c).alias(c) for c in ("customer_id", "purchased_at", "promised_at")]).withColumn("late", F.lit(None).cast("double"))
    # Old and new purchases meet the other tables once.  Learning passes over the examples many times.
    store.publish({"late_delivery_features": purchase_features(examples.unionByName(purchases), orders, customers)})
    features = store.read("late_delivery_features")
    examples = features.where("late IS NOT NULL")
    saved = f"{store.root}/model-{datetime.datetime.now():%Y%m%d%H%M%S%f}"
    learn(examples).save(saved)
    # A model just fitted refers to its session, which cannot always be sent to tasks.
    model = PipelineModel.load(saved)

    store.publish({"late_delivery_risk": late_probabilities(model, features.where("late IS NULL"))})
    predicted = store.read("late_delivery_risk")
    late_share = examples.agg(F.coalesce(F.avg("late"), F.lit(0.5))).first()[0]
    store.publish({"late_delivery_quality": prediction_quality(
        predicted, done.where(F.col("order_purchase_timestamp") >= since), late_share)})
    return predicted


def late_delivery_risk_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Predict the orders purchased since the cutoff; results and model stay in the shared folder ``work``."""
    store = RunTables(spark, work or fresh_folder(spark, "delivery-risk"))
    return publish_delivery_risk(read_marketplace(spark, data_dir), read_table(spark, data_dir, schemas.CUSTOMERS), store)

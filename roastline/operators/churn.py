"""How likely each customer is to order again soon, learned from past orders."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.session import materialize

WINDOWS = (30, 90, 180)
FEATURES = ["recency", "orders", "pace", "overdue", *[f"orders_{w}" for w in WINDOWS]]


def order_habits(orders: DataFrame, day: datetime.date, days: int) -> DataFrame:
    """One row per customer with an order up to ``day``: habits until then, and whether an
    order followed within ``days`` days (``returned``)."""
    age = F.datediff(F.lit(day), F.col("order_date"))
    past = age >= 0
    found = orders.where(F.col("customer_id").isNotNull() & (age >= -days)).groupBy("customer_id").agg(
        F.min(F.when(past, age)).alias("last"), F.max(F.when(past, age)).alias("first"),
        F.count_if(past).alias("n"), (F.count_if(~past) > 0).alias("returned"),
        *[F.count_if(past & (age < w)).alias(f"n_{w}") for w in WINDOWS]).where("n > 0")
    pace = F.col("n") / (F.col("first") + 30.0)  # orders a day, shrunk for new customers
    return found.select(
        "customer_id", "returned", F.log1p("last").alias("recency"), F.log1p("n").alias("orders"),
        F.log(pace).alias("pace"), F.log1p(F.col("last") * pace).alias("overdue"),
        *[F.log1p(f"n_{w}").alias(f"orders_{w}") for w in WINDOWS])


def return_probabilities(orders: DataFrame, days: int = 30) -> DataFrame:
    """``customer_id, return_probability, returned`` for the last ``days`` days of the orders.

    The model is fitted to the ``days`` days before those, so what it predicts never shapes
    it. Two made-up customers, one of each outcome, keep it defined where there is no
    earlier history or everyone did the same.
    """
    latest = orders.agg(F.max("order_date")).first()[0] or datetime.date(1970, 1, 1)
    cut = latest - datetime.timedelta(days=days)
    before = order_habits(orders.where(F.col("order_date") <= F.lit(cut)),
                          cut - datetime.timedelta(days=days), days)
    label = F.col("returned").cast("double").alias("label")
    prior = orders.sparkSession.range(2).select(
        F.col("id").cast("double").alias("label"), *[F.lit(0.0).alias(f) for f in FEATURES])
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = materialize(before.select(label, *FEATURES).unionByName(prior))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vector.transform(past))
    scored = model.transform(vector.transform(order_habits(orders, cut, days)))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("return_probability"), "returned")

"""Loyalty and personalisation jobs on top of the report: forecasts, recommendations, segments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.plans.report import favourites, priced_facts
from martwright.plans.warehouse import Star
from martwright.schemas import CRAFTSMAN_KEY, CUSTOMER_KEY, MONEY


def _month_index(period) -> F.Column:
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int") - 1


def _period_of(index) -> F.Column:
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def next_month_spend_forecast(report: DataFrame, decay: float = 0.7, as_of: str | None = None) -> DataFrame:
    """Each customer's expected spend in the month after ``as_of`` (default: the last report month).

    The forecast is an exponentially weighted mean of the customer's monthly spend from their
    first month to ``as_of``, months without orders counting as zero; a month ``k`` months back
    weighs ``decay ** k``. Only months with orders are read: the weights of the empty months are
    in the closed form of the geometric series, so no month grid is generated.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    last = report.agg(F.max("report_period")).first()[0] if as_of is None else as_of
    if last is None:
        return report.sparkSession.createDataFrame(
            [],
            "customer_id bigint, customer_name string, customer_email string, forecast_period string, "
            "forecast_spend decimal(15,2), months_observed int, active_months bigint, last_month_spend decimal(15,2)",
        )
    last_idx = F.lit(int(last[:4]) * 12 + int(last[5:7]) - 1)
    rows = report.where(F.col("report_period") <= F.lit(last)).withColumn("_idx", _month_index(F.col("report_period")))
    back = last_idx - F.col("_idx")
    per_customer = rows.groupBy("customer_id", *CUSTOMER_KEY).agg(
        F.sum(F.col("customer_money").cast("double") * F.pow(F.lit(decay), back)).alias("_weighted"),
        F.min("_idx").alias("_first"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum(F.when(back == 0, F.col("customer_money"))).alias("_last_spend"),
    )
    span = last_idx - F.col("_first") + F.lit(1)
    total_weight = (F.lit(1.0) - F.pow(F.lit(decay), span)) / F.lit(1.0 - decay)
    return per_customer.select(
        "customer_id",
        *CUSTOMER_KEY,
        _period_of(last_idx + F.lit(1)).alias("forecast_period"),
        F.round(F.col("_weighted") / total_weight, 2).cast(MONEY).alias("forecast_spend"),
        span.cast("int").alias("months_observed"),
        "active_months",
        F.coalesce(F.col("_last_spend"), F.lit(0)).cast(MONEY).alias("last_month_spend"),
    )


def craftsman_recommendations(star: Star, per_customer: int = 5) -> DataFrame:
    """Up to ``per_customer`` craftsmen a customer has not bought from, popular in their favourite category.

    Craftsmen are ranked within each category by distinct buyers (ties to the smaller key). A
    customer who has used ``s`` craftsmen of the ranking needs at most ``per_customer + s`` of
    the ranking to find ``per_customer`` new ones, so exactly that many positions are generated
    per customer and joined to the ranking on (category, position): the result is exact, and the
    work per customer is bounded by their own history.
    """
    lines = priced_facts(star).where(F.col("product_type").isNotNull())
    favourite = favourites(priced_facts(star), ["customer_id"], "product_type", "product_type")
    buyers = (
        lines.select("product_type", "craftsman_id", "customer_id")
        .distinct()
        .groupBy("product_type", "craftsman_id")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    ranking = buyers.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("product_type").orderBy(F.col("buyers").desc(), "craftsman_id")),
    )
    # Whatever the category of a purchase, or without one, its craftsman isn't new to the customer.
    used = priced_facts(star).select("customer_id", "craftsman_id").distinct()
    used_in_ranking = used.join(favourite, "customer_id").join(ranking, ["product_type", "craftsman_id"], "left_semi")
    seen = used_in_ranking.groupBy("customer_id", "product_type").agg(F.count(F.lit(1)).alias("seen"))
    wanted = favourite.join(seen, ["customer_id", "product_type"], "left").select(
        "customer_id",
        "product_type",
        F.explode(F.sequence(F.lit(1), F.lit(per_customer) + F.coalesce(F.col("seen"), F.lit(0)))).alias("position"),
    )
    candidates = wanted.join(ranking, ["product_type", "position"]).join(
        used.select("customer_id", "craftsman_id"), ["customer_id", "craftsman_id"], "left_anti"
    )
    ranked = candidates.withColumn(
        "rec_rank", F.row_number().over(Window.partitionBy("customer_id").orderBy("position"))
    ).where(F.col("rec_rank") <= per_customer)
    return (
        ranked.join(star.d_customer.select("customer_id", *CUSTOMER_KEY), "customer_id")
        .join(star.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY), "craftsman_id")
        .select(
            "customer_id",
            *CUSTOMER_KEY,
            F.col("rec_rank").cast("int"),
            "craftsman_id",
            *CRAFTSMAN_KEY,
            F.col("product_type").alias("category"),
            F.col("buyers").alias("category_buyers"),
        )
    )


SEGMENT_FEATURES = ["log_spend", "log_orders", "recency_months", "active_months"]


def customer_features(star: Star) -> DataFrame:
    """Per customer: lifetime spend and orders (log-scaled), months since last order, active months, favourite category."""
    lines = priced_facts(star)
    monthly = lines.groupBy("customer_id", "report_period").agg(
        F.sum("product_price").alias("money"), F.count(F.lit(1)).alias("n")
    )
    last = lines.agg(F.max("report_period")).first()[0]
    if last is None:
        last = "1970-01"
    last_idx = F.lit(int(last[:4]) * 12 + int(last[5:7]) - 1)
    per_customer = monthly.groupBy("customer_id").agg(
        F.sum("money").alias("spend"),
        F.sum("n").alias("orders"),
        F.max(_month_index(F.col("report_period"))).alias("_last"),
        F.count(F.lit(1)).alias("active_months"),
    )
    category = favourites(lines, ["customer_id"], "product_type", "favourite_category")
    return per_customer.join(category, "customer_id", "left").select(
        "customer_id",
        F.col("spend").cast("decimal(25,2)").alias("lifetime_spend"),
        F.col("orders").cast("long").alias("lifetime_orders"),
        F.log1p(F.col("spend").cast("double")).alias("log_spend"),
        F.log1p(F.col("orders").cast("double")).alias("log_orders"),
        (last_idx - F.col("_last")).cast("double").alias("recency_months"),
        F.col("active_months").cast("double"),
        F.coalesce(F.col("favourite_category"), F.lit("(none)")).alias("favourite_category"),
    )


def segment_model(star: Star, k: int = 5, seed: int = 7):
    """The fitted feature pipeline and k-means model, with the per-customer feature rows."""
    features = customer_features(star)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="favourite_category", outputCol="_cat_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_cat_idx"], outputCols=["_cat_vec"]),
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_numeric"),
            StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=["_scaled", "_cat_vec"], outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    return pipeline.fit(features), features


def customer_segments(star: Star, k: int = 5, seed: int = 7) -> DataFrame:
    """Customers clustered by k-means on standardised spend, frequency, recency and favourite category.

    Spark ML's k-means runs distributed (k-means|| initialisation, fixed seed); each customer
    gets the segment of the nearest centre and the distance to it.
    """
    model, features = segment_model(star, k, seed)
    centres = model.stages[-1].clusterCenters()
    assigned = model.transform(features)
    spark = features.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "segment int, centre array<double>"
    )
    with_centre = assigned.withColumn("_f", vector_to_array("features")).join(F.broadcast(centre_rows), "segment")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with("_f", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return with_centre.join(star.d_customer.select("customer_id", *CUSTOMER_KEY), "customer_id").select(
        "customer_id",
        *CUSTOMER_KEY,
        F.col("segment").cast("int"),
        "lifetime_spend",
        "lifetime_orders",
        F.col("recency_months").cast("int"),
        F.col("active_months").cast("int"),
        "favourite_category",
        distance.alias("distance_to_centre"),
    )

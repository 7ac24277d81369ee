"""Learned analyses with Spark MLlib: segments, purchase propensity, recommendations, forecast.

Training runs as distributed MLlib jobs over features built with DataFrame
aggregations; nothing is collected to the driver except fitted model
parameters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.money import money, round_money
from cartwheel.operators.ranking import sequence_numbers
from cartwheel.plans.customers import customer_summary
from cartwheel.plans.inputs import staged_from_source
from cartwheel.plans.marts import SESSION_START
from cartwheel.plans.products import item_lines, product_pairs
from cartwheel.plans.sessions import SESSION, session_rows
from cartwheel.plans.trends import daily_gross
from cartwheel.session import shared_dir
from cartwheel.sources.export import read_export

# Event names whose counts among a session's first events describe its start.
EARLY_EVENT_NAMES = [
    "page_view",
    "view_item",
    "view_item_list",
    "select_item",
    "add_to_cart",
    "begin_checkout",
    "add_shipping_info",
    "add_payment_info",
    "view_promotion",
    "select_promotion",
    "view_search_results",
    "scroll",
    "user_engagement",
    "click",
]


# Rows that one task gets at a time, on average at most, when partners of products are offered to buyers.
OFFERS_PER_TASK = 500_000


def customer_segments(staged: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of buyers on log-scaled, standardized recency, frequency and money; no rows without buyers."""
    summary = customer_summary(staged)
    last_day = staged.agg(F.max("event_date")).first()[0]
    shared_dir(staged.sparkSession)
    feats = summary.select(
        "user_pseudo_id",
        F.datediff(F.date_add(F.lit(last_day), 1), "last_purchase_date").cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("gross_revenue").alias("monetary"),
    ).select(
        "*",
        F.log1p("recency_days").alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p("monetary").alias("_m"),
    ).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
        ]
    )
    if feats.isEmpty():
        return feats.select("user_pseudo_id", F.lit(0).alias("segment"), "recency_days", "frequency", "monetary")
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "user_pseudo_id", F.col("segment").cast("int"), "recency_days", "frequency", "monetary"
    )


def session_start_features(staged: DataFrame, early_events: int = 5) -> DataFrame:
    """Per session: counts of each event name among its first rows, and whether it purchased.

    Rows from the first purchase on are no features, as they tell the outcome.
    """
    rows = session_rows(staged)
    order = Window.partitionBy(*SESSION).orderBy("event_timestamp", "event_name")
    first = rows.select(*SESSION, "event_name", "session_engaged", F.row_number().over(order).alias("_rn")).where(
        F.col("_rn") <= early_events
    )
    bought_at = F.min(F.when(F.col("event_name") == "purchase", F.col("_rn"))).over(Window.partitionBy(*SESSION))
    before = first.withColumn("_bought", bought_at).where("_bought is null or _rn < _bought")
    early = before.groupBy(*SESSION).agg(
        *[F.count_if(F.col("event_name") == n).cast("double").alias(f"n_{n}") for n in EARLY_EVENT_NAMES],
        F.count_if(~F.col("event_name").isin(EARLY_EVENT_NAMES)).cast("double").alias("n_other"),
        F.max(F.col("session_engaged").cast("double")).alias("early_engaged"),
    )
    outcome = rows.groupBy(*SESSION).agg(
        F.min("event_date").alias("first_event_date"),
        F.max(F.col("event_name") == "purchase").alias("purchased"),
    )
    return outcome.join(early, SESSION, "left").fillna(0.0)


def purchase_propensity(staged: DataFrame, early_events: int = 5, holdout_days: int = 14) -> DataFrame:
    """Probability that a session ends in a purchase, from its first events.

    A logistic regression is trained on sessions that started before the last
    ``holdout_days`` days and scores every session. If none did, it is trained
    on all sessions but those of the last day, or on those too if there is no
    other day.
    """
    shared_dir(staged.sparkSession)
    # One row per session, stored once for the cutoff, the fit and the scoring.
    feats = session_start_features(staged, early_events).checkpoint(eager=True)
    cols = [f"n_{n}" for n in EARLY_EVENT_NAMES] + ["n_other", "early_engaged"]
    first_day, last_day = feats.agg(F.min("first_event_date"), F.max("first_event_date")).first()
    if last_day is None:
        score = F.lit(0.0).alias("propensity")
        return feats.select(*SESSION, "first_event_date", "purchased", score, F.lit(False).alias("in_training"))
    cutoff = last_day - _dt.timedelta(days=holdout_days)
    if cutoff <= first_day:
        cutoff = last_day if first_day < last_day else last_day + _dt.timedelta(days=1)
    labelled = feats.withColumn("label", F.col("purchased").cast("double")).withColumn(
        "in_training", F.col("first_event_date") < F.lit(cutoff)
    )
    assembler = VectorAssembler(inputCols=cols, outputCol="_x")
    lr = LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01, maxIter=50)
    model = lr.fit(assembler.transform(labelled.where("in_training")))
    scored = model.transform(assembler.transform(labelled))
    return scored.select(
        *SESSION,
        "first_event_date",
        "purchased",
        vector_to_array("probability")[1].alias("propensity"),
        "in_training",
    )


def offered_partners(owned: DataFrame, both: DataFrame) -> DataFrame:
    """Every partner of every product of each buyer: (user_pseudo_id, item_id, n), over as many partitions as they need.

    A product has as many rows here as its buyers times its partners, far more
    than either table. So the buyers of a product with many are dealt to groups
    that are joined apart.
    """
    sizes = (
        owned.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("_buyers"))
        .join(both.groupBy("item_id").agg(F.count(F.lit(1)).alias("_partners")), "item_id")
        .select("item_id", (F.col("_buyers") * F.col("_partners")).alias("_offers"))
    )
    total = sizes.agg(F.sum("_offers")).first()[0] or 0
    tasks = total // OFFERS_PER_TASK + owned.sparkSession.sparkContext.defaultParallelism
    groups = sizes.select("item_id", F.floor(F.col("_offers") / OFFERS_PER_TASK + 1).cast("int").alias("_groups"))
    group = F.pmod(F.xxhash64("user_pseudo_id"), F.col("_groups")).cast("int").alias("_group")
    buyers = owned.join(groups, "item_id").select("user_pseudo_id", "item_id", group)
    each = F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_group")
    partners = both.join(groups, "item_id").select("item_id", "partner", "orders_together", each)
    key = ["item_id", "_group"]
    offered = buyers.repartition(tasks, *key).join(partners.repartition(tasks, *key), key)
    offered = offered.select("user_pseudo_id", F.col("partner").alias("item_id"), F.col("orders_together").alias("n"))
    # What a buyer has comes along without a count. A buyer of very many products is spread over some tasks.
    part = F.pmod(F.hash("item_id"), F.lit(16)).alias("_part")
    return (
        offered.unionByName(owned.select("user_pseudo_id", "item_id", F.lit(None).cast("long").alias("n")))
        .select("*", part)
        .repartition(tasks, "user_pseudo_id", "_part")
    )


def product_recommendations(lines: DataFrame, k: int = 5, min_orders: int = 1) -> DataFrame:
    """Top ``k`` products per buyer, scored by how often they were bought with the buyer's products.

    Candidates are the co-purchase partners (pairs bought together in at least
    ``min_orders`` orders, as in ``product_pairs``) of every product the buyer
    bought, excluding products already bought; a candidate's score is the sum
    of its co-purchase counts with the buyer's products; ties go to the
    smaller id. Only the top ``k`` per buyer cross the final shuffle.
    Buyers without any candidate get the products with most buyers, scored 0.
    """
    pairs = product_pairs(lines, min_orders)
    # Both are stored once, as they are counted before they are joined.
    both = (
        pairs.select(F.col("item_a").alias("item_id"), F.col("item_b").alias("partner"), "orders_together")
        .unionByName(pairs.select(F.col("item_b").alias("item_id"), F.col("item_a").alias("partner"), "orders_together"))
        .checkpoint(eager=True)
    )
    owned = lines.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "item_id").distinct()
    owned = owned.checkpoint(eager=True)
    scored = (
        offered_partners(owned, both)
        .groupBy("user_pseudo_id", "_part", "item_id")
        .agg(F.sum("n").alias("score"), F.max(F.col("n").isNull()).alias("_has"))
        .where(~F.col("_has"))
    )
    best = F.row_number().over(Window.partitionBy("user_pseudo_id").orderBy(F.desc("score"), "item_id"))
    cand = (
        scored.withColumn("_best", best)
        .where(F.col("_best") <= k)
        .select("user_pseudo_id", "item_id", "score", F.lit(0).alias("place"))
        .checkpoint(eager=True)
    )
    buyers = owned.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    popular = buyers.orderBy(F.desc("n"), "item_id").limit(4 * k).collect()
    places = [F.struct(F.lit(row.item_id).alias("item_id"), F.lit(i).alias("place")) for i, row in enumerate(popular, 1)]
    if places:
        others = owned.groupBy("user_pseudo_id").agg(F.count(F.lit(1)).cast("int").alias("n_owned"))
        others = others.join(cand, "user_pseudo_id", "left_anti")
        few = others.where(F.col("n_owned") <= 3 * k).select("user_pseudo_id", F.inline(F.array(*places)))
        # Of the first n_owned + k products at least k are new to the buyer.
        ranked = sequence_numbers(buyers, [F.desc("n"), F.col("item_id")], "place")
        many = others.where(F.col("n_owned") > 3 * k).select(
            "user_pseudo_id", F.explode(F.sequence(F.lit(1), F.col("n_owned") + k)).alias("place")
        )
        many = many.join(ranked, "place").select("user_pseudo_id", "item_id", F.col("place").cast("int"))
        offered = few.unionByName(many).join(owned, ["user_pseudo_id", "item_id"], "left_anti")
        cand = cand.unionByName(offered.withColumn("score", F.lit(0).cast("long")))
    rank = F.row_number().over(Window.partitionBy("user_pseudo_id").orderBy(F.desc("score"), "place", "item_id"))
    return cand.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "user_pseudo_id", "item_id", "score", F.col("rank").cast("int")
    )


def revenue_forecast(staged: DataFrame, horizon: int = 14) -> DataFrame:
    """Daily gross for the ``horizon`` days after the history, from trend plus weekday effects; no rows without a history."""
    shared_dir(staged.sparkSession)
    # One row per calendar day, stored once for the bounds, the fit and the scoring.
    days = daily_gross(staged).select("event_date", F.col("_gross").cast("double").alias("label")).checkpoint(eager=True)
    first, last = days.agg(F.min("event_date"), F.max("event_date")).first()
    spark = staged.sparkSession
    if last is None:
        return spark.createDataFrame([], "event_date date, forecast_gross_revenue double")

    def featurize(df: DataFrame) -> DataFrame:
        return df.withColumn("t", F.datediff("event_date", F.lit(first)).cast("double")).withColumn(
            "weekday", F.weekday("event_date").cast("double")
        )

    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("event_date"))
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["weekday"], outputCols=["_wd"], dropLast=True),
            VectorAssembler(inputCols=["t", "_wd"], outputCol="_x"),
            LinearRegression(featuresCol="_x", labelCol="label", regParam=0.1),
        ]
    )
    model = pipeline.fit(featurize(days))
    pred = model.transform(featurize(future))
    return pred.select(
        "event_date",
        round_money(F.greatest(F.col("prediction"), F.lit(0.0)).cast("decimal(38,10)")).alias("forecast_gross_revenue"),
    )


def buyer_history(staged: DataFrame, day: _dt.date, window: int) -> DataFrame:
    """What is known about each buyer before a day: purchases and visits, in all and in the last ``window`` days."""
    recent = F.col("event_date") >= day - _dt.timedelta(days=window)
    bought = F.col("event_name") == F.lit("purchase")
    amount = money("purchase_revenue")
    return (
        staged.where((F.col("event_date") < day) & F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.sum(F.when(bought, amount)).cast("double").alias("revenue"),
            F.coalesce(F.sum(F.when(bought & recent, amount)), F.lit(0)).cast("double").alias("recent_revenue"),
            F.count_if(bought).cast("double").alias("purchases"),
            F.count_if(bought & recent).cast("double").alias("recent_purchases"),
            F.count_if((F.col("event_name") == F.lit(SESSION_START)) & recent).cast("double").alias("recent_visits"),
            F.date_diff(F.lit(day), F.max(F.when(bought, F.col("event_date")))).cast("double").alias("days_since_purchase"),
            F.date_diff(F.lit(day), F.max("event_date")).cast("double").alias("days_since_visit"),
        )
        .where("purchases > 0")
    )


def buyer_value_forecast(staged: DataFrame, horizon: int = 30) -> DataFrame:
    """Each buyer's expected revenue over the ``horizon`` days after the history.

    A regression learns from what buyers known ``horizon`` days before the end
    have spent since. Without any such buyer, spending is expected to go on as
    in the last ``horizon`` days. One row per buyer, none without purchases.
    """
    last = staged.agg(F.max("event_date")).first()[0]
    if last is None:
        columns = "user_pseudo_id string, purchases long, revenue double, recent_revenue double, expected_revenue double"
        return staged.sparkSession.createDataFrame([], columns)
    end = last + _dt.timedelta(days=1)
    shared_dir(staged.sparkSession)
    now = buyer_history(staged, end, horizon).checkpoint(eager=True)
    cut = end - _dt.timedelta(days=horizon)
    spent = (
        staged.where((F.col("event_name") == F.lit("purchase")) & (F.col("event_date") >= cut))
        .groupBy("user_pseudo_id")
        .agg(F.sum(money("purchase_revenue")).cast("double").alias("label"))
    )
    then = buyer_history(staged, cut, horizon).join(spent, "user_pseudo_id", "left").fillna(0.0, ["label"]).checkpoint(eager=True)
    if then.isEmpty():
        expected = now.withColumn("prediction", F.col("recent_revenue"))
    else:
        assembler = VectorAssembler(inputCols=now.columns[1:], outputCol="_x")
        model = LinearRegression(featuresCol="_x", labelCol="label", regParam=1.0).fit(assembler.transform(then))
        expected = model.transform(assembler.transform(now))
    return expected.select(
        "user_pseudo_id",
        F.col("purchases").cast("long"),
        *[F.round(c, 2).alias(c) for c in ("revenue", "recent_revenue")],
        F.round(F.greatest("prediction", F.lit(0.0)), 2).alias("expected_revenue"),
    )


def customer_segments_job(
    spark: SparkSession, source_dir: str, start_day: str | None = None, end_day: str | None = None
) -> DataFrame:
    return customer_segments(staged_from_source(spark, source_dir, start_day, end_day))


def purchase_propensity_job(
    spark: SparkSession, source_dir: str, start_day: str | None = None, end_day: str | None = None
) -> DataFrame:
    return purchase_propensity(staged_from_source(spark, source_dir, start_day, end_day))


def product_recommendations_job(
    spark: SparkSession, source_dir: str, start_day: str | None = None, end_day: str | None = None
) -> DataFrame:
    return product_recommendations(item_lines(read_export(spark, source_dir), start_day, end_day))


def revenue_forecast_job(
    spark: SparkSession, source_dir: str, start_day: str | None = None, end_day: str | None = None
) -> DataFrame:
    return revenue_forecast(staged_from_source(spark, source_dir, start_day, end_day))


def buyer_value_forecast_job(
    spark: SparkSession, source_dir: str, start_day: str | None = None, end_day: str | None = None
) -> DataFrame:
    return buyer_value_forecast(staged_from_source(spark, source_dir, start_day, end_day))

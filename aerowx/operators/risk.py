"""Late-arrival risk model: logistic regression over weather, carrier, route
and aircraft type, trained and scored with Spark ML.

The held-out split is a hash of each row's canonical fields, so it does not
depend on partitioning and repeated rows always land on the same side (no
copy of a training row is ever scored as unseen).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions.columns import is_late
from aerowx.operators.sizing import in_bounded_tasks
from aerowx.sources.flights import FLIGHT_COLUMNS

CATEGORIES = ["OP_UNIQUE_CARRIER", "ORIGIN", "DEST", "MANUFACTURER", "MODEL", "hour_key"]
HOLDOUT_PERCENT = 20


def model_frame(enriched: DataFrame) -> DataFrame:
    """Label (null without an arrival), split bucket and raw features of each enriched row."""
    return enriched.select(
        "TAIL_STD",
        *[c for c in CATEGORIES if c not in ("hour_key", "MODEL")],
        F.coalesce(F.col("MODEL"), F.lit("?")).alias("MODEL"),
        F.col("hour").cast("string").alias("hour_key"),
        F.col("bad_wx_flag").cast("double").alias("bad"),
        F.coalesce(F.col("wx_score"), F.lit(-1)).cast("double").alias("wx_o"),
        F.coalesce(F.col("wx_score_DESTWX"), F.lit(-1)).cast("double").alias("wx_d"),
        F.when(F.col("ARR_DELAY").isNotNull(), is_late(F.col("ARR_DELAY")).cast("double")).alias("label"),
        F.pmod(F.xxhash64(*FLIGHT_COLUMNS), F.lit(100)).alias("bucket"),
    )


def _pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_i" for c in CATEGORIES], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES], outputCols=[f"{c}_v" for c in CATEGORIES])
    vec = VectorAssembler(
        inputCols=["bad", "wx_o", "wx_d", *[f"{c}_v" for c in CATEGORIES]], outputCol="features"
    )
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[idx, ohe, vec, lr])


def _log_loss(p, eps: float = 1e-9):
    y = F.col("label")
    return -(y * F.log(p + eps) + (1 - y) * F.log(1 - p + eps))


def train(enriched: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training buckets; return the model and held-out metrics.

    Metrics (one row each): held-out area under ROC, log loss of the model and
    of the base rate alone, base rate, and row counts.
    """
    data = in_bounded_tasks(model_frame(enriched).where("label is not null"), enriched)
    train_df = data.filter(F.col("bucket") >= HOLDOUT_PERCENT)
    test_df = data.filter(F.col("bucket") < HOLDOUT_PERCENT)
    model = _pipeline().fit(train_df)
    scored = model.transform(test_df).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    base = train_df.agg(F.avg("label")).first()[0]
    stats = scored.agg(
        F.avg(_log_loss(F.col("p"))).alias("log_loss"),
        F.avg(_log_loss(F.lit(base))).alias("base_log_loss"),
        F.count(F.lit(1)).alias("n_test"),
    ).first()
    train_rows = train_df.count()
    data.unpersist()
    spark = enriched.sparkSession
    metrics = spark.createDataFrame(
        [
            ("holdout_auc", float(auc)),
            ("holdout_log_loss", float(stats.log_loss)),
            ("holdout_base_log_loss", float(stats.base_log_loss)),
            ("train_late_rate", float(base)),
            ("train_rows", float(train_rows)),
            ("test_rows", float(stats.n_test)),
        ],
        "metric string, value double",
    )
    return model, metrics


def risk_scores(model: PipelineModel, enriched: DataFrame) -> DataFrame:
    """Mean predicted late probability and observed late rate per tail, route
    and carrier (``level`` names the grouping, ``key`` its value)."""
    p = model.transform(model_frame(enriched)).select(
        "TAIL_STD", "ORIGIN", "DEST", "OP_UNIQUE_CARRIER", "label", vector_to_array("probability")[1].alias("p")
    )
    levels = {
        "tail": F.col("TAIL_STD"),
        "route": F.concat_ws("-", F.coalesce("ORIGIN", F.lit("?")), F.coalesce("DEST", F.lit("?"))),
        "carrier": F.col("OP_UNIQUE_CARRIER"),
    }
    parts = []
    for level, key in levels.items():
        parts.append(
            p.groupBy(key.alias("key")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.avg("p").alias("mean_risk"),
                F.avg("label").alias("late_rate"),
            ).select(F.lit(level).alias("level"), "key", "rows", "mean_risk", "late_rate")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.col("key").isNotNull())

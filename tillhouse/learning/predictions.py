"""Models that predict a sale's rating and whether the customer is a member.

Both are linear models over categorical features such as store, hour and price bin. They are trained on sales
before a cutoff date and evaluated on sales on or after it. Null is treated as its own category. Every
category is encoded, with no cardinality limit or minimum frequency.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    sqrt,
    weekday,
    when,
)

from tillhouse.functions.dates import hour_of_day
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Transaction

logger = logging.getLogger(__name__)

RATING_PREDICTIONS = "rating_predictions"
RATING_QUALITY = "rating_model_quality"
MEMBER_PREDICTIONS = "membership_predictions"
MEMBER_QUALITY = "membership_model_quality"

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0

# Hash buckets per distinct feature value, sized to keep collisions rare.
_HASH_BUCKETS_PER_FEATURE = 64
# L2 regularisation strengths, expressed as pseudo-observations that shrink each coefficient towards zero.
_RATING_PRIOR_ROWS, _MEMBER_PRIOR_ROWS = 4.0, 3.0


def predict_ratings(draft: Transaction, staging: DataFrame, cutoff: date) -> None:
    """Write `predicted_rating` for sales on or after `cutoff`, plus the RMSE of the model and of a mean baseline."""
    rating = when(
        col("rating").between(LOWEST_RATING, HIGHEST_RATING),
        col("rating").cast("double"),
    )
    train_df, test_df = _train_test_split(staging, cutoff, "rating", rating)
    train_count, mean_rating = train_df.agg(count("label"), avg("label")).first()
    if train_count:
        regression = LinearRegression(
            solver="l-bfgs",
            regParam=_RATING_PRIOR_ROWS / train_count,
            standardization=False,
        )
        scored = _fit(regression, train_df)(test_df)
    else:
        mean_rating = (LOWEST_RATING + HIGHEST_RATING) / 2
        scored = test_df.withColumn("prediction", lit(mean_rating))
    predicted = least(
        greatest("prediction", lit(LOWEST_RATING)), lit(HIGHEST_RATING)
    ).alias("predicted_rating")
    predictions = draft.replace(
        RATING_PREDICTIONS, scored.select("invoice_id", "rating", predicted)
    )

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(rating - prediction, 2)))

    metrics = predictions.agg(
        lit(train_count).cast("bigint").alias("training_rows"),
        count(rating).alias("test_rows"),
        rmse(col("predicted_rating")).alias("rmse"),
        rmse(lit(mean_rating)).alias("baseline_rmse"),
    )
    _record_metrics(draft, RATING_QUALITY, metrics)


def predict_members(draft: Transaction, staging: DataFrame, cutoff: date) -> None:
    """Write `member_probability` for sales on or after `cutoff`, plus ROC AUC and calibration metrics."""
    is_member = when(col("customer_type") == "Member", 1.0).when(
        col("customer_type") == "Normal", 0.0
    )
    train_df, test_df = _train_test_split(staging, cutoff, "customer_type", is_member)
    train_count, member_count = train_df.agg(
        count("label"), count_if(col("label") == 1)
    ).first()
    if 0 < member_count < train_count:
        regression = LogisticRegression(
            regParam=_MEMBER_PRIOR_ROWS / train_count, standardization=False
        )
        scored = _fit(regression, train_df)(test_df).withColumn(
            "prediction", vector_to_array("probability")[1]
        )
    else:
        scored = test_df.withColumn("prediction", lit(0.5))
    probability = col("prediction").alias("member_probability")
    predictions = draft.replace(
        MEMBER_PREDICTIONS, scored.select("invoice_id", "customer_type", probability)
    )

    labelled = predictions.withColumn("label", is_member).filter(isnotnull("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="member_probability").evaluate(
        labelled
    )
    metrics = labelled.agg(
        lit(train_count).cast("bigint").alias("training_rows"),
        count("*").alias("test_rows"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        avg("member_probability").alias("mean_probability"),
        avg("label").alias("member_share"),
    )
    _record_metrics(draft, MEMBER_QUALITY, metrics)


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. Numeric features are binned to capture non-linear effects."""
    return {
        "store": concat_ws("/", "branch", "city"),
        "city": col("city"),
        "customer_type": col("customer_type"),
        "gender": col("gender"),
        "product_line": col("product_line"),
        "payment_method": col("payment_method"),
        "hour": hour_of_day("sale_time"),
        "weekday": weekday("sale_date"),
        "quantity": _to_bin(3 * log(F.abs(col("quantity").cast("double")))),
        "unit_price": _to_bin(log("unit_price")),
        "rating": when(
            col("rating").between(LOWEST_RATING, HIGHEST_RATING),
            _to_bin(col("rating") * 1.5),
        ),
    }


def _to_bin(value: Column) -> Column:
    return floor(value + 0.5)


def _train_test_split(
    staging: DataFrame, cutoff: date, target: str, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled sales before `cutoff` and all sales on or after it. The features exclude `target`."""
    feature_columns = {
        name: value for name, value in _feature_columns().items() if name != target
    }
    features = array(
        *[
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in feature_columns.items()
        ]
    )
    sales = staging.select("invoice_id", "sale_date", target, features.alias("traits"))
    train_df = sales.filter((col("sale_date") < cutoff) & label.isNotNull()).select(
        "traits", label.alias("label")
    )
    return train_df, sales.filter(col("sale_date") >= cutoff)


def _fit(predictor: Predictor, train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    cardinality = train_df.select(explode("traits").alias("trait")).distinct().count()
    encoder = HashingTF(
        numFeatures=_HASH_BUCKETS_PER_FEATURE * cardinality,
        inputCol="traits",
        outputCol="features",
    )
    model = predictor.fit(materialise(encoder.transform(train_df).drop("traits")))
    return lambda sales: model.transform(encoder.transform(sales))


def _record_metrics(draft: Transaction, table_name: str, metrics: DataFrame) -> None:
    logger.info(
        "%s: %s", table_name, draft.replace(table_name, metrics).first().asDict()
    )

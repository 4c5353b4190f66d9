"""Impute missing product categories from size, weight and listing attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    log,
    struct,
    transform,
    var_pop,
    xxhash64,
    zeroifnull,
)

from starloom.operators.ranking import rank_globally
from starloom.operators.staging import UNKNOWN_CATEGORY
from starloom.operators.star import StarSchema
from starloom.sources.schemas import RAW_COLUMNS
from starloom.sources.scratch import materialize

MEASURES = [
    name for name, data_type in RAW_COLUMNS["products"].items() if data_type == "double"
]

# Score products against this many categories at a time to bound the model's memory use per task.
CLASSES_PER_PASS = 1000


def impute_categories(star: StarSchema, test_share: float = 0.2) -> DataFrame:
    """Return each product's known category, ``split`` and predicted category.

    Fits a Gaussian naive Bayes model to the log-transformed measures, covering every category in
    the 'train' split. The 'test' split is held out to measure accuracy, and the predictions for the
    'unlabelled' split are the imputed categories.
    """
    products = _train_test_split(_build_product_features(star), test_share)
    averages = (zeroifnull(avg(name)).alias(name) for name in MEASURES)
    products = products.fillna(
        products.filter("split = 'train'").select(*averages).first().asDict()
    )
    class_models = _fit_class_models(products.filter("split = 'train'"))

    products = products.withColumn(
        "best", lit(None).cast("struct<fit:double,category:string>")
    )
    for offset in range(0, class_models.count(), CLASSES_PER_PASS):
        batch = class_models.filter(
            col("position").between(offset + 1, offset + CLASSES_PER_PASS)
        )
        with_models = products.withColumn(
            "block", batch.agg(collect_list("model")).scalar()
        )
        best_match = greatest("best", array_max(transform("block", _score_category)))
        products = materialize(
            with_models.withColumn("best", best_match).drop("block"), "products"
        )
    predicted = col("best.category").alias("predicted_category")
    return products.select("product_id", "known_category", "split", predicted)


def _fit_class_models(train_df: DataFrame) -> DataFrame:
    """Return each category's ``position`` and ``model`` (means, variances and score at the means).

    Variances are smoothed with one pseudo-observation of the average variance across categories, so
    small categories do not get zero variance.
    """
    classes = train_df.groupBy(col("known_category").alias("category")).agg(
        count("*").alias("size"),
        *(avg(name).alias(f"mean_{name}") for name in MEASURES),
        *(var_pop(name).alias(f"var_{name}") for name in MEASURES),
    )
    classes = rank_globally(classes, [col("category")])
    size = col("size")
    var_cols = [f"var_{name}" for name in MEASURES]
    avg_vars = classes.select(
        *(zeroifnull(avg(name)) + 1e-6 for name in var_cols)
    ).first()
    smoothed = {
        name: (size * col(name) + v) / (size + 1) for name, v in zip(var_cols, avg_vars)
    }
    base_score = (2 * log(size) - sum(map(log, var_cols))).alias("base")
    model = struct(
        "category", base_score, *(f"mean_{name}" for name in MEASURES), *var_cols
    )
    classes = classes.withColumns(smoothed).select("position", model.alias("model"))
    return materialize(classes, "classes")


def _score_category(model: Column) -> Column:
    """Return a (fit, category) struct, where fit is twice the log-likelihood up to a constant."""
    deviations = {name: col(name) - model[f"mean_{name}"] for name in MEASURES}
    score = model["base"] - sum(
        d * d / model[f"var_{name}"] for name, d in deviations.items()
    )
    return struct(score.alias("fit"), model["category"].alias("category"))


def _build_product_features(star: StarSchema) -> DataFrame:
    category_expr = (
        f"min(nullif(product_category_name, '{UNKNOWN_CATEGORY}')) AS known_category"
    )
    measure_exprs = [
        f"if(min({name}) > 0 AND min({name}) < 1e12, ln(min({name})), NULL) AS {name}"
        for name in MEASURES
    ]
    products = star.raw("products").filter("product_id IS NOT NULL")
    return products.groupBy("product_id").agg(
        *map(expr, [category_expr, *measure_exprs])
    )


def _train_test_split(products: DataFrame, test_share: float) -> DataFrame:
    """Hold out the labelled products with the lowest id hashes, so the test fraction is exact."""
    labelled = products.filter("known_category IS NOT NULL")
    ranked = rank_globally(labelled, [xxhash64("product_id"), col("product_id")])
    split = f"if(position <= {test_share} * grand_total, 'test', 'train') AS split"
    unlabelled = products.filter("known_category IS NULL").selectExpr(
        "*", "'unlabelled' AS split"
    )
    return materialize(
        ranked.selectExpr(*products.columns, split).union(unlabelled), "products"
    )


def run_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled products in ``data_dir`` and predict a category for every product."""
    return impute_categories(StarSchema.from_folder(spark, data_dir))

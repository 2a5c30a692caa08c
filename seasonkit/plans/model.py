"""Next-season points model: the feature tables' evident purpose.

A regularised linear regression (Spark ML, trained on the executors) learns
next season's fantasy points from the running-back and receiver feature
tables; the regularisation strength is chosen on a validation split of the
training seasons, since season-to-season points carry little signal and an
unregularised or tree model overfits it.
Seasons before ``holdout_from`` train the model; later seasons are held out
and scored next to a simple baseline, the training mean of the label, so the
model's value can be read off the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkit.plans import features
from seasonkit.session import materialize

LABEL = "fantasy_points"
# Identifiers and labels never used as inputs.
NOT_FEATURES = {"player_year", "player_name", "player_link", "fantasy_pos", "fantasy_points", "fantasy_points_ppr"}


def _numeric(df: DataFrame) -> list[str]:
    return [f for f, t in df.dtypes if f not in NOT_FEATURES and t in ("bigint", "int", "double")]


def training_table(seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Both feature tables in one: the union of their columns (NULL where a
    table lacks one), a ``table`` tag and 0/1 position indicators."""
    rb = features.rb_career_features(seasons, teams).withColumn("table", F.lit("rb"))
    rec = features.receiver_features(seasons, teams).withColumn("table", F.lit("receiver"))
    both = rb.unionByName(rec, allowMissingColumns=True)
    return both.withColumn("is_rb", (F.col("table") == "rb").cast("double"))


def next_season_points(seasons: DataFrame, teams: DataFrame, holdout_from: int = 2015, seed: int = 7) -> DataFrame:
    """Train on seasons before ``holdout_from``; return every row with its
    prediction: ``table, player_link, player_year, split, actual, predicted,
    baseline``."""
    table = training_table(seasons, teams)
    inputs = _numeric(table)
    # Missing statistics take the training median, with an indicator of
    # missingness per column so the model can tell them apart.
    doubles = table.select(
        *[c for c in table.columns if c not in inputs],
        *[F.col(c).cast("double").alias(c) for c in inputs],
        *[F.col(c).isNull().cast("double").alias(c + "_missing") for c in inputs],
    )
    split = F.when(F.col("player_year") < holdout_from, F.lit("train")).otherwise(F.lit("test"))
    data = doubles.withColumn("split", split).withColumn("label", F.col(LABEL).cast("double"))
    train = data.filter(F.col("split") == "train")
    # One aggregation, merged on the executors: only the medians come to the driver.
    medians = train.agg(*[F.percentile_approx(F.nanvl(c, F.lit(None)), 0.5, 1000).alias(c) for c in inputs]).first()
    known = {c: F.coalesce(F.nanvl(c, F.lit(None)), F.lit(float(medians[c] or 0))) for c in inputs}
    data = data.withColumns({c + "_filled": filled for c, filled in known.items()})
    train = data.filter(F.col("split") == "train")
    assembler = VectorAssembler(inputCols=[c + s for s in ("_filled", "_missing") for c in inputs], outputCol="features", handleInvalid="keep")
    regression = LinearRegression(labelCol="label", featuresCol="features", elasticNetParam=0.5)
    grid = ParamGridBuilder().addGrid(regression.regParam, [0.3, 1.0, 3.0, 10.0, 30.0]).build()
    tuned = TrainValidationSplit(
        estimator=regression,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="label", metricName="rmse"),
        trainRatio=0.8,
        seed=seed,
    )
    model = Pipeline(stages=[assembler, tuned]).fit(train)
    mean_label = train.agg(F.avg("label")).first()[0]
    scored = model.transform(data).withColumn("baseline", F.lit(mean_label).cast("double"))
    return scored.select(
        "table",
        "player_link",
        "player_year",
        "split",
        F.col("label").alias("actual"),
        F.col("prediction").alias("predicted"),
        "baseline",
    )


def holdout_error(scored: DataFrame) -> DataFrame:
    """Root mean squared error of model and baseline on the held-out rows."""
    test = scored.filter(F.col("split") == "test")
    return test.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.col("baseline") - F.col("actual"), 2))).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("rows"),
    )


# Weight of the penalty on large coefficients: feature tables have many columns that say much the same.
PENALTY = 10.0


def with_predictions(train: DataFrame, rows: DataFrame, inputs: Sequence[str], label: str = LABEL) -> DataFrame:
    """Fit a ridge regression of ``label`` on ``train`` and add ``predicted`` to ``rows``.

    A missing input counts as the mean of the training rows, with a column of
    its own that says so.  Only ``train`` is learned from.
    """
    means = train.agg(*[F.avg(c).alias(c) for c in inputs]).first().asDict()

    def vectors(df: DataFrame) -> DataFrame:
        filled = {f"_in_{c}": F.coalesce(F.col(c).cast("double"), F.lit(float(means[c] or 0))) for c in inputs}
        missing = {f"_no_{c}": F.col(c).isNull().cast("double") for c in inputs}
        numbers = df.withColumns(filled | missing)
        vector = VectorAssembler(inputCols=[*filled, *missing], outputCol="_features")
        return vector.transform(numbers).drop(*filled, *missing)

    regression = LinearRegression(labelCol=label, featuresCol="_features", predictionCol="predicted", regParam=PENALTY)
    return regression.fit(vectors(train)).transform(vectors(rows)).drop("_features")


def holdout_errors(seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """How well next season's points can be told from each feature table.

    The latest fifth of a table's seasons is held out.  Returns one row per table: ``feature_table``,
    ``train_rows``, ``test_rows``, and the root mean squared error on the held-out
    rows of the training mean (``baseline_rmse``) and of the model (``model_rmse``).
    """
    errors = []
    for name, build in (("rb_features", features.rb_features), ("receiver_features", features.receiver_features)):
        table = materialize(build(seasons, teams))
        inputs = [*_numeric(table), "player_year"]
        years = sorted(year for (year,) in table.select("player_year").distinct().collect())  # one row per season
        first = years[-math.ceil(len(years) / 5)] if years else 0
        held_out = F.col("player_year") >= first
        train = table.filter(~held_out)
        mean = train.agg(F.avg(LABEL)).first()[0]
        error = lambda value: F.sqrt(F.avg(F.pow(value - F.col(LABEL), 2)))
        scored = with_predictions(train, table.filter(held_out), inputs)
        tested = scored.agg(
            F.count(F.lit(1)).alias("test_rows"), error(F.lit(mean)).alias("baseline_rmse"), error(F.col("predicted")).alias("model_rmse")
        )
        errors.append(tested.select(F.lit(name).alias("feature_table"), F.lit(train.count()).cast("long").alias("train_rows"), "*"))
    return errors[0].unionByName(errors[1])

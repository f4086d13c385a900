"""Learning from run history: task run-time forecasts and failure risk.

Both models are learned with distributed aggregations and Spark ML on the
JVM; nothing is collected to the driver. Training uses only rows before a
cut-off time and every later row is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dagledger.operators.attempts import ATTEMPT_KEY, INSTANCE_KEY
from dagledger.session import fresh_dir

# Feature groups from most to least specific; a prediction uses the first
# group that has at least ``min_support`` training examples.
DURATION_LEVELS = [
    ["dag_id", "task_id", "operator", "pool", "hour"],
    ["dag_id", "task_id", "operator", "pool"],
    ["dag_id", "task_id"],
    ["operator", "pool", "hour"],
    ["operator", "pool"],
    ["operator"],
    [],
]


def duration_examples(current: DataFrame) -> DataFrame:
    """Successful attempts with a positive duration, with the UTC hour of their start."""
    ok = current.where((F.col("state") == "success") & (F.col("duration") > 0))
    return ok.select(
        *ATTEMPT_KEY, "operator", "pool", "start_date", F.hour("start_date").alias("hour"), "duration"
    )


def fit_duration_model(train: DataFrame, min_support: int = 5, accuracy: int = 1000) -> list:
    """Median log run time per feature group, one small table per level of :data:`DURATION_LEVELS`.

    The last level (no features) is a single number: the overall median.
    """
    logged = train.withColumn("_ln", F.log("duration"))
    tables: list = []
    for i, keys in enumerate(DURATION_LEVELS):
        if not keys:
            tables.append(logged.agg(F.percentile_approx("_ln", 0.5, accuracy)).first()[0])
            continue
        stats = logged.groupBy(*keys).agg(
            F.count("*").alias("_n"), F.percentile_approx("_ln", 0.5, accuracy).alias(f"_m{i}")
        ).where(F.col("_n") >= min_support)
        tables.append(stats.drop("_n"))
    return tables


def predict_durations(model: list, rows: DataFrame) -> DataFrame:
    """predicted_s for each row: exp of the most specific group's median log run time.

    The group tables hold one row per feature combination seen in training
    (their size follows the number of pipelines and tasks, not the data), and
    adaptive execution broadcasts them when they are small.
    """
    scored = rows
    medians = []
    for i, (keys, table) in enumerate(zip(DURATION_LEVELS, model)):
        if keys:
            scored = scored.join(table, keys, "left")
            medians.append(F.col(f"_m{i}"))
        else:
            medians.append(F.lit(table))
    names = [f"_m{i}" for i, keys in enumerate(DURATION_LEVELS) if keys]
    return scored.withColumn("predicted_s", F.exp(F.coalesce(*medians))).drop(*names)


def duration_forecast(current: DataFrame, cutoff: str) -> DataFrame:
    """Learn on attempts started before ``cutoff``; predict run time for every later example."""
    spark = current.sparkSession
    # Training reads the examples once per feature level: store them once.
    path = fresh_dir(spark, "duration-examples")
    duration_examples(current).write.parquet(path)
    examples = spark.read.parquet(path)
    before = F.col("start_date") < F.to_timestamp(F.lit(cutoff))
    model = fit_duration_model(examples.where(before))
    test = examples.where(~F.coalesce(before, F.lit(False)))
    return predict_durations(model, test).select(*ATTEMPT_KEY, "predicted_s", "duration")


def risk_features(current: DataFrame, runs: DataFrame, prior_weight: float = 5.0) -> DataFrame:
    """Per task instance: whether it failed, and what its history knew before its run.

    Instances are first counted per (pipeline, task, run), so a task with many
    map indexes becomes one row per run before any window; the windows then
    run over one task's runs in logical_date order and see only earlier runs.
    """
    outcome = current.groupBy(*INSTANCE_KEY).agg(F.max_by("state", "try_number").alias("final_state"), F.max("try_number").alias("tries"))
    run_dates = runs.groupBy("dag_id", "run_id").agg(F.max_by("logical_date", "run_key").alias("logical_date"))
    inst = outcome.join(run_dates, ["dag_id", "run_id"]).withColumn(
        "failed", F.coalesce(F.col("final_state") == "failed", F.lit(False)).cast("int")
    )
    per_run = inst.groupBy("dag_id", "task_id", "run_id", "logical_date").agg(
        F.count("*").alias("n"), F.sum("failed").alias("n_failed"), F.avg("tries").alias("avg_tries")
    )
    before = Window.partitionBy("dag_id", "task_id").orderBy("logical_date", "run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last = Window.partitionBy("dag_id", "task_id").orderBy("logical_date", "run_id")
    hist = per_run.select(
        "dag_id", "task_id", "run_id", "logical_date",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("prior_n"),
        F.coalesce(F.sum("n_failed").over(before), F.lit(0)).alias("prior_failed"),
        F.coalesce(F.lag("n_failed").over(last) > 0, F.lit(False)).cast("double").alias("last_run_failed"),
        F.coalesce(F.lag("avg_tries").over(last), F.lit(1.0)).alias("last_avg_tries"),
    )
    dag_runs = per_run.groupBy("dag_id", "run_id", "logical_date").agg(
        F.sum("n").alias("dn"), F.sum("n_failed").alias("dfail")
    )
    dag_before = Window.partitionBy("dag_id").orderBy("logical_date", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    dag_hist = dag_runs.select(
        "dag_id", "run_id",
        F.coalesce(F.sum("dn").over(dag_before), F.lit(0)).alias("dag_prior_n"),
        F.coalesce(F.sum("dfail").over(dag_before), F.lit(0)).alias("dag_prior_failed"),
    )
    base_rate = F.lit(0.05)
    feats = hist.join(dag_hist, ["dag_id", "run_id"]).select(
        "dag_id", "task_id", "run_id", "logical_date", "last_run_failed", "last_avg_tries",
        ((F.col("prior_failed") + prior_weight * base_rate) / (F.col("prior_n") + prior_weight)).alias("task_rate"),
        ((F.col("dag_prior_failed") + prior_weight * base_rate) / (F.col("dag_prior_n") + prior_weight)).alias("dag_rate"),
        F.log1p(F.col("prior_n").cast("double")).alias("history_size"),
    )
    return inst.select(*INSTANCE_KEY, "failed").join(feats, ["dag_id", "run_id", "task_id"])


RISK_FEATURES = ["task_rate", "dag_rate", "last_run_failed", "last_avg_tries", "history_size"]


def failure_risk(current: DataFrame, runs: DataFrame, cutoff: str) -> DataFrame:
    """Fit a logistic regression on instances of runs before ``cutoff``; score every instance.

    Returns the instance key, logical_date, split ('train' or 'test'), the
    actual outcome ``failed``, ``risk`` (probability of failure) and
    ``run_risk``, the highest risk among the run's instances, which ranks runs
    for attention.
    """
    features = risk_features(current, runs).withColumn(
        "split", F.when(F.col("logical_date") < F.to_timestamp(F.lit(cutoff)), "train").otherwise("test")
    ).withColumn("label", F.col("failed").cast("double"))
    # Fitting and scoring both read the features: store them once in the shared folder.
    spark = current.sparkSession
    path = fresh_dir(spark, "risk-features")
    features.write.parquet(path)
    data = spark.read.parquet(path)
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01, tol=1e-5)
    model = Pipeline(stages=[assembler, lr]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn("risk", F.element_at(vector_to_array(F.col("probability")), 2))
    instances = scored.select(
        *INSTANCE_KEY, "logical_date", "split", F.col("failed").cast("boolean").alias("failed"), "risk"
    )
    run_risk = instances.groupBy("dag_id", "run_id").agg(F.max("risk").alias("run_risk"))
    return instances.join(run_risk, ["dag_id", "run_id"])

"""Jobs over fault experiments: in which metrics the detector notices an injected fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.operators import clean, detect
from kpiwatch.session import materialize, new_run_dir, read_table

# Below this share of a series' largest value, a fluctuation is a rounding error.
NOISE = 1e-12
SEPARATOR = "\x1f"


def notice_faults(kpi: DataFrame, alarms: DataFrame) -> DataFrame:
    """How many series of each experiment and metric notice its fault, how soon, and their false
    alarms. Series count if they have rows to learn from and rows during the fault."""
    series = kpi.groupBy("experiment_id", "metric", "kpi_id").agg(
        F.first("fault_start").alias("_start"), F.count_if(F.col("is_test") == 0).alias("_train"), F.count_if(F.col("label") == 1).alias("_fault"))
    found = alarms.where("alarm = 1").groupBy("experiment_id", "metric", "kpi_id").agg(
        F.min(F.when(F.col("label") == 1, F.col("timestamp"))).alias("_first"), F.count_if(F.col("label") == 0).alias("_false"))
    joined = series.where("_train > 0 and _fault > 0").join(found, ["experiment_id", "metric", "kpi_id"], "left")
    return joined.groupBy("experiment_id", "metric").agg(
        F.count(F.lit(1)).alias("series"), F.count("_first").alias("noticed"),
        F.min(F.col("_first") - F.unix_seconds("_start")).alias("first_delay_s"),
        F.coalesce(F.sum("_false"), F.lit(0)).alias("false_alarms"))


def report_fault_detection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole experiment job: cleans the samples of every experiment, runs the one-step detector
    on them and reports which metrics noticed the fault. Writes each experiment's KPI table and
    detections."""
    out_dir = out_dir or new_run_dir(spark, "report_fault_detection")
    cleaned = clean.clean_experiments(read_table(spark, tables_dir, "metric_samples"), read_table(spark, tables_dir, "fault_windows"))
    kpi = materialize(clean.to_kpi_table(cleaned, "experiment_id", "fault_start", "metric"))
    kpi.drop("fault_start").repartitionByRange("experiment_id", "kpi_id", "timestamp").sortWithinPartitions(
        "experiment_id", "kpi_id", "timestamp").write.partitionBy("experiment_id").parquet(f"{out_dir}/kpi")
    # Each experiment's series are series of their own.
    names = ["experiment_id", "metric", "kpi_id"]
    keyed = kpi.withColumn("kpi_id", F.concat_ws(SEPARATOR, *names)).select("kpi_id", "timestamp", "value", "label", "missing", "is_test")
    walked = detect.detect_one_step(keyed, materialize_features=True, noise=NOISE)
    parts = F.split("kpi_id", SEPARATOR)
    alarms = materialize(walked.select(*[parts[i].alias(name) for i, name in enumerate(names)],
                                       *[c for c in walked.columns if c not in names]))
    alarms.write.partitionBy("experiment_id").parquet(f"{out_dir}/detections")
    return notice_faults(kpi, alarms)

"""Model runs on storage: feature spec, training and scoring outputs, and the score export.

A training run writes each of its tables (used features, unused features,
labels, scores) partitioned by ``model_id`` and ``result_set``; a scoring run
partitions by ``model_id``, ``run_date`` and ``run_id``. Dynamic partition
overwrite makes a rerun replace only its own partitions, and readers select a
run with partition filters, so only that run's files are scanned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlapse.sources.store import join_path

SPEC_SCHEMA = T.StructType([T.StructField("position", T.IntegerType()),
                            T.StructField("name", T.StringType()),
                            T.StructField("role", T.StringType())])

LABELS_SCHEMA = T.StructType([T.StructField("features_id", T.StringType()),
                              T.StructField("quit_plan", T.IntegerType())])
SCORES_SCHEMA = T.StructType([T.StructField("features_id", T.StringType()),
                              T.StructField("prediction", T.DoubleType())])

EXPORT_SCHEMA = T.StructType([T.StructField("member_id", T.StringType()),
                              T.StructField("age", T.DoubleType()),
                              T.StructField("county_name", T.StringType()),
                              T.StructField("state_code", T.StringType()),
                              T.StructField("prediction", T.DoubleType())])


def write_spec(spark: SparkSession, spec, path: str) -> None:
    """Store the ordered (name, role) feature spec next to a model."""
    rows = [(i, name, role) for i, (name, role) in enumerate(spec)]
    spark.createDataFrame(rows, SPEC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def read_spec(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """The feature spec stored with a model, in its original order (a few dozen rows)."""
    rows = spark.read.schema(SPEC_SCHEMA).parquet(path).orderBy("position").collect()
    return [(r["name"], r["role"]) for r in rows]


def _write_partitioned(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def training_run_path(root: str, table: str) -> str:
    return join_path(root, "training", table)


def write_training_run(root: str, model_id: str, tables: dict[str, DataFrame]) -> None:
    """Write each table (with a ``result_set`` column) under ``training/<table>`` by model and split."""
    for name, df in tables.items():
        _write_partitioned(df.withColumn("model_id", F.lit(model_id)),
                           training_run_path(root, name), ["model_id", "result_set"])


def read_training_table(spark: SparkSession, root: str, table: str, model_id: str,
                        schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("model_id", T.StringType()),
                         T.StructField("result_set", T.StringType())])
    return (spark.read.schema(full).parquet(training_run_path(root, table))
            .where(F.col("model_id") == model_id).drop("model_id"))


def scoring_run_path(root: str, table: str) -> str:
    return join_path(root, "scoring", table)


def write_scoring_run(root: str, model_id: str, run_date: dt.date | str, run_id: str,
                      tables: dict[str, DataFrame]) -> None:
    """Write each table of a scoring run under ``scoring/<table>`` by model, run date and run id."""
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    for name, df in tables.items():
        out = (df.withColumn("model_id", F.lit(model_id)).withColumn("run_date", F.lit(d))
               .withColumn("run_id", F.lit(run_id)))
        _write_partitioned(out, scoring_run_path(root, name), ["model_id", "run_date", "run_id"])


def read_scoring_table(spark: SparkSession, root: str, table: str, model_id: str,
                       run_date: dt.date | str, run_id: str, schema: T.StructType) -> DataFrame:
    """One table of one scoring run, read with its declared schema and partition filters."""
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    full = T.StructType([*schema.fields, T.StructField("model_id", T.StringType()),
                         T.StructField("run_date", T.DateType()),
                         T.StructField("run_id", T.StringType())])
    return (spark.read.schema(full).parquet(scoring_run_path(root, table))
            .where((F.col("model_id") == model_id) & (F.col("run_date") == F.lit(d))
                   & (F.col("run_id") == run_id))
            .drop("model_id", "run_date", "run_id"))


def read_scoring_run(spark: SparkSession, root: str, model_id: str, run_date, run_id: str) -> DataFrame:
    """Labels joined to scores by ``features_id`` for one scoring run."""
    labels = read_scoring_table(spark, root, "labels", model_id, run_date, run_id, LABELS_SCHEMA)
    scores = read_scoring_table(spark, root, "scores", model_id, run_date, run_id, SCORES_SCHEMA)
    return labels.join(scores, "features_id")


def member_risk_extract(scored: DataFrame, score: str = "prediction") -> DataFrame:
    """One row per member: largest age, smallest non-NULL county and state, the member's score."""
    return (scored.groupBy("member_id")
            .agg(F.max("age").cast("double").alias("age"), F.min("county_name").alias("county_name"),
                 F.min("state_code").alias("state_code"), F.max(score).cast("double").alias("prediction")))


def export_scores(df: DataFrame, path: str, columns=("member_id", "age", "county_name", "state_code",
                                                      "prediction"),
                  single_file: bool = True) -> None:
    """Write the outreach extract as headed CSV, text exactly as stored, NULL as an empty field.

    ``single_file`` writes one file through one writer task, which is what a
    delivery needs; the extract has one row per member, so its size follows
    the membership, not the claim volume. Without it every task writes its
    own headed part.
    """
    out = df.select(*columns)
    if single_file:
        out = out.repartition(1)  # the work before it stays distributed
    (out.write.mode("overwrite")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .csv(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with its declared schema (zip-like ids keep their leading zeros)."""
    return (spark.read.schema(EXPORT_SCHEMA).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


# NULL is written as \N, as many databases do; a text that looks like it gets one more backslash.
NULL_TEXT = r"\N"
_CSV = {"header": True, "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": NULL_TEXT, "emptyValue": "",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV files that :func:`read_csv` and other tools read back without loss.

    Every field is quoted, so texts keep their spaces, quotes and line breaks, and an empty text is not NULL.
    """
    texts = {f.name: F.regexp_replace(f.name, r"^(\\+N)$", r"\\$1") for f in df.schema if isinstance(f.dataType, T.StringType)}
    df.withColumns(texts).write.options(**_CSV).option("quoteAll", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tables written by :func:`write_csv` with their declared types."""
    rows = spark.read.schema(schema).options(**_CSV).option("multiLine", True).option("mode", "FAILFAST").csv(path)
    return rows.withColumns({f.name: F.regexp_replace(f.name, r"^\\(\\+N)$", "$1") for f in schema if isinstance(f.dataType, T.StringType)})

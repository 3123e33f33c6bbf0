"""Scoring of vitals readings as their exports arrive, with a saved classifier.

The classifier is fitted once on past readings and saved. The stream loads it
and appends one prediction per line to a table. Batches write partitions of
their own and leave out lines that earlier batches have scored, so a file that
is delivered again, a repeated batch or a restart adds nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from ..models.classify import fit_saved_tree
from ..session import read_or_none
from ..sources import vitals as vitals_src

LABEL = "temperature"
FEATURES = [m for m in vitals_src.MEASURES if m != LABEL]
SCORED = "file_name string, line_no int, label double, predicted double"


def fit_temperature_classifier(raw: DataFrame, path: str) -> bool:
    """Fit the temperature classes on all complete readings of the past and
    save the classifier, replacing an earlier one; False without any."""
    readings = vitals_src.typed_readings(raw).select("file_name", "line_no", *vitals_src.MEASURES).dropna()
    return fit_saved_tree(readings, LABEL, FEATURES, path)


def score_batch(batch: DataFrame, batch_id: int, model_path: str, table: str) -> None:
    """Append the predictions of one batch of raw readings."""
    spark = batch.sparkSession
    readings = vitals_src.typed_readings(batch).select("file_name", "line_no", *vitals_src.MEASURES).dropna(subset=FEATURES)
    earlier = read_or_none(spark, table)
    if earlier is not None:
        # statistics of the stored files leave most of them unread
        names = [row[0] for row in batch.select("file_name").distinct().collect()]
        earlier = earlier.where(F.col("file_name").isin(names) & (F.col("batch") < batch_id))
        readings = readings.join(earlier.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    scored = PipelineModel.load(model_path).transform(readings)
    (scored.select("file_name", "line_no", F.col(LABEL).alias("label"), F.col("predicted").cast("double"),
                   F.lit(batch_id).alias("batch")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))


def start_scoring_stream(spark: SparkSession, landing: str, checkpoint: str, model_path: str, table: str,
                         files_per_batch: int = 50, available_now: bool = True) -> StreamingQuery:
    """Score the exports in a landing folder of raw readings, oldest first.
    With ``available_now`` the stream stops when none is left."""
    text = [f"{c} string" for c in vitals_src.LINE_FIELDS]
    stream = (spark.readStream.schema(", ".join(["file_name string", "line_no int", *text]))
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: score_batch(batch, batch_id, model_path, table))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """All predictions so far: file_name, line_no, label and predicted."""
    scores = read_or_none(spark, table)
    return spark.createDataFrame([], SCORED) if scores is None else scores.drop("batch")

"""Registration submissions validated as a stream.

New submission files landing in a folder are read with Structured Streaming,
each micro-batch is validated (the same checks as ``validate_contacts``) and
written to two outputs, valid and invalid rows.  Every batch is written into
``<output>/batch=<id>/attempt=<uuid>``: a batch replayed after a restart
writes a second attempt instead of touching the first, and readers take one
committed attempt per batch, so a restart neither loses nor doubles rows.
The checkpoint records which files were consumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from caremarket.operators.quality import validate_contacts
from caremarket.session import list_dirs, path_exists
from caremarket.sources.tables import RAW_SCHEMAS

OUTPUTS = ("valid", "invalid")


def _verdicts(batch: DataFrame) -> DataFrame:
    return validate_contacts(batch, keep=["received_at"])


def _writer(out: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        checked = _verdicts(batch).persist()
        for status in OUTPUTS:
            (checked.where(F.col("status") == status).write.mode("errorifexists")
             .parquet(f"{out.rstrip('/')}/{status}/batch={batch_id:012d}/attempt={attempt}"))
        checked.unpersist()
    return write_batch


def _arriving(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(RAW_SCHEMAS["contacts"])
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing))


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint).queryName(f"contacts_{uuid.uuid4().hex[:6]}")
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")).start()


def start_validation(spark: SparkSession, landing: str, out: str, checkpoint: str,
                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the validation stream over the files of ``landing``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling the folder.
    """
    src = _arriving(spark, landing, files_per_batch)
    return _start(src.writeStream.foreachBatch(_writer(out)), checkpoint, available_now)


def read_output(spark: SparkSession, out: str, status: str) -> DataFrame | None:
    """One committed attempt per batch of one output."""
    root = f"{out.rstrip('/')}/{status}"
    paths = []
    for b in list_dirs(spark, root):
        for a in list_dirs(spark, f"{root}/{b}"):
            p = f"{root}/{b}/{a}"
            if path_exists(spark, f"{p}/_SUCCESS"):
                paths.append(p)
                break
    if not paths:
        return None
    return spark.read.parquet(*paths)


def start_latest_verdicts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep each person's latest verdict up to date as their forms arrive, late and repeated ones included.

    A person is an email address without its case and padding; forms without one
    are left out. The running state is a row for each person, their latest form by
    ``submitted_at`` and then id, and their number of forms. It has no watermark, for a
    form counts however late it comes. Every batch stores the persons it changed.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/latest/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")
    forms = _arriving(spark, landing, files_per_batch).withColumn("email", F.lower(F.trim("email_address"))).where("email != ''")
    last = F.max(F.struct("submitted_at", "contact_id", "status", "reason")).alias("last")
    latest = validate_contacts(forms, keep=["email", "submitted_at"]).groupBy("email").agg(last, F.count("*").alias("forms"))
    return _start(latest.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, available_now)


def latest_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """The stored verdict of every person: of their updates, the one that counts the most forms."""
    updates = read_output(spark, out, "latest")
    if updates is None:
        return spark.createDataFrame([], "email string, contact_id bigint, status string, reason string, submitted_at timestamp, forms bigint")
    newest = updates.groupBy("email").agg(F.max_by("last", "forms").alias("last"), F.max("forms").alias("forms"))
    return newest.select("email", "last.contact_id", "last.status", "last.reason", "last.submitted_at", "forms")


def final_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """The final verdict per contact over both outputs: the latest submission wins."""
    parts = [d for d in (read_output(spark, out, s) for s in OUTPUTS) if d is not None]
    if not parts:
        return spark.createDataFrame([], "contact_id bigint, status string, reason string, profile string")
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    best = u.groupBy("contact_id").agg(F.max(F.struct("received_at", "status", "reason", "profile")).alias("b"))
    return best.select("contact_id", F.col("b.status").alias("status"),
                       F.col("b.reason").alias("reason"), F.col("b.profile").alias("profile"))

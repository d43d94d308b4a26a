"""Streaming intake: validate, number and append submissions as they arrive.

The register knows the submissions that any writer has handled, so a copy that arrives
again, however late, is not appended twice and the stream itself keeps no state.  Each
micro-batch writes under its own name: a replayed batch finds what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from officeflow.operators import intake as I
from officeflow.sources import tables
from officeflow.sources.storage import new_run_folder
from officeflow.streaming.common import read_stream, run_until_done, start


def intake_stream(spark: SparkSession, source_folder: str, register: str, base: DataFrame,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming intake into ``register``; return its rows that came from submissions.

    A register without rows first takes those of ``base``.
    """
    I.bootstrap(spark, register, base, seed=())
    folder = register.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        I.append_submissions(spark, batch, register, f"stream-{batch_id}", f"{folder}/quarantine")

    stream = read_stream(spark, source_folder, "staff_forms", max_files_per_trigger)
    query = start(stream, handle, f"{folder}/_checkpoint", trigger, name="intake")
    if trigger is None:
        run_until_done(query)
    return I.submitted_rows(spark, register)


def stream_staff_intake(spark: SparkSession, root: str, register: str | None = None) -> DataFrame:
    staff = tables.read_table(spark, root, "staff")
    return intake_stream(spark, root, register or new_run_folder(spark, "stream-intake"), staff)

"""Export text reports for external consumers, each to a subdirectory with a stable name."""

from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from tunetally.sources import files


def export_reports(
    lines: DataFrame, report_names: Sequence[str], output_dir: str
) -> DataFrame:
    """Write `lines` (report, line) to `<output_dir>/report=<name>` and read them back.

    All files are staged outside `output_dir` first, so a failed write leaves the previous export
    intact. Each report in `report_names` then replaces its previous version. Nothing is deleted:
    old reports are archived under `<output_dir>.history`, and other entries are left untouched.
    """
    spark = lines.sparkSession
    output_dir = output_dir.rstrip("/")
    run_dir = f"{output_dir}.history/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
    lines.write.partitionBy("report").text(f"{run_dir}/draft")
    staged = files.list_names(spark, f"{run_dir}/draft")
    existing = files.list_names(spark, output_dir)
    published_paths = []
    for partition in (f"report={report}" for report in report_names):
        if partition in existing:
            files.move(
                spark, f"{output_dir}/{partition}", f"{run_dir}/replaced/{partition}"
            )
        if partition in staged:
            files.move(
                spark, f"{run_dir}/draft/{partition}", f"{output_dir}/{partition}"
            )
            published_paths.append(f"{output_dir}/{partition}")
    if not published_paths:
        return lines.limit(0)
    published_df = spark.read.option("basePath", output_dir).text(published_paths)
    return published_df.select("report", "value").toDF("report", "line")

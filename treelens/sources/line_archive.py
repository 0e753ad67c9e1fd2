"""Restore review files from the archive table (file_name, line_no, line_text) for reprocessing."""

from pyspark.sql import DataFrame

from treelens.operators.frames import aggregate
from treelens.operators.joins import lookup_join
from treelens.sources.folders import Folder
from treelens.sources.review_files import RESTORED_MARKER
from treelens.workspace import ScratchScope, measure

LINES_PER_VOLUME = 250_000


def restore_files(
    archive: DataFrame, folder: str, lines_per_volume: int = LINES_PER_VOLUME
) -> None:
    """Append the archived files to `folder`, split into volumes that `read_lines` can read in place.

    Each volume is written by one task, so very large files are written in parallel and need no renaming.
    """
    with ScratchScope():
        first_lines = measure(
            aggregate(archive, ["file_name"], "min(line_no) AS first_line")
        )
        volume = f"(line_no - first_line) DIV {lines_per_volume} AS volume"
        lines = lookup_join(archive, first_lines, ["file_name"]).selectExpr(
            "file_name", volume, "line_no", "line_text"
        )
        sorted_df = lines.repartition("file_name", "volume").sortWithinPartitions(
            "file_name", "volume", "line_no"
        )
        writer = (
            sorted_df.drop("line_no")
            .write.partitionBy("file_name", "volume")
            .option("maxRecordsPerFile", 0)
        )
        writer.mode("append").text(folder, compression="snappy")
    Folder(archive.sparkSession, folder).first_written(RESTORED_MARKER, "")

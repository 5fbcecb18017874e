"""The landing zone for pending log files and the archive of processed ones."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_replace,
    split,
    timestamp_millis,
    when,
    xxhash64,
)

from turnmart.sources.files import FileStore
from turnmart.sources.jsonl import read_lines

RAW_DIR = "raw"
ARCHIVE_DIR = "archive"


class LandingZone:
    """Uploads under ``root``: pending ones in ``raw/`` and processed ones in ``archive/``.

    An upload is an ``entry`` in one of these directories: a JSONL file, or a directory of them.
    Names starting with a dot or an underscore are ignored, so in-progress uploads can use them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.waiting = f"{root.rstrip('/')}/{RAW_DIR}"
        self.archived = f"{root.rstrip('/')}/{ARCHIVE_DIR}"
        self.files = FileStore(spark, root)

    def listing(self) -> DataFrame:
        """List the pending uploads and any archived uploads with the same names.

        The archive is unbounded, so it is never listed. An upload's ``file_id`` is a hash of its
        name and modification time, so re-uploading the same name counts as a new upload.
        """
        pending = self.files.entries(self.waiting)
        archived_flags = self.files.each_exists(
            [f"{self.archived}/{e.name}" for e in pending]
        )
        entries = pa.table(
            {
                "entry": pa.array([entry.name for entry in pending], pa.string()),
                "modified_ms": pa.array(
                    [entry.modified_ms for entry in pending], pa.int64()
                ),
                "archived": pa.array(archived_flags, pa.bool_()),
            }
        )
        folders = when(col("archived"), lit([RAW_DIR, ARCHIVE_DIR])).otherwise(
            lit([RAW_DIR])
        )
        listing_df = self.spark.createDataFrame(entries).withColumn(
            "folder", explode(folders)
        )
        return listing_df.select(
            xxhash64("folder", "entry", "modified_ms").alias("file_id"),
            col("entry").alias("file_name"),
            "folder",
            timestamp_millis("modified_ms").alias("landed_at"),
            "entry",
        )

    def lines(self, uploads_df: DataFrame) -> DataFrame:
        """Read the lines of the given pending uploads, each with its ``entry``."""
        paths = [
            f"{self.waiting}/{row.entry}"
            for row in uploads_df.select("entry").collect()
        ]
        path_parts = split(
            regexp_replace("source_file", r"^[^:/]+:(//[^/]*)?/", ""), "/"
        )
        entry = path_parts[self.files.depth(self.waiting)]
        return read_lines(self.spark, paths).withColumn("entry", entry)

    def archive(self, uploads_df: DataFrame) -> None:
        """Move the given uploads to the archive if they are still pending.

        Archived uploads are never overwritten: a colliding name is prefixed with the ``file_id``.
        """
        pending_names = set(self.files.names(self.waiting))
        upload_rows = (
            uploads_df.select("entry", "file_id").collect() if pending_names else []
        )
        rows_by_path = {
            f"{self.waiting}/{row.entry}": row
            for row in upload_rows
            if row.entry in pending_names
        }
        colliding_paths = self.files.move_all(
            {p: f"{self.archived}/{rows_by_path[p].entry}" for p in rows_by_path}
        )
        for path in colliding_paths:
            self.files.move(
                path,
                f"{self.archived}/{rows_by_path[path].file_id}-{rows_by_path[path].entry}",
            )

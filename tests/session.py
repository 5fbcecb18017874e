"""SparkSession setup for tests."""

from pyspark.sql import SparkSession

from turnmart.session import build_session


def create_local_session() -> SparkSession:
    """Create a local session with a half-hour UTC offset to expose reliance on its time zone."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark

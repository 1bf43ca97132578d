"""SparkSession factory with defaults tuned for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Static settings, fixed at session startup. The last two reduce overhead in jobs with many small steps.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# SQL defaults, applied only when the cluster configuration does not set them.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "blotter", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and ``spark.checkpoint.dir`` normally come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark

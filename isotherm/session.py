"""Session settings the jobs are designed for.

The jobs run on any session; these are the settings they assume on a
cluster: adaptive execution (runtime re-planning, coalescing of small shuffle
partitions, splitting of skewed join partitions), UTC session time and no
web UI. ``checkpoint_dir`` must be a folder every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "isotherm", checkpoint_dir: str | None = None,
                  **conf: str) -> SparkSession:
    """Get or create a session with :data:`DEFAULTS`, overridden by ``conf``.

    Keys in ``conf`` use underscores for dots (``spark_sql_shuffle_partitions``)
    or may be passed as a dict via ``**{"spark.x": "y"}``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    settings.update({k.replace("_", ".") if "." not in k else k: v for k, v in conf.items()})
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

"""Session settings for the jobs.

The jobs work on any session; these are the settings they are tuned for.
Adaptive execution re-plans joins and shuffles with runtime sizes: it
coalesces small shuffle partitions, switches a join to broadcast only when
the measured side is under the broadcast threshold, and splits skewed join
partitions (a guest customer on many orders, a hot stock row).
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Size-checked broadcast: only sides measured under 64 MB are broadcast.
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Object-store access keys come from the standard environment variables.
S3_ENV = {
    "AWS_ACCESS_KEY_ID": "spark.hadoop.fs.s3a.access.key",
    "AWS_SECRET_ACCESS_KEY": "spark.hadoop.fs.s3a.secret.key",
    "AWS_ENDPOINT_URL": "spark.hadoop.fs.s3a.endpoint",
}


def storage_conf(env: dict[str, str] | None = None) -> dict[str, str]:
    """Hadoop settings for ``s3a://`` locations, with credentials from the environment."""
    env = os.environ if env is None else env
    conf = {}
    for var, key in S3_ENV.items():
        if env.get(var):
            conf[key] = env[var]
    if "spark.hadoop.fs.s3a.endpoint" in conf:
        conf["spark.hadoop.fs.s3a.path.style.access"] = "true"
    return conf


def build_session(app_name: str = "lakeshift", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the job settings, storage credentials and any ``extra`` settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf.update(storage_conf())
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()

"""SparkSession helpers: config defaults, temporary overrides and session creation for the CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

AQE_ENABLED = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Languages whose JVM casing rules do not always lowercase "I" to an ASCII "i".
_SPECIAL_CASING_LANGUAGES = ("az", "lt", "tr")


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply two performance defaults unless already configured. Neither affects results."""
    language = spark._jvm.java.util.Locale.getDefault().getLanguage()
    defaults = {
        # ICU's case tables take seconds to load in each JVM, and only ASCII case matters here.
        "spark.sql.icu.caseMappings.enabled": str(
            language in _SPECIAL_CASING_LANGUAGES
        ).lower(),
        # Searching text costs far more than opening a file, so small inputs are worth splitting.
        "spark.sql.files.openCostInBytes": "256k",
    }
    _set_defaults(spark, defaults)
    return spark


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries started in the block keep their own copy."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def choose_partition_count(spark: SparkSession, requested_partitions: int) -> int:
    """Return the partition count to use when AQE cannot coalesce small partitions.

    Use the larger of ``requested_partitions`` and the default parallelism, capped at
    ``spark.sql.shuffle.partitions``.
    """
    target_partitions = max(requested_partitions, spark.sparkContext.defaultParallelism)
    return min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session, or create one with the ``spark-submit`` master and resources."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(f"fantally {app_name}")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", "ERROR"))
    if spark.sparkContext.master.startswith("local"):
        # Each micro-batch opens one state store per shuffle partition (200 by default).
        _set_defaults(
            spark, {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        )
    return tune_session(spark)

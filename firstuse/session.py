"""SparkSession setup for the CLI and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results: the library returns the same rows in any session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Session config key and default for the maximum number of concurrent model fits or reports.
CONCURRENT_JOBS_SETTING = "spark.firstuse.concurrentJobs"
CONCURRENT_JOBS = 16


def build_session(
    app_name: str = "firstuse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and checkpoint directory come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def concurrent_jobs(spark: SparkSession) -> int:
    """Return the maximum number of concurrent jobs for this session."""
    return int(spark.conf.get(CONCURRENT_JOBS_SETTING, str(CONCURRENT_JOBS)))


def in_parallel[T](spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    A model fit is a long sequence of short jobs that leaves most executors idle, so fits and small
    reports run concurrently. The threads inherit the caller's job group and can be cancelled with it.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(concurrent_jobs(spark)) as pool:
        return list(
            pool.map(lambda task: task(), [make_inheritable(task) for task in tasks])
        )

"""Spark session setup for the CLI and concurrent execution of independent actions."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# No setting in this module affects results. These can only be set at Spark startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Loads and iterative jobs reuse more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Values set through `spark-submit` take precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state holds a row per title or update, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master, memory and partition counts to `spark-submit`."""
    settings = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = (
        SparkSession.builder.appName("creditroll").config(map=settings).getOrCreate()
    )
    for key in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    return spark


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the config that a job can change without affecting others."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def trim_native_heap(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the operating system.

    Planning many steps keeps the JIT compiler busy, and the C allocator retains the memory it used.
    That memory is off-heap but counts towards container limits. Not all JVMs support the command.
    """
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J cannot access the implementation class, so look up the method on its public interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        log.debug(
            "Returning freed memory: %s", invoke_method.invoke(mbean_server, arguments)
        )
    except Py4JJavaError:
        log.debug("Returning freed memory: not offered by this JVM")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks overlap with other work.

    Returns results in input order. Exceptions are raised only after all actions have finished.
    """
    # Each wrapper holds its own copy of the local properties, where Spark keeps execution IDs.
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]

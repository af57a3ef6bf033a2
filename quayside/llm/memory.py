"""Utilities for keeping jobs with many steps within the memory limits of small containers."""

import gc
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already set.

    Each task holds several off-heap copies of a batch, and the default batch size is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def release_unused_memory(spark: SparkSession) -> None:
    """Release driver JVM memory left over from completed steps.

    Spark frees unused broadcasts and checkpoints only after a full GC, which the JVM defers while
    the heap can grow. The C allocator also retains memory freed by compiler and network threads.
    """
    runtime = spark._jvm.Runtime.getRuntime()
    if runtime.totalMemory() > 0.55 * runtime.maxMemory():
        gc.collect()
        runtime.gc()
    with suppress(Py4JError):  # The command is only available in newer JVMs on Linux.
        _run_diagnostic_command(spark, "systemTrimNativeHeap")


def _run_diagnostic_command(spark: SparkSession, command: str) -> str:
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = command
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Use reflection: Py4J resolves methods on the concrete class, but only the interface is public.
    methods = jvm.Class.forName("javax.management.MBeanServerConnection").getMethods()
    return next(m for m in methods if m.getName() == "invoke").invoke(
        mbean_server, arguments
    )

"""Distinguish storage and cluster failures from errors caused by an expression or its data.

Error messages can contain input data, so they are never parsed. Classification relies on the cause
chain: the exception classes and their Spark error conditions.
"""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# SQLSTATE classes for data exceptions, invalid statements, and errors raised explicitly by a statement.
_EXPRESSION_SQLSTATES = ("22", "42", "P0")
_CLUSTER_ERROR_CONDITIONS = ("FAILED_READ_FILE", "SPARK_JOB_CANCELLED")
_CLUSTER_EXCEPTION_CLASSES = {
    "java.io.IOException",
    "java.io.UncheckedIOException",
    "java.lang.InterruptedException",
    "java.lang.OutOfMemoryError",
    "java.util.concurrent.TimeoutException",
    "org.apache.spark.TaskKilledException",
    "org.apache.spark.shuffle.FetchFailedException",
}
_SPARK_EXCEPTION = "org.apache.spark.SparkException"
_SPARK_THROWABLE = "org.apache.spark.SparkThrowable"


def is_cluster_fault(error: Exception) -> bool:
    """Return whether ``error``, one of ``SPARK_ERRORS``, is a storage or cluster failure.

    The outermost classifiable cause takes precedence, since a parser may report malformed input as an
    IOException. A job aborted with no error condition and no cause has lost its executors or its session.
    """
    for cause in _iter_causes(error):
        type_names = set(_iter_type_names(cause.getClass()))
        is_spark_throwable = _SPARK_THROWABLE in type_names
        condition, sql_state = (
            (cause.getCondition() or "", cause.getSqlState() or "")
            if is_spark_throwable
            else ("", "")
        )
        if (
            condition.startswith(_CLUSTER_ERROR_CONDITIONS)
            or type_names & _CLUSTER_EXCEPTION_CLASSES
        ):
            return True
        if sql_state.startswith(_EXPRESSION_SQLSTATES):
            return False
        if (
            _SPARK_EXCEPTION in type_names
            and not condition
            and cause.getCause() is None
        ):
            return True
    return False


def _iter_causes(error: Exception) -> Iterator[JavaObject]:
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _iter_type_names(java_class: JavaObject) -> Iterator[str]:
    """Yield the names of a Java class, its superclasses, and the interfaces they declare."""
    while java_class is not None:
        yield from (
            java_type.getName()
            for java_type in (java_class, *java_class.getInterfaces())
        )
        java_class = java_class.getSuperclass()

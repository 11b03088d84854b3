"""Bind an output path to the scope filters that produced its results."""

from pyspark.sql import SparkSession

from deadhead.operators.scope import Scope
from deadhead.workspace import read_text_file, write_text_file


class ScopeMismatchError(ValueError):
    """Raised when an output was written with different branch, status or driver filters than the current run."""


def bind_output_scope(spark: SparkSession, output: str, scope: Scope) -> None:
    """Bind ``output`` to the filters in ``scope``, so that no run overwrites full weeks with partial results.

    Later runs may select any weeks, but raise `ScopeMismatchError` if any other filter differs.
    """
    stored_filters = read_text_file(spark, f"{output}/_scope")
    if not stored_filters:
        write_text_file(spark, f"{output}/_scope", scope.describe_tests())
    elif stored_filters != scope.describe_tests():
        raise ScopeMismatchError(
            f"{output} is kept for {stored_filters}; use another output for {scope.describe_tests()}"
        )

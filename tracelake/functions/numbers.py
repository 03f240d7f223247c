"""Division helpers that avoid the precision and divide-by-zero pitfalls of Spark's `/` operator."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, try_divide


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division on integers or intervals, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, since decimal division would keep only six decimal places. Return null if `divisor` is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))

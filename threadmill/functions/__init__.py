"""Column expressions and small vectorized helpers used by the operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Inside Spark's higher-order functions a captured column expression is evaluated
    again for every array element; binding it first keeps per-row work linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)

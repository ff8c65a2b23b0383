"""Array expression helpers that Spark does not provide: let-binding and prefix scan."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass (Hillis and Steele, 1986).

    Appending to an accumulator instead would copy it for every element.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(levels, lambda level: F.pow(2, level).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)

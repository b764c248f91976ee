"""Tail probabilities of the t and chi-square distributions as column expressions.

They call the special functions of Apache Commons Math, which ships with
Spark, through ``java_method``; evaluation stays in the JVM and needs no
Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("java_method", F.lit(cls), F.lit(method), *args).cast("double")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``df`` degrees: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = df / (df + t * t)
    p = _java("org.apache.commons.math3.special.Beta", "regularizedBeta",
              x.cast("double"), (df / 2).cast("double"), F.lit(0.5))
    return F.when(t.isNull() | df.isNull() | (df <= 0), None).otherwise(p)


def chi_square_upper_p(statistic: Column, degrees: Column) -> Column:
    """P(X > statistic) for a chi-square variable: Q(degrees/2, statistic/2)."""
    p = _java("org.apache.commons.math3.special.Gamma", "regularizedGammaQ",
              (degrees / 2).cast("double"), (statistic / 2).cast("double"))
    return F.when(statistic.isNull() | degrees.isNull() | (degrees <= 0), None).otherwise(p)

"""Numerically stable logistic maths as column expressions.

``exp`` overflows for margins above about 709, so the loss and the probability
are written in forms that stay finite for every margin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def softplus(z: Column) -> Column:
    """ln(1 + e^z) without overflow: max(z, 0) + ln(1 + e^-|z|)."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def log_loss_term(z: Column, y: Column) -> Column:
    """One document's negative log-likelihood, ln(1 + e^z) - y*z."""
    return softplus(z) - y.cast("double") * z


def sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z), evaluated on the side where the exponent is not positive."""
    e = F.exp(-F.abs(z))
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + e)).otherwise(e / (F.lit(1.0) + e))

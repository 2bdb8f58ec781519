"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the output's bytes
over what it has.  Each document then appears k times, where k is drawn from a
Poisson distribution with that rate by inverting it at a hash of the document,
so a rerun draws the same counts.  The copies leave in a random global order.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..operators.joins import join_small
from .common import stored


def poisson_steps(rate: float) -> np.ndarray:
    """P(count <= k) for k = 0, 1, … up to where the rest is below double precision."""
    if not rate > 0:
        return np.ones(1)
    k = np.arange(int(rate + 12 * np.sqrt(rate) + 30))
    logs = k * np.log(rate) - rate - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.minimum(np.cumsum(np.exp(logs)), 1.0)


@F.pandas_udf(ArrayType(DoubleType()))
def _steps(rates: pd.Series) -> pd.Series:
    return rates.map(poisson_steps)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """One row per source: its bytes, target share and repetition rate.

    ``weights`` gives target weights by source name (sources it leaves out get
    none); without it, a source weighs its bytes to the power ``smoothing``.
    The output holds about ``epochs`` times the input's bytes.  Null sources
    count as one source, whose weight is that of the name ``''``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"))
    if weights is None:
        weight = F.pow(F.col("bytes").cast("double"), F.lit(smoothing))
    else:
        table = F.create_map(*[F.lit(x) for name, w in weights.items() for x in (name, float(w))]) if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(table[F.coalesce("source", F.lit(""))], F.lit(0.0))
    total = sizes.withColumn("weight", weight).agg(F.sum("weight").alias("all_weight"), F.sum("bytes").alias("all_bytes")).first()
    share = F.when(F.lit(total["all_weight"] or 0.0) > 0, weight / F.lit(total["all_weight"] or 1.0)).otherwise(0.0)
    return sizes.withColumn("share", share).withColumn("rate", F.col("share") * F.lit(float(epochs * (total["all_bytes"] or 0))) / F.col("bytes"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.7, epochs: float = 1.0, seed: int = 42) -> DataFrame:
    """Copies of ``docs`` rows so that sources take their target shares, in random global order.

    Adds ``copy`` (from 1), replacing a column of that name.  Rows with equal
    doc_id and equally long texts are drawn alike, also those without a doc_id.
    See ``repetition_rates`` for weights.
    """
    own = [c for c in docs.columns if c != "copy"]
    rates = repetition_rates(docs, weights, smoothing, epochs).select(F.col("source").alias("__source"), _steps("rate").alias("__steps"))
    rates = stored(rates, "rates")  # one row per source
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.octet_length("text")), 11) * F.lit(2.0**-53)
    drawn = join_small(docs.select(*[F.col(f"`{c}`") for c in own]), rates, F.col("source").eqNullSafe(F.col("__source")), "inner")
    times = F.size(F.filter("__steps", lambda step: step <= draw))
    copies = drawn.withColumn("__times", times).where("__times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return copies.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order").select(*[F.col(f"`{c}`") for c in own], "copy")

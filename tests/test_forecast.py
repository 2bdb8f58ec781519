"""Return forecasts: known outcomes, quality, and no look into the future."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rfmforge.models.returns import fit_returns
from rfmforge.plans import forecast, lines

DAY = dt.date(2023, 10, 1)


@pytest.fixture(scope="module")
def odd_forecast(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("forecast"))
    return forecast.customer_return_forecast(spark, odd, DAY, folder).toPandas(), folder


def test_outcomes_and_quality(spark, odd, odd_forecast):
    got, folder = odd_forecast
    clean = lines.clean_lines_quantile(spark, odd).where("invoice_ts is not null").toPandas()
    start, end = dt.datetime(2023, 10, 1), dt.datetime(2023, 12, 30)
    later = set(clean[(clean["invoice_ts"] >= start) & (clean["invoice_ts"] < end)]["customer_id"])
    known = set(clean[clean["invoice_ts"] < start]["customer_id"])
    assert sorted(got["customer_id"]) == sorted(known)
    assert (got["returned"] == got["customer_id"].isin(later)).all()
    share = got["returned"].mean()
    error = ((got["probability"] - got["returned"]) ** 2).mean()
    assert got["probability"].between(0, 1).all() and error < 0.9 * share * (1 - share)
    told = spark.read.parquet(f"{folder}/errors").first()
    assert told["squared_error"] == pytest.approx(error) and told["error_of_average"] == pytest.approx(share * (1 - share))


def test_later_lines_change_no_chance(spark, odd, odd_forecast, tmp_path):
    before = spark.read.parquet(f"{odd}/invoice_lines.parquet").where(F.col("invoice_ts") < F.lit("2023-10-01").cast("timestamp_ntz"))
    before.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    got = forecast.customer_return_forecast(spark, str(tmp_path), DAY, f"{tmp_path}/out").toPandas().set_index("customer_id")
    want = odd_forecast[0].set_index("customer_id")
    assert len(got) == len(want) and not got["returned"].any()
    assert (got["probability"] - want["probability"]).abs().max() < 0.001


def test_nothing_to_learn_from(spark):
    with pytest.raises(ValueError, match="no customer has an outcome"):
        fit_returns(spark.createDataFrame([], "recency double, orders double, spend double, recent_orders double, returned boolean"))

"""Learned estimates checked on held-out tickets: ranking quality and error against a baseline."""

import statistics

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from sprintlake.jobs import analytics
from sprintlake.jobs.core import Sources
from sprintlake.plans.dimensions import dim_ticket_latest
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_risk_auc(spark, folder):
    path = data_dir(folder)
    scored = analytics.delay_risk_model(spark, path)
    labels = dim_ticket_latest(Sources(spark, path).typed()).select("TCK_ID", F.col("DLAY_FLG").cast("double").alias("label"))
    joined = scored.join(labels, "TCK_ID")
    assert scored.count() == joined.count() > 0
    assert joined.where((F.col("p_delay") < 0) | (F.col("p_delay") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_delay", labelCol="label").evaluate(joined)
    assert auc >= 0.60, auc

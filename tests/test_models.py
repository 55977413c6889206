"""The eviction model beats chance on held-out tasks."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tracelens.operators import models
from tracelens.sources.tables import read_table


def test_held_out_auc(spark, data_dir):
    te = read_table(spark, f"{data_dir}/sf0.1", "task_events")
    fold = F.pmod(F.xxhash64("job_id", "task_index"), F.lit(5))
    train, test = te.where(fold != 0), te.where(fold == 0)
    model = models.fit_eviction_model(train)
    scored = model.transform(models.eviction_training_rows(test))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6


def test_scores_every_task(spark, data_dir):
    te = read_table(spark, f"{data_dir}/sf0.01", "task_events")
    scores = models.eviction_risk_model(te)
    n_tasks = te.select("job_id", "task_index").distinct().count()
    assert scores.count() == n_tasks
    lo, hi = scores.agg(F.min("eviction_risk"), F.max("eviction_risk")).first()
    assert 0.0 <= lo <= hi <= 1.0

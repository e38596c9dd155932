"""Streaming scoring equals batch scoring and survives a stop and restart."""

from __future__ import annotations

import os

from reviewlens.operators.models import score, sentiment_chain
from reviewlens.plans import jobs
from reviewlens.streaming import scoring

from test_models import corpus

SCHEMA = "id bigint, product_id string, posted_at timestamp, review string"


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.json(os.path.join(folder, name))


def test_stream_restart_no_loss_no_duplicates(spark, workdir):
    model = sentiment_chain(["the"], tokenizers=("whitespace",)).fit(jobs.training_rows(corpus(spark)))
    source = os.path.join(workdir, "arrivals")
    os.makedirs(source)
    import datetime as dt
    t = dt.datetime(2015, 1, 1)
    # Made-up arrivals, including a re-sent copy, a late row and a null review.
    first = [(1, "PX1", t, "great fun"), (2, "PX1", t, "awful"), (2, "PX1", t, "awful")]
    second = [(3, None, None, None), (4, "PX2", t - dt.timedelta(days=30), "loved it")]
    schema = spark.createDataFrame([], SCHEMA).schema
    write_batch(spark, source, "b1", first)
    sink, ckpt = os.path.join(workdir, "sink"), os.path.join(workdir, "ckpt")
    q = scoring.start_scoring(spark, model, source + "/*", schema, sink, ckpt)
    scoring.run_to_completion(q)
    assert scoring.read_sink(spark, sink).count() == 3
    write_batch(spark, source, "b2", second)
    q = scoring.start_scoring(spark, model, source + "/*", schema, sink, ckpt)
    scoring.run_to_completion(q)
    streamed = scoring.read_sink(spark, sink)
    assert streamed.count() == 5
    batch = score(model, spark.createDataFrame(first + second, SCHEMA).fillna({"review": ""}),
                  ["id", "product_id", "posted_at"])
    key = lambda r: (r["id"], r["probability"], r["prediction"])
    assert sorted(map(key, streamed.collect())) == sorted(map(key, batch.collect()))

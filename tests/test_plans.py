"""Physical plans: pruned scans, pushed filters, no row-at-a-time Python, no whole-run windows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from reviewlens.operators import evaluation as E
from reviewlens.operators.models import baseline_chain, sentiment_chain
from reviewlens.plans import jobs, queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(queries.auc_from_predictions(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("score" not in s for s in schemas)


def test_run_filter_is_pushed_to_the_scan(spark, sf001):
    run = queries.model_outputs(spark, sf001).filter(F.col("run_id") == queries.SUBMISSION_RUN).select("id")
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in plan_text(run)


def test_running_sums_window_is_bucketed(spark, sf001):
    text = plan_text(E.auc_from_scores(queries.model_outputs(spark, sf001)))
    windows = [line for line in text.split("\n") if "Window [" in line]
    assert windows
    for line in windows:
        # Either partitioned by bucket, or a running offset over the per-bucket totals table.
        partition = re.search(r"\], \[([^\]]*)\], \[[^\]]*\]\s*$", line).group(1)
        assert "__bucket" in partition or "__tot_" in line


def test_baseline_chain_has_no_python(spark, sf001):
    model = baseline_chain(reg_params=(0.01,)).fit(queries.training(spark, sf001))
    text = plan_text(model.transform(queries.unlabeled(spark, sf001)))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_sentiment_chain_uses_only_arrow_python(spark, sf001):
    chain = sentiment_chain(queries.stop_words(spark, sf001), tokenizers=("whitespace",))
    text = plan_text(chain.prepare(queries.unlabeled(spark, sf001)))
    assert "BatchEvalPython" not in text
    assert text.count("ArrowEvalPython") == 1


def test_union_is_by_name_without_shuffle(spark, sf001):
    text = plan_text(queries.union_corpora(spark, sf001))
    assert "Exchange" not in text and "Union" in text
    assert jobs.ALGORITHMS == ("sentimental", "baseline")

"""Command line: train and predict, or train and evaluate, from review files.

    python -m reviewlens --algorithm baseline \
        --train data/labeledTrainData.tsv --test data/testData.tsv --output data/output --evaluate

    spark-submit --py-files reviewlens.zip reviewlens/__main__.py --algorithm sentimental ...

``--fit`` (the default) tunes on every labelled row and writes submission lines to
``<output>_<epoch seconds>``; ``--evaluate`` tunes on 60%, writes the area under
ROC of the other 40% to ``<output>_metrics_<epoch seconds>`` and scores the test
file with that model. ``--sample`` first keeps a repeatable 10% of each file by id.
"""

from __future__ import annotations

import argparse

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from reviewlens.operators.bounded import word_list
from reviewlens.operators.splits import sample_by_id
from reviewlens.plans import jobs
from reviewlens.sources import readers

SAMPLE_FRACTION = 0.1


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="reviewlens", description="Review sentiment classification on Spark")
    p.add_argument("--algorithm", default="sentimental", choices=jobs.ALGORITHMS)
    p.add_argument("--train", default="data/labeledTrainData.tsv", help="labelled review file")
    p.add_argument("--label-column", default="label", help="name of the label column in the labelled file")
    p.add_argument("--test", default="data/testData.tsv", help="unlabelled review file")
    p.add_argument("--output", default="data/output", help="output path prefix")
    p.add_argument("--work", default=None, help="folder for intermediate tables (default <output>_work)")
    mode = p.add_mutually_exclusive_group()
    mode.add_argument("--evaluate", dest="evaluate", action="store_true")
    mode.add_argument("--fit", dest="evaluate", action="store_false")
    p.add_argument("--sample", action="store_true", help="keep a repeatable 10%% of each file by id")
    p.add_argument("--stop-words", default=None, help="Parquet table with a 'term' column (default: English list)")
    p.set_defaults(evaluate=False)
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("reviewlens").getOrCreate()
    if args.stop_words:
        stop_words = word_list(spark.read.parquet(args.stop_words), "term")
    else:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    labeled = readers.read_labeled_tsv(spark, args.train, label_col=args.label_column)
    unlabeled = readers.read_unlabeled_tsv(spark, args.test)
    if args.sample:
        labeled = sample_by_id(labeled, SAMPLE_FRACTION)
        unlabeled = sample_by_id(unlabeled, SAMPLE_FRACTION)
    work = args.work or f"{args.output}_work"
    run = jobs.train_and_evaluate if args.evaluate else jobs.train_and_predict
    out = run(spark, labeled, unlabeled, args.output, work, args.algorithm, stop_words)
    print(f"submission lines: {out.submission_folder}")
    if out.metrics_folder:
        print(f"metrics: {out.metrics_folder}")


if __name__ == "__main__":
    main()

"""reviewlens: review sentiment classification on Apache Spark.

The package reads review corpora (tab-separated files, JSON lines, Parquet),
cleans and tokenises the text with native Spark expressions, builds hashed or
vocabulary TF-IDF features, trains and tunes Spark ML classifiers, scores
corpora in batch or as a stream, and evaluates scored runs with distributed
aggregates (AUC, ROC curves, confusion matrices, per-class reports).

Sub-packages:

* ``sources``   - readers and writers for corpora, predictions and metrics.
* ``functions`` - Column-level building blocks (markup removal, tokenisers,
  negation marking, stemming, hashing helpers).
* ``operators`` - DataFrame-level operators and Spark ML stages built from them
  (features, splits, models, tuning, evaluation, lexicon scoring).
* ``plans``     - reusable plan shapes (ordered prefix sums) and the end-to-end
  jobs and named queries.
* ``streaming`` - Structured Streaming scoring with a restartable checkpoint.
"""

__version__ = "0.1.0"

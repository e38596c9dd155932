"""Evaluation of scored runs as distributed aggregates.

Every function takes a scored table with one or more group columns (a run id),
a true label (1.0 positive, 0.0 negative, null unknown), and a continuous score
and/or a hard 0/1 prediction. Rows with a null label are ignored and repeated
rows count each time.

Score-ordered metrics first collapse rows to one row per (group, distinct score)
with map-side partial aggregation, then use bucketed running sums
(:mod:`reviewlens.plans.ordered`), so no step holds a whole run in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.plans.ordered import add_range_bucket, join_per_group, previous_values, running_sums

# Default class names by ascending class position, kept for continuity with
# earlier reports (so class 0.0 is reported as "positive"); pass explicit names
# to label classes by meaning.
REPORT_CLASS_NAMES = ("positive", "negative")
TOTAL_ROW_NAME = "avg / total"
METRIC_AREA_UNDER_ROC = "Area under ROC"


def _groups(group_cols: Sequence[str] | str) -> list[str]:
    return [group_cols] if isinstance(group_cols, str) else list(group_cols)


def _labelled(df: DataFrame, label_col: str) -> DataFrame:
    return df.filter(F.col(label_col).isNotNull())


def score_counts(
    df: DataFrame, group_cols=("run_id",), label_col="label", score_col="score"
) -> DataFrame:
    """One row per (group, distinct score): positives ``p`` and negatives ``n`` at that score."""
    g = _groups(group_cols)
    return (
        _labelled(df, label_col)
        .filter(F.col(score_col).isNotNull())
        .groupBy(*g, F.col(score_col).alias("score"))
        .agg(
            F.count_if(F.col(label_col) == 1.0).alias("p"),
            F.count_if(F.col(label_col) == 0.0).alias("n"),
        )
    )


def auc_from_scores(df: DataFrame, group_cols=("run_id",), label_col="label", score_col="score") -> DataFrame:
    """Area under ROC of continuous scores, ties counting one half (Mann-Whitney form).

    auc = sum over scores of p * (negatives scoring at most s - n / 2) / (P * N);
    null when a group lacks positives or negatives.
    """
    g = _groups(group_cols)
    counts = running_sums(score_counts(df, g, label_col, score_col), g, ["score"], ["n", "p"])
    per_group = counts.groupBy(*g).agg(
        F.sum(F.col("p") * (F.col("cum_n") - F.col("n") / 2.0)).alias("__area"),
        F.sum("p").alias("positives"),
        F.sum("n").alias("negatives"),
    )
    # A group without labels has a row too.
    return df.select(*g).distinct().join(per_group, g, "left").select(
        *g,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__area") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
    )


def prediction_counts(df: DataFrame, group_cols=("run_id",), label_col="label", prediction_col="prediction") -> DataFrame:
    g = _groups(group_cols)
    label, pred = F.col(label_col), F.col(prediction_col)
    return df.groupBy(*g).agg(
        F.count(label).alias("n_labelled"),
        F.count_if(label == 1.0).alias("positives"),
        F.count_if(label == 0.0).alias("negatives"),
        F.count_if((label == 1.0) & (pred == 1.0)).alias("tp"),
        F.count_if((label == 0.0) & (pred == 0.0)).alias("tn"),
        F.count_if(label == pred).alias("correct"),
    )


def _balanced_accuracy(tp, positives, tn, negatives):
    return F.when(
        (positives > 0) & (negatives > 0),
        (tp / positives + tn / negatives) / 2.0,
    )


def auc_from_predictions(df: DataFrame, group_cols=("run_id",), label_col="label", prediction_col="prediction") -> DataFrame:
    """Area under ROC of hard 0/1 predictions: (TP / P + TN / N) / 2, null without both classes."""
    g = _groups(group_cols)
    c = prediction_counts(df, g, label_col, prediction_col)
    return c.select(*g, _balanced_accuracy(F.col("tp"), F.col("positives"), F.col("tn"), F.col("negatives")).alias("auc"))


def _run_classes(df: DataFrame, g: list[str], label_col: str, prediction_col: str) -> DataFrame:
    """Per group, the ascending array of distinct classes among labels and predictions."""
    return df.groupBy(*g).agg(
        F.array_sort(
            F.array_union(
                F.collect_set(F.col(label_col).cast("double")),
                F.collect_set(F.col(prediction_col).cast("double")),
            )
        ).alias("classes")
    )


def confusion_matrix(df: DataFrame, group_cols=("run_id",), label_col="label", prediction_col="prediction") -> DataFrame:
    """Rows by true and predicted class over every pair of the group's classes, zero cells included."""
    g = _groups(group_cols)
    labelled = _labelled(df, label_col)
    counts = labelled.groupBy(*g, F.col(label_col).cast("double").alias("label"),
                              F.col(prediction_col).cast("double").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))
    cells = (
        _run_classes(labelled, g, label_col, prediction_col)
        .select(*g, F.explode("classes").alias("label"), F.col("classes"))
        .select(*g, "label", F.explode("classes").alias("prediction"))
    )
    return cells.join(counts, [*g, "label", "prediction"], "left").select(
        *g, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def confusion_matrix_normalized(df: DataFrame, group_cols=("run_id",), label_col="label", prediction_col="prediction") -> DataFrame:
    """Each cell divided by its true-class total; null for a class that is only ever predicted."""
    g = _groups(group_cols)
    cm = confusion_matrix(df, g, label_col, prediction_col)
    # Classes per run are few, so this window covers a handful of cells.
    row_total = F.sum("n").over(Window.partitionBy(*g, "label"))
    return cm.select(*g, "label", "prediction",
                     F.when(row_total > 0, F.col("n") / row_total).alias("share"))


def classification_report(
    df: DataFrame,
    group_cols=("run_id",),
    label_col="label",
    prediction_col="prediction",
    class_names: Sequence[str] = REPORT_CLASS_NAMES,
) -> DataFrame:
    """Precision, recall, F1 and support per class, plus a support-weighted total row."""
    g = _groups(group_cols)
    cm = confusion_matrix(df, g, label_col, prediction_col)
    per_class_true = cm.groupBy(*g, F.col("label").alias("cls")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("hits"),
    )
    per_class_pred = cm.groupBy(*g, F.col("prediction").alias("cls")).agg(F.sum("n").alias("predicted"))
    names = F.array(*[F.lit(n) for n in class_names])
    position = F.row_number().over(Window.partitionBy(*g).orderBy("cls"))

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    rows = per_class_true.join(per_class_pred, [*g, "cls"], "inner").select(
        *g,
        F.col("cls").alias("label"),
        F.coalesce(F.try_element_at(names, position), F.col("cls").cast("string")).alias("class_name"),
        ratio(F.col("hits"), F.col("predicted")).alias("precision"),
        ratio(F.col("hits"), F.col("support")).alias("recall"),
        F.col("support").cast("long").alias("support"),
    )
    rows = rows.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)),
    )
    total = rows.groupBy(*g).agg(
        F.sum("support").alias("__s"),
        F.sum(F.col("precision") * F.col("support")).alias("__p"),
        F.sum(F.col("recall") * F.col("support")).alias("__r"),
        F.sum(F.col("f1") * F.col("support")).alias("__f"),
    ).select(
        *g,
        F.lit(None).cast("double").alias("label"),
        F.lit(TOTAL_ROW_NAME).alias("class_name"),
        ratio(F.col("__p"), F.col("__s")).alias("precision"),
        ratio(F.col("__r"), F.col("__s")).alias("recall"),
        ratio(F.col("__f"), F.col("__s")).alias("f1"),
        F.col("__s").cast("long").alias("support"),
    )
    cols = [*g, "label", "class_name", "precision", "recall", "f1", "support"]
    return rows.select(*cols).unionByName(total.select(*cols))


def roc_points(df: DataFrame, group_cols=("run_id",), label_col="label", score_col="score") -> DataFrame:
    """ROC points at each distinct score threshold, collinear interior points dropped.

    Point j (thresholds descending) has TP and FP = rows scoring at least s_j. An
    interior point is collinear with its neighbours exactly when the next lower
    score has the same positive and negative counts as s_j, so the test needs
    only the neighbouring row. A (0, 0) point with threshold s_1 + 1 is prepended
    when the first kept point has FP > 0.
    """
    g = _groups(group_cols)
    counts = add_range_bucket(score_counts(df, g, label_col, score_col), g, "score")
    # Running sums ascending give "at most s"; the "at least s" counts follow from totals.
    asc = running_sums(counts, g, ["score"], ["p", "n"])
    asc = previous_values(asc, g, ["score"], ["p", "n"])  # next lower score's counts
    totals = counts.groupBy(*g).agg(
        F.sum("p").alias("pos_total"), F.sum("n").alias("neg_total"), F.count(F.lit(1)).alias("m"),
        F.max("score").alias("top"), F.min("score").alias("bottom"),
    )
    pts = join_per_group(asc, totals, g, "score").select(
        *g, "score", "__bucket", "pos_total", "neg_total", "m", "top",
        (F.col("pos_total") - F.col("cum_p") + F.col("p")).alias("tp"),
        (F.col("neg_total") - F.col("cum_n") + F.col("n")).alias("fp"),
        (
            (F.col("m") <= 2)
            | (F.col("score") == F.col("top"))
            | (F.col("score") == F.col("bottom"))
            | (F.col("prev_p") != F.col("p"))
            | (F.col("prev_n") != F.col("n"))
        ).alias("keep"),
    ).filter("keep")
    # Step numbers: kept points with a higher score come first.
    numbered = running_sums(pts.withColumn("one", F.lit(1)), g, ["score"], ["one"])
    kept_total = numbered.groupBy(*g).agg(
        F.count(F.lit(1)).alias("K"),
        F.max_by(F.col("fp"), F.col("score")).alias("first_fp"),
    )
    out = join_per_group(numbered, kept_total, g, "score")
    shift = F.when(F.col("first_fp") > 0, 1).otherwise(0)
    points = out.select(
        *g,
        (F.col("K") - F.col("cum_one") + shift).cast("int").alias("step"),
        F.col("score").cast("double").alias("threshold"),
        "tp", "fp", "pos_total", "neg_total",
    )
    origin = kept_total.join(totals, g, "inner").filter(F.col("first_fp") > 0).select(
        *g, F.lit(0).alias("step"), (F.col("top") + 1).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"), "pos_total", "neg_total",
    )
    return points.unionByName(origin)


def roc_curve(df: DataFrame, group_cols=("run_id",), label_col="label", score_col="score") -> DataFrame:
    """(step, threshold, fpr, tpr) per group; a rate is null when its divisor is 0."""
    g = _groups(group_cols)
    pts = roc_points(df, g, label_col, score_col)
    return pts.select(
        *g, "step", "threshold",
        F.when(F.col("neg_total") > 0, F.col("fp") / F.col("neg_total")).alias("fpr"),
        F.when(F.col("pos_total") > 0, F.col("tp") / F.col("pos_total")).alias("tpr"),
    )


def roc_area(df: DataFrame, group_cols=("run_id",), label_col="label", score_col="score") -> DataFrame:
    """Trapezoid area under the ROC points.

    Dropped collinear points add no area, and the trapezoids over all distinct scores
    add up to the area that counts ties one half.
    """
    g = _groups(group_cols)
    return auc_from_scores(df, g, label_col, score_col).select(*g, "auc")


def auc_binned(
    df: DataFrame, group_cols=("run_id",), label_col="label", score_col="score", num_bins: int = 1000
) -> DataFrame:
    """Area under ROC with the curve reduced to about ``num_bins`` points.

    As the standard evaluator does, consecutive distinct scores (descending) are
    merged into groups of ``m // num_bins`` when that is at least 2, each group
    contributing one curve point; with fewer than ``2 * num_bins`` distinct
    scores the area is exact. Grouping here is by global rank, so it does not
    depend on partitioning.
    """
    g = _groups(group_cols)
    counts = score_counts(df, g, label_col, score_col).withColumn("one", F.lit(1))
    ranked = running_sums(counts, g, ["score"], ["one"])
    totals = counts.groupBy(*g).agg(
        F.count(F.lit(1)).alias("m"), F.sum("p").alias("pos_total"), F.sum("n").alias("neg_total"))
    grouping = F.floor(F.col("m") / num_bins)
    # Rank from the top, 0-based, then the bin of `grouping` consecutive scores.
    desc_rank = F.col("m") - F.col("cum_one")
    binned = join_per_group(ranked, totals, g, "score").select(
        *g, "p", "n", "pos_total", "neg_total",
        F.when(grouping >= 2, F.floor(desc_rank / grouping)).otherwise(desc_rank).alias("bin"),
    ).groupBy(*g, "bin").agg(
        F.sum("p").alias("p"), F.sum("n").alias("n"), F.first("pos_total").alias("pos_total"),
        F.first("neg_total").alias("neg_total"),
    )
    # At most about num_bins bins per group remain, so a per-group window is small.
    w = Window.partitionBy(*g).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    seg = binned.select(
        *g, "pos_total", "neg_total",
        (F.col("n").cast("double") * (2 * F.sum("p").over(w) - F.col("p"))).alias("__twice_area"),
    )
    areas = seg.groupBy(*g).agg(
        F.sum("__twice_area").alias("__a"), F.first("pos_total").alias("pos_total"),
        F.first("neg_total").alias("neg_total"),
    )
    return df.select(*g).distinct().join(areas, g, "left").select(
        *g,
        F.when((F.col("pos_total") > 0) & (F.col("neg_total") > 0),
               F.col("__a") / (2.0 * F.col("pos_total") * F.col("neg_total"))).alias("auc"),
    )


def run_metrics_summary(
    df: DataFrame, group_cols=("run_id",), label_col="label", score_col="score", prediction_col="prediction"
) -> DataFrame:
    """One comparison row per run: counts, class balance, accuracy and both areas under ROC."""
    g = _groups(group_cols)
    rows = df.groupBy(*g).agg(F.count(F.lit(1)).alias("n_rows"))
    pc = prediction_counts(df, g, label_col, prediction_col)
    scores = auc_from_scores(df, g, label_col, score_col).select(*g, F.col("auc").alias("auc_scores"))
    out = rows.join(pc, g, "left").join(scores, g, "left")
    return out.select(
        *g,
        F.col("n_rows").cast("long"),
        F.coalesce(F.col("n_labelled"), F.lit(0)).cast("long").alias("n_labelled"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        F.when(F.col("n_labelled") > 0, F.col("correct") / F.col("n_labelled")).alias("accuracy"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("auc_scores")).alias("auc_scores"),
        _balanced_accuracy(F.col("tp"), F.col("positives"), F.col("tn"), F.col("negatives")).alias("auc_predictions"),
    )


def plain_decimal(value):
    """A number's text without an exponent: that of the double itself, or 17 places where it would have one."""
    text = value.cast("string")
    fixed = F.regexp_replace(value.cast("decimal(38,17)").cast("string"), r"0+$", "")
    return F.when(text.contains("E"), fixed).otherwise(text)


def metrics_rows(df: DataFrame, group_cols=("run_id",), label_col="label", prediction_col="prediction") -> DataFrame:
    """Per run: metric name, area under ROC from predictions and its text line."""
    g = _groups(group_cols)
    auc = auc_from_predictions(df, g, label_col, prediction_col)
    return auc.select(
        *g,
        F.lit(METRIC_AREA_UNDER_ROC).alias("metric"),
        F.col("auc").alias("value"),
        F.concat(F.lit(f"{METRIC_AREA_UNDER_ROC}: "), F.coalesce(plain_decimal(F.col("auc")), F.lit("null"))).alias("line"),
    )


def choose_threshold(df: DataFrame, group_cols=("run_id",), label_col="label", score_col="score") -> DataFrame:
    """The score threshold with the best F1 per group (ties: the highest), and the average precision.

    Rows scoring at least the threshold count as predicted positive. All values are null
    for a group without positive rows.
    """
    g = _groups(group_cols)
    counts = score_counts(df.where(F.col(label_col).isin(0.0, 1.0)), g, label_col, score_col).withColumn("__down", -F.col("score"))
    at_least = running_sums(counts, g, ["__down"], ["p", "n"])
    totals = counts.groupBy(*g).agg(F.sum("p").alias("positives"))
    predicted = F.col("cum_p") + F.col("cum_n")
    some = F.nullif("positives", F.lit(0))
    steps = join_per_group(at_least, totals, g, "__down").select(
        *g, (2 * F.col("cum_p") / (predicted + some)).alias("f1"), F.col("score").alias("threshold"),
        (F.col("cum_p") / predicted).alias("precision"), (F.col("cum_p") / some).alias("recall"),
        (F.col("cum_p") / predicted * F.col("p") / some).alias("step"))
    best = steps.groupBy(*g).agg(F.max(F.when(F.col("f1").isNotNull(), F.struct("f1", "threshold", "precision", "recall"))).alias("b"),
                                 F.sum("step").alias("average_precision"))
    return best.select(*g, "b.threshold", "b.precision", "b.recall", "b.f1", "average_precision")


def worst_mistakes(outputs: DataFrame, reviews: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` wrong predictions per run with the largest gap between score and label, with the review's text.

    An id with several texts shows the longest one (ties: the first by code points).
    """
    wrong = outputs.where(F.col("label").isNotNull() & (F.col("label") != F.col("prediction"))).select(
        "run_id", "id", "label", "score").distinct().withColumn("margin", F.round(F.abs(F.col("score") - F.col("label")), 6))
    order = Window.partitionBy("run_id").orderBy(F.desc("margin"), "id", "label", "score")
    top = wrong.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    texts = reviews.where("review IS NOT NULL").join(top.select("id").distinct(), "id", "left_semi").groupBy("id").agg(
        F.min(F.struct((-F.length("review")).alias("size"), "review"))["review"].alias("review"))
    return top.join(texts, "id", "left").select("run_id", "rank", "id", "label", "score", "margin", "review")


CHI_SQUARE_5_PERCENT = 3.841


def compare_runs(df: DataFrame) -> DataFrame:
    """McNemar's test for each pair of runs: is one right more often on the ids both scored, or only by chance?

    A run is right on an id if all its rows for it are. Ids on which the same runs are right and wrong
    are counted together before runs are paired, so pairing does not grow with the number of ids.
    """
    judged = _labelled(df, "label").groupBy("id", "run_id").agg(F.bool_and(F.col("label") == F.col("prediction")).alias("hit"))
    patterns = judged.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("run_id", "hit"))).alias("runs")).groupBy("runs").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = patterns.select("n", "runs", F.explode("runs").alias("a")).select("n", "a", F.explode("runs").alias("b")).where("a.run_id < b.run_id")

    def ids_where(condition: str):
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    counts = pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        ids_where("a.hit AND b.hit").alias("both_right"), ids_where("a.hit AND NOT b.hit").alias("only_a_right"),
        ids_where("b.hit AND NOT a.hit").alias("only_b_right"), ids_where("NOT a.hit AND NOT b.hit").alias("both_wrong"))
    a, b = F.col("only_a_right"), F.col("only_b_right")
    tested = counts.withColumn("statistic", F.when(a + b > 0, F.pow((a - b).cast("double"), F.lit(2.0)) / (a + b)))
    return tested.withColumn("better", F.when(F.col("statistic") > CHI_SQUARE_5_PERCENT, F.when(a > b, F.col("run_a")).otherwise(F.col("run_b"))))

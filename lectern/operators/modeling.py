"""Model-building helpers on top of ``pyspark.ml``.

Fitting is distributed by MLlib (executors aggregate statistics, the driver
solves for coefficients); these helpers only assemble stages, choose
reproducible splits and report metrics as DataFrames computed with one
aggregation each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42


UNSEEN = "__unknown"  # the indexer's name for categories that it did not learn
NO_CATEGORY = "(none)"  # stands for NULL, so that it is a category of its own


def name_null_categories(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """``df`` with NULLs of its text categories replaced by ``NO_CATEGORY``."""
    texts = [c for c in categorical if df.schema[c].dataType.typeName() == "string"]
    return df.fillna(NO_CATEGORY, texts) if texts else df


def category_stages(categorical: Sequence[str], handle_invalid: str = "keep",
                    one_hot: bool = True, suffix_index: str = "_idx",
                    suffix_vec: str = "_vec") -> list:
    """Indexer (and one-hot encoder) stages for the categorical columns.

    Indices follow falling frequency, ties in string order.  With
    ``handle_invalid='keep'`` NULL and unseen values share one extra index; see
    ``name_null_categories`` for telling them apart.
    """
    if not categorical:
        return []
    idx = [c + suffix_index for c in categorical]
    stages = [StringIndexer(inputCols=list(categorical), outputCols=idx,
                            handleInvalid=handle_invalid, stringOrderType="frequencyDesc")]
    if one_hot:
        stages.append(OneHotEncoder(inputCols=idx, outputCols=[c + suffix_vec for c in categorical],
                                    dropLast=True, handleInvalid="keep"))
    return stages


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str],
                     order: Sequence[str] | None = None, output: str = "features",
                     handle_invalid: str = "keep", one_hot: bool = True) -> Pipeline:
    """Index, encode and assemble features.

    ``order`` lists input column names in assembly order (default: numeric
    then categorical); categorical names are replaced by their encoded vector.
    """
    cats = list(categorical)
    suffix = "_vec" if one_hot else "_idx"
    names = list(order) if order else list(numeric) + cats
    inputs = [c + suffix if c in cats else c for c in names]
    stages = category_stages(cats, handle_invalid, one_hot)
    stages.append(VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="error"))
    return Pipeline(stages=stages)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by an array of doubles, for plain output."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def regression_metrics(predictions: DataFrame, label: str = "label",
                       prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """(*by, rows, r2, rmse) in one aggregation.

    r2 = 1 - SSE / SST with SST about the group's own mean label.
    """
    y = F.col(label).cast("double")
    err = y - F.col(prediction)
    agg = predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse"),
        F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("rows")
    return agg.select(*by, "rows",
                      (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r2"),
                      F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"))


def confusion_counts(predictions: DataFrame, label: str = "label",
                     prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """(*by, label, prediction, n) for every pair that occurs."""
    return (predictions.groupBy(*by, F.col(label).cast("int").alias("label"),
                                F.col(prediction).cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def binary_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction",
                   positive: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """(*by, rows, accuracy, recall, precision) for one positive class."""
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    agg = predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(y == p, 1).otherwise(0)).alias("right"),
        F.sum(F.when((y == positive) & (p == positive), 1).otherwise(0)).alias("tp"),
        F.sum(F.when(y == positive, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(p == positive, 1).otherwise(0)).alias("pred_pos"))
    return agg.select(*by, "rows",
                      F.try_divide(F.col("right").cast("double"), F.col("rows")).alias("accuracy"),
                      F.try_divide(F.col("tp").cast("double"), F.col("pos")).alias("recall"),
                      F.try_divide(F.col("tp").cast("double"), F.col("pred_pos")).alias("precision"))


def label_rates(predictions: DataFrame, label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """(label, tpr, fpr, precision) per class that occurs as a label.

    The confusion counts, at most one per label and prediction pair, are
    gathered in one row, so the predictions are read once.
    """
    cells = confusion_counts(predictions, label, prediction).agg(
        F.collect_list(F.struct("label", "prediction", "n")).alias("cells"))
    of_label = cells.select("cells", F.explode(F.array_distinct("cells.label")).alias("label"))

    def total(condition) -> Column:
        return F.aggregate(F.filter("cells", condition), F.lit(0).cast("long"),
                           lambda so_far, cell: so_far + cell["n"])

    here = F.col("label")
    right = total(lambda c: (c["label"] == here) & (c["prediction"] == here))
    wrong = total(lambda c: (c["label"] != here) & (c["prediction"] == here))
    return of_label.select(
        "label",
        F.try_divide(right, total(lambda c: c["label"] == here)).alias("tpr"),
        F.try_divide(wrong, total(lambda c: c["label"] != here)).alias("fpr"),
        F.try_divide(right, right + wrong).alias("precision"))


def accuracy(predictions: DataFrame, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """(rows, accuracy); accuracy NULL when there are no rows."""
    right = F.when(F.col(label).cast("int") == F.col(prediction).cast("int"), 1).otherwise(0)
    agg = predictions.agg(F.count(F.lit(1)).alias("rows"), F.sum(right).alias("right"))
    return agg.select("rows", F.try_divide(F.col("right").cast("double"), F.col("rows"))
                      .alias("accuracy"))


def fitted_stage(model: PipelineModel, kind: type):
    """The last stage of a fitted pipeline that is an instance of ``kind``."""
    for stage in reversed(model.stages):
        if isinstance(stage, kind):
            return stage
    raise LookupError(kind.__name__)


def index_labels(indexed: DataFrame, index_col: str, labels: Sequence[str],
                 label_col: str = "label_text") -> DataFrame:
    """(index, label) for each distinct index, recovered with ``IndexToString``."""
    distinct = indexed.select(F.col(index_col).cast("double").alias(index_col)).distinct()
    back = IndexToString(inputCol=index_col, outputCol=label_col, labels=list(labels))
    return back.transform(distinct).select(F.col(index_col).cast("int").alias(index_col),
                                           label_col)


def feature_names(df: DataFrame, col: str = "features") -> list[str]:
    """Names of the slots of an assembled vector column, from its metadata.

    Slots without a recorded name are called ``x<i>``.
    """
    attrs = df.schema[col].metadata.get("ml_attr", {})
    size = attrs.get("num_attrs", 0)
    names = {}
    for group in attrs.get("attrs", {}).values():
        for attr in group:
            names[attr["idx"]] = attr.get("name", f"x{attr['idx']}")
    size = max(size, max(names) + 1 if names else 0)
    return [names.get(i, f"x{i}") for i in range(size)]


def coefficient_terms(names: Sequence[str], categorical: Sequence[str]) -> list[str]:
    """Slot names as readable terms: ``country=GB`` for a category, ``country`` for NULL."""
    terms = []
    for name in names:
        column = next((c for c in categorical if name.startswith(f"{c}_vec_")), None)
        value = name[len(column) + len("_vec_"):] if column else None
        terms.append(name if column is None else column if value == NO_CATEGORY
                     else f"{column}={value}")
    return terms


def learned_coefficients(fit) -> DataFrame:
    """(term, coefficient, reg_param, elastic_net_param) of a tuned fit.

    The slot that unseen categories share learns nothing and has no row.
    """
    terms = fit.coefficients.where(~F.col("term").isin("reg_param", "elastic_net_param")
                                   & ~F.endswith(F.col("term"), F.lit(f"={UNSEEN}")))
    return terms.withColumns({"reg_param": F.lit(fit.reg_param),
                              "elastic_net_param": F.lit(fit.elastic_net_param)})

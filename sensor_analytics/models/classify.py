"""Classification trees, forests and cross-validation with Spark MLlib.

Every fit runs as distributed MLlib jobs over a checkpointed input (a fit
reads its input many times). Labels are indexed by descending frequency on
all kept rows before the split, features are assembled into vectors, and
features with few distinct values are marked categorical.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import shortest_decimal
from ..session import materialize
from .pruning import pruned_classes


@dataclass
class TreeResult:
    model: PipelineModel | None  # None without any complete row
    predictions: DataFrame  # key columns, label, predicted, features used


def _label_text(df: DataFrame, label: str):
    dtype = dict(df.dtypes)[label]
    if dtype in ("double", "float"):
        return shortest_decimal(label)
    return F.col(label).cast("string")


def repeat_rows(train: DataFrame, at_least: int) -> DataFrame:
    """Every row equally often, so that there are ``at_least`` rows. MLlib
    allows no more bins than rows; equal repeats change no split."""
    n = train.count()
    times = -(-at_least // n) if n else 1
    return train if times == 1 else train.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(times))))


def _bins(df: DataFrame, least: int = 64) -> int:
    """Bins for the nominal columns of :func:`_prepare_relation`: one for each
    value and one for missing values."""
    nominal = [c for c in df.columns if c.startswith("c_")]
    counts = df.agg(*[F.count_distinct(c) for c in nominal]).first() if nominal else []
    return max([least, *(n + 2 for n in counts)])


def train_tree(df: DataFrame, label: str, features: list[str], keys: list[str],
               seed: int = 42, weights=(0.7, 0.3), impurity: str = "gini", max_depth: int = 5,
               max_bins: int = 32, max_categories: int = 20, extra: list[str] | None = None) -> TreeResult:
    """Rows with a null label or feature are left out. Fit label indexing
    and feature indexing on all rows, split by a key hash, train one classification tree on the training side and score
    the test side. Returns the model and test predictions (keys, label,
    predicted as the label's type, and ``extra`` columns)."""
    label_type = dict(df.dtypes)[label]
    complete = None
    for c in [label, *features]:
        x = F.col(c).isNotNull()
        complete = x if complete is None else complete & x
    df = df.where(complete)
    data = df.select(*keys, *features, *(extra or []), F.col(label).alias("label"),
                     _label_text(df, label).alias("_label_text"),
                     F.shiftright(F.xxhash64(*keys, F.lit(seed)), 12).alias("_place"))
    data = materialize(data)
    # the share of the training side holds for few rows as well
    n = data.count()
    rank = round(n * weights[0] / sum(weights)) - 0.5
    border = data.agg(F.percentile_approx("_place", rank / n, 1_000_000)).first()[0] if n else None
    if border is None:
        return TreeResult(None, data.select(*keys, "label", F.col("label").alias("predicted"), *features,
                                            *(extra or [])))
    train, test = data.where(F.col("_place") <= border), data.where(F.col("_place") > border)
    indexer = StringIndexer(inputCol="_label_text", outputCol="_label_idx",
                            stringOrderType="frequencyDesc").fit(data)
    assembler = VectorAssembler(inputCols=features, outputCol="_raw_features")
    feature_indexer = VectorIndexer(inputCol="_raw_features", outputCol="_features",
                                    maxCategories=max_categories).fit(assembler.transform(data))
    tree = DecisionTreeClassifier(labelCol="_label_idx", featuresCol="_features", impurity=impurity,
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)
    back = IndexToString(inputCol="prediction", outputCol="_predicted_text", labels=indexer.labels)
    pipeline = Pipeline(stages=[indexer, assembler, feature_indexer, tree, back])
    model = pipeline.fit(repeat_rows(train, max_bins))
    scored = model.transform(test)
    preds = scored.select(*keys, "label", F.col("_predicted_text").cast(label_type).alias("predicted"),
                          *features, *(extra or []))
    return TreeResult(model, preds)


def fit_saved_tree(df: DataFrame, label: str, features: list[str], path: str, max_depth: int = 5,
                   max_bins: int = 32, max_categories: int = 20, seed: int = 42) -> bool:
    """Fit a classification tree on all rows, none of which may have nulls, and
    save it for scoring rows that need no label: its pipeline adds
    ``predicted``, the label's text. A value that a categorical feature did not
    have in training is scored too. False without rows."""
    data = materialize(df.select(*features, _label_text(df, label).alias("_label_text")))
    if data.isEmpty():
        return False
    indexer = StringIndexer(inputCol="_label_text", outputCol="_label_idx", stringOrderType="frequencyDesc").fit(data)
    stages = [VectorAssembler(inputCols=features, outputCol="_raw_features"),
              VectorIndexer(inputCol="_raw_features", outputCol="_features", maxCategories=max_categories,
                            handleInvalid="keep"),
              DecisionTreeClassifier(labelCol="_label_idx", featuresCol="_features", maxDepth=max_depth,
                                     maxBins=max_bins, seed=seed),
              IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)]
    Pipeline(stages=stages).fit(repeat_rows(indexer.transform(data), max_bins)).write().overwrite().save(path)
    return True


def rows_predicted_as(preds: DataFrame, value) -> DataFrame:
    """Test rows whose prediction equals ``value`` as a number."""
    return preds.where(F.col("predicted") == F.lit(value).cast(dict(preds.dtypes)["predicted"]))


def misclassified(preds: DataFrame) -> DataFrame:
    """Test rows whose prediction differs from the label."""
    return preds.where(~F.col("predicted").eqNullSafe(F.col("label")))


def accuracy(preds: DataFrame) -> float:
    row = preds.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()
    return row[0] if row and row[0] is not None else 0.0


def _prepare_relation(wide: DataFrame, attrs: list):
    """Numeric attributes imputed by their mean, nominal ones indexed (a
    missing value gets its own index); string attributes are left out."""
    from pyspark.ml.feature import Imputer

    if not attrs:  # no file has the relation
        return wide.select("file_name", "row_no", F.lit(None).cast("string").alias("label")).limit(0), []
    class_name = attrs[-1][0]
    numeric = [a[0] for a in attrs if a[1] == "numeric" and a[0] != class_name]
    nominal = [a[0] for a in attrs if a[1] in ("nominal", "date") and a[0] != class_name]
    df = wide.select("file_name", "row_no", F.col(class_name).alias("label"),
                     *[F.col(f"`{c}`").cast("double").alias(f"n_{i}") for i, c in enumerate(numeric)],
                     *[F.col(f"`{c}`").alias(f"c_{i}") for i, c in enumerate(nominal)])
    df = df.where(F.col("label").isNotNull())
    stages = []
    num_cols = [f"n_{i}" for i in range(len(numeric))]
    if num_cols:
        stages.append(Imputer(inputCols=num_cols, outputCols=[f"{c}_i" for c in num_cols], strategy="mean"))
    cat_cols = [f"c_{i}" for i in range(len(nominal))]
    for c in cat_cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
    inputs = [f"{c}_i" for c in num_cols] + [f"{c}_i" for c in cat_cols]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="_raw_features"))
    return df, stages


def random_forest_relation(wide: DataFrame, attrs: list, seed: int = 42, num_trees: int = 20) -> DataFrame:
    """Random forest on a relation whose last attribute is the class; every
    kept row is predicted by the forest trained on all rows."""
    df, stages = _prepare_relation(wide, attrs)
    df = materialize(df)
    if df.isEmpty():
        return df.select("file_name", F.col("row_no").cast("int"), "label", F.col("label").alias("predicted"))
    bins = _bins(df)
    label_indexer = StringIndexer(inputCol="label", outputCol="_label_idx",
                                  stringOrderType="frequencyDesc").fit(df)
    forest = RandomForestClassifier(labelCol="_label_idx", featuresCol="_raw_features",
                                    numTrees=num_trees, seed=seed, maxBins=bins)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=label_indexer.labels)
    model = Pipeline(stages=[label_indexer, *stages, forest, back]).fit(repeat_rows(df, bins))
    return model.transform(df).select("file_name", F.col("row_no").cast("int"), "label", "predicted")


def entropy_tree_cv(wide: DataFrame, attrs: list, folds: int = 3, seed: int = 42, min_leaf: int = 2,
                    max_depth: int = 10, confidence: float = 0.25) -> DataFrame:
    """k-fold cross-validated entropy tree on a relation whose last
    attribute is the class: each row is predicted once, by the model not
    trained on its fold. Returns (actual, predicted) counts.

    Trees grow to ``max_depth`` with at least ``min_leaf`` rows per leaf and
    are then pruned by pessimistic error (see :mod:`.pruning`).
    """
    df, stages = _prepare_relation(wide, attrs)
    df = materialize(df.withColumn("_fold", F.pmod(F.xxhash64("file_name", "row_no", F.lit(seed)), F.lit(folds))))
    if df.isEmpty():
        return df.select(F.col("label").alias("actual"), F.col("label").alias("predicted"), F.lit(0).cast("long").alias("n"))
    bins = _bins(df)
    label_indexer = StringIndexer(inputCol="label", outputCol="_label_idx",
                                  stringOrderType="frequencyDesc").fit(df)
    outs = None
    for k in range(folds):
        train = repeat_rows(df.where(F.col("_fold") != k), bins)
        copies = train.agg(F.max("_copy")).first()[0] if "_copy" in train.columns else 1
        tree = DecisionTreeClassifier(labelCol="_label_idx", featuresCol="_raw_features", impurity="entropy",
                                      minInstancesPerNode=min_leaf * (copies or 1), maxDepth=max_depth, maxBins=bins,
                                      seed=seed, leafCol="_leaf")
        if train.isEmpty():  # all rows are in one fold
            continue
        model = Pipeline(stages=[label_indexer, *stages, tree]).fit(train)
        classes = pruned_classes(df.sparkSession, model.stages[-1], confidence, copies)
        names = F.lit([label_indexer.labels[c] for c in classes])
        scored = model.transform(df.where(F.col("_fold") == k)).select(
            F.col("label").alias("actual"), F.get(names, F.col("_leaf").cast("int")).alias("predicted"))
        outs = scored if outs is None else outs.unionByName(scored)
    return outs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def class_metrics(confusion: DataFrame) -> DataFrame:
    """Per class precision and recall from (actual, predicted, n) counts,
    with the overall accuracy on every row. A class that is never predicted has
    no precision, and one without rows no recall. The confusion table has one
    row per pair of classes, so the single accuracy value is fetched."""
    c = confusion
    tp = c.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("cls"),
                                                                F.col("n").alias("tp"))
    actual = c.groupBy(F.col("actual").alias("cls")).agg(F.sum("n").alias("n_actual"))
    pred = c.groupBy(F.col("predicted").alias("cls")).agg(F.sum("n").alias("n_predicted"))
    acc = c.agg((F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
                 / F.sum("n")).alias("accuracy")).first()[0]
    m = actual.join(pred, "cls", "full").join(tp, "cls", "left").fillna(0, ["tp", "n_actual", "n_predicted"])
    return m.select("cls", F.try_divide("tp", "n_predicted").alias("precision"),
                    F.try_divide("tp", "n_actual").alias("recall"),
                    F.lit(acc).cast("double").alias("accuracy"))

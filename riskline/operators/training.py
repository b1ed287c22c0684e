"""Model training: time split, preprocessing, folds, learners, calibration and importance.

Preprocessing parameters are fitted from one table of value counts (medians from
running counts, moments, level lists) and turned into a savable
``SQLTransformer`` + ``VectorAssembler`` pipeline, so a fitted model is one
``PipelineModel`` that scores a DataFrame JVM-side.
"""

from __future__ import annotations

import base64
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskline.functions.contract import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskline.functions.expressions import ts_literal
from riskline.operators import boosting, forest
from riskline.operators.ordered import exact_quantiles, ordered_pass
from riskline.session import materialize

TRAIN_END = "2025-06-30 00:00:00"
VALIDATION_END = "2025-09-30 00:00:00"
FEATURES_COL = "features"
TREE_FAMILIES = ("random_forest", "boosted_trees")
ROWS_PER_TASK = 100_000  # of a logistic fit


def training_rows(features: DataFrame, train_end: str = TRAIN_END, val_end: str = VALIDATION_END) -> DataFrame:
    """Labelled feature rows with a 0/1 target and a time split (train / validation / test)."""
    labelled = features.filter(F.col("has_default_12m").isNotNull())
    t = F.col("applied_at")
    split = (F.when(t <= ts_literal(train_end), "train").when(t <= ts_literal(val_end), "validation")
             .otherwise("test"))
    return labelled.withColumn("target", F.col("has_default_12m").cast("int")).withColumn("split", split)


def split_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("split").agg(F.count("*").alias("n_rows"),
                                     F.avg(F.col("target").cast("double")).alias("default_rate"))


def value_counts(train: DataFrame, numeric: list[str] = NUMERIC_FEATURES, text: list[str] = CATEGORICAL_FEATURES,
                 by: list[str] = []) -> DataFrame:
    """How often each value of each model input occurs: the one pass over the rows that preprocessing needs.

    One row per ``column_name`` and value, in ``v`` for numbers and in ``level`` for text; a missing value has neither.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"), F.lit(None).cast("string").alias("level"))
             for c in numeric]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("v"), F.col(c).alias("level")) for c in text]
    return (train.select(*by, F.explode(F.array(*cells)).alias("c")).select(*by, "c.*")
            .groupBy(*by, "column_name", "v", "level").agg(F.count("*").alias("cnt")))


def numeric_prep(counts: DataFrame, columns: list[str] = NUMERIC_FEATURES, by: list[str] = []) -> DataFrame:
    """Per numeric column: median (mean of middle pair for even counts), then mean and scale after imputing."""
    group = [*by, "column_name"]
    counts = counts.where(F.col("column_name").isin(columns))
    medians = exact_quantiles(counts.where("v IS NOT NULL"), group, "v", "cnt", {"median": 0.5})
    present = F.when(F.col("v").isNotNull(), F.col("cnt"))
    totals = counts.groupBy(*group).agg(F.sum("cnt").alias("n"), F.coalesce(F.sum(present), F.lit(0)).alias("n_present"),
                                        F.sum(F.col("v") * F.col("cnt")).alias("s"))
    if not by:
        totals = counts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string").join(
            totals, "column_name", "left")
    base = totals.join(medians, group, "left")
    filled = F.coalesce(F.col("median"), F.lit(0.0))
    base = base.withColumn("mean", (F.coalesce(F.col("s"), F.lit(0.0))
                                    + (F.col("n") - F.col("n_present")) * filled) / F.col("n"))
    dev = counts.join(base.select(*group, "mean"), group, "inner").groupBy(*group).agg(
        F.sum(F.col("cnt") * F.pow(F.col("v") - F.col("mean"), 2)).alias("ss"))
    out = base.join(dev, group, "left")
    var = (F.coalesce(F.col("ss"), F.lit(0.0))
           + (F.col("n") - F.col("n_present")) * F.pow(filled - F.col("mean"), 2)) / F.col("n")
    std = F.sqrt(var)
    scale = F.when(std > 0, std).otherwise(F.lit(1.0))
    return out.select(*group, "median", "mean", scale.alias("scale"))


def categorical_prep(counts: DataFrame, columns: list[str] = CATEGORICAL_FEATURES, by: list[str] = []) -> DataFrame:
    """Per text column and level: index in ascending text order and whether it is the mode (ties: smallest)."""
    group = [*by, "column_name"]
    counts = counts.where(F.col("column_name").isin(columns)).where("level IS NOT NULL")
    run = ordered_pass(counts, group, "level", {"_idx": F.lit(1)})
    mode = counts.groupBy(*group).agg(
        F.min_by("level", F.struct((-F.col("cnt")).alias("c"), F.col("level").alias("l"))).alias("_mode"))
    return run.join(mode, group, "inner").select(
        *group, "level", (F.col("_idx") - 1).cast("int").alias("level_index"),
        (F.col("level") == F.col("_mode")).alias("is_mode"))


def fit_numeric_prep(train: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> DataFrame:
    return numeric_prep(materialize(value_counts(train, columns, [])), columns)


def fit_categorical_prep(train: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    return categorical_prep(materialize(value_counts(train, [], columns)), columns)


def _text_literal(value: str) -> str:
    """A SQL expression for any text, safe against quotes (base64-encoded UTF-8)."""
    return f"decode(unbase64('{base64.b64encode(value.encode('utf-8')).decode('ascii')}'), 'UTF-8')"


def preprocessor(numeric: list[Row], categorical: list[Row]) -> PipelineModel:
    """A fitted, savable preprocessing pipeline built from the rows of the (small) fitted parameter tables."""
    nums = {r["column_name"]: r for r in numeric}
    cats = sorted(categorical, key=lambda r: (r["column_name"], r["level_index"]))
    exprs, out_cols = [], []
    for c in NUMERIC_FEATURES:
        r = nums[c]
        median = r["median"] if r["median"] is not None else 0.0
        exprs.append(f"((coalesce(CAST(`{c}` AS DOUBLE), {median!r}) - {r['mean']!r}) / {r['scale']!r}) AS `_x_{c}`")
        out_cols.append(f"_x_{c}")
    for c in CATEGORICAL_FEATURES:
        levels = [r for r in cats if r["column_name"] == c]
        mode = next((r["level"] for r in levels if r["is_mode"]), None)
        value = f"coalesce(`{c}`, {_text_literal(mode)})" if mode is not None else f"`{c}`"
        for r in levels:
            name = f"_x_{c}_{r['level_index']}"
            exprs.append(f"CASE WHEN {value} = {_text_literal(r['level'])} THEN 1.0 ELSE 0.0 END AS `{name}`")
            out_cols.append(name)
    sql = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=out_cols, outputCol=FEATURES_COL, handleInvalid="keep")
    return PipelineModel(stages=[sql, assembler])


def fit_preprocessor(train: DataFrame) -> PipelineModel:
    counts = materialize(value_counts(train))
    return preprocessor(numeric_prep(counts).collect(), categorical_prep(counts).collect())


def _preprocessors(data: DataFrame, part: str, learners: list[int], learns: str) -> dict[int, PipelineModel]:
    """The preprocessing of each learner, fitted on the parts of the rows that it ``learns`` from; one pass serves all."""
    counts = materialize(
        value_counts(data, by=[part]).withColumn("learner", F.explode(F.array(*map(F.lit, learners))))
        .where(learns).groupBy("learner", "column_name", "v", "level").agg(F.sum("cnt").alias("cnt")))
    numeric, categorical = numeric_prep(counts, by=["learner"]).collect(), categorical_prep(counts, by=["learner"]).collect()
    return {k: preprocessor([r for r in numeric if r["learner"] == k], [r for r in categorical if r["learner"] == k])
            for k in learners}


def fold_preprocessors(data: DataFrame, folds: int) -> dict[int, PipelineModel]:
    """For each fold the preprocessing fitted on all other folds."""
    return _preprocessors(data, "fold", list(range(folds)), "learner != fold")


def balanced_weights(train: DataFrame, label: str = "target") -> Column:
    """Weight n / (2 * n_class) per row, from one small aggregate of class counts."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    pos_w = n / (2.0 * counts.get(1, 1)) if counts.get(1) else 1.0
    neg_w = n / (2.0 * counts.get(0, 1)) if counts.get(0) else 1.0
    return F.when(F.col(label) == 1, F.lit(pos_w)).otherwise(F.lit(neg_w))


def logistic_learner(n: int, params: dict | None = None) -> LogisticRegression:
    """An MLlib estimator for logistic regression on ``n`` rows with the documented hyperparameters unless overridden."""
    p = dict(params or {})
    c = p.pop("C", 0.5)
    return LogisticRegression(featuresCol=FEATURES_COL, labelCol="target", weightCol="w",
                              regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0, standardization=False,
                              maxIter=p.pop("maxIter", 2000), **p)


def sample_weight(family: str, train: DataFrame) -> Column:
    """Balanced class weights, except boosted trees: defaulters weighted 8."""
    if family == "boosted_trees":
        return F.when(F.col("target") == 1, F.lit(8.0)).otherwise(F.lit(1.0))
    return balanced_weights(train)


def boosting_settings(params: dict | None = None) -> boosting.Settings:
    """Documented settings of the boosted trees unless overridden, by their MLlib names or their own."""
    names = {"maxIter": "rounds", "maxDepth": "depth", "stepSize": "rate", "subsamplingRate": "row_share"}
    return boosting.Settings(**{names.get(k, k): v for k, v in (params or {}).items()})


def forest_settings(params: dict | None = None) -> forest.Settings:
    """Documented settings of the random forest unless overridden, by their MLlib names or their own."""
    names = {"numTrees": "trees", "maxDepth": "depth", "minInstancesPerNode": "least_rows"}
    return forest.Settings(**{names.get(k, k): v for k, v in (params or {}).items()})


def fit_trees(rows: DataFrame, family: str, params: dict | None = None) -> boosting.Boosted | forest.Forests:
    """Boosted trees or forests for all models in ``rows``."""
    if family == "boosted_trees":
        return boosting.fit(rows, boosting_settings(params))
    return forest.fit(rows, forest_settings(params))


def fit_classifier(train: DataFrame, family: str, params: dict | None = None, prep: PipelineModel | None = None,
                   id_col: str = "application_id") -> PipelineModel:
    """Fit preprocessing on ``train`` only, unless given, then the classifier; returns one PipelineModel."""
    prep = prep or fit_preprocessor(train)
    prepared = prep.transform(train.withColumn("w", sample_weight(family, train)))
    if family in TREE_FAMILIES:
        model = fit_trees(_tree_rows(prepared, F.lit(0), id_col), family, params).mllib_model(0, FEATURES_COL)
    elif family == "logistic":
        n = train.count()
        # Each of some hundred steps is a job; on few rows its tasks take longer to start than to run.
        model = logistic_learner(n, params).fit(prepared.coalesce(max(1, -(-n // ROWS_PER_TASK))))
    else:
        raise ValueError(f"unknown model family {family}")
    return PipelineModel(stages=[*prep.stages, model])


def _tree_rows(prepared: DataFrame, model: Column, id_col: str = "application_id", weight: Column | None = None) -> DataFrame:
    return prepared.select(model.alias("model"), F.col(id_col).cast("long").alias("key"), F.col(FEATURES_COL).alias("features"),
                           F.col("target").alias("label"), (F.col("w") if weight is None else weight).alias("weight"))


def _clean(scored: DataFrame) -> DataFrame:
    helper = [c for c in scored.columns if c.startswith("_x_")]
    return scored.drop(*helper, FEATURES_COL, "rawPrediction", "probability", "prediction", "w")


def raw_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted classifier; adds ``raw_score`` (probability of default)."""
    scored = model.transform(df)
    return _clean(scored.withColumn("raw_score", vector_to_array(F.col("probability"))[1]))


def calibrated_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a calibrated model; adds ``raw_score`` and the calibrated ``p_default``."""
    scored = model.transform(df)
    return _clean(scored.withColumn("raw_score", vector_to_array(F.col("probability"))[1]))


def fit_calibrated(classifier: PipelineModel, validation: DataFrame) -> PipelineModel:
    """Isotonic map from raw score to default rate, fitted on validation with the classifier frozen."""
    prepared = classifier.transform(validation).withColumn("target", F.col("target").cast("double"))
    iso = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="target",
                             predictionCol="p_default", isotonic=True).fit(prepared)
    return PipelineModel(stages=[*classifier.stages, iso])


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 42, id_col: str = "application_id") -> DataFrame:
    """Folds 0..k-1 that keep class balance: within each class, rank by a seeded hash, then rank mod k."""
    keyed = train.select(id_col, "target", F.xxhash64(F.lit(seed), F.col(id_col)).alias("_h"))
    run = ordered_pass(keyed, ["target"], "_h", {"_rank": F.lit(1).cast("long")}, tie_cols=[id_col])
    return run.select(id_col, "target", ((F.col("_rank") - 1) % F.lit(k)).cast("int").alias("fold"))


def cross_validated_auc(train: DataFrame, folds: DataFrame, families: dict[str, dict | None],
                        id_col: str = "application_id", parallelism: int = 4) -> DataFrame:
    """AUC per (family, fold): preprocessing and model refitted on the other folds each time.

    The trees of all folds grow in the same passes. The other fits are
    independent, so up to ``parallelism`` of them are submitted at once from
    driver threads (as MLlib's cross-validator does). All scored folds are
    evaluated together in one grouped AUC.
    """
    from concurrent.futures import ThreadPoolExecutor

    from riskline.operators.evaluation import roc_auc_gini

    data = materialize(train.join(folds.select(id_col, "fold"), id_col, "inner"))
    n_folds = data.agg(F.max("fold")).first()[0] + 1
    preps = fold_preprocessors(data, n_folds)

    def fit(task: tuple[str, int]) -> DataFrame:
        family, k = task
        model = fit_classifier(data.filter(F.col("fold") != k), family, families[family], preps[k])
        return raw_scores(model, data.filter(F.col("fold") == k)).select(
            F.lit(family).alias("family"), F.lit(k).alias("fold"), "target", "raw_score")

    def grow(family: str) -> DataFrame:
        prepared = data.withColumn("w", sample_weight(family, data))
        learned = F.when(F.col("fold") == F.col("model"), 0.0).otherwise(F.col("w"))
        rows = [_tree_rows(preps[k].transform(prepared.withColumn("model", F.lit(k))), F.lit(k), id_col, learned)
                for k in range(n_folds)]
        scores = fit_trees(reduce(DataFrame.unionByName, rows), family, families[family]).scores()
        return scores.join(data.select(F.col(id_col).alias("key"), F.col("fold").alias("model"), "target"), ["key", "model"]).select(
            F.lit(family).alias("family"), F.col("model").alias("fold"), "target", F.col("score").alias("raw_score"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        grown = [pool.submit(grow, family) for family in families if family in TREE_FAMILIES]
        others = pool.map(fit, [(family, k) for family in families if family not in TREE_FAMILIES for k in range(n_folds)])
        scored = [*others, *(g.result() for g in grown)]
    return roc_auc_gini(reduce(DataFrame.unionByName, scored), "target", "raw_score", ["family", "fold"])


def walk_forward(rows: DataFrame, family: str = "logistic", params: dict | None = None, parallelism: int = 4) -> DataFrame:
    """For each calendar quarter, how well a model ranks its applications that knew only the labels known when it began.

    ``rows`` are labelled feature rows with ``target``. A label is known twelve
    months after the application. Preprocessing and model are fitted anew for each
    quarter; all quarters' preprocessing comes from one pass, and up to
    ``parallelism`` fits run at once. A quarter is left out while its training rows
    lack a class. The driver holds only counts by quarter.
    """
    from concurrent.futures import ThreadPoolExecutor

    from riskline.operators.evaluation import roc_auc_gini

    applied = F.col("applied_at")
    at_once = applied == F.trunc(applied.cast("date"), "quarter").cast("timestamp_ntz")  # known as the same quarter begins a year later
    data = materialize(rows.withColumn("quarter", F.year(applied) * 4 + F.quarter(applied) - 1).withColumn(
        "known", F.col("quarter") + F.when(at_once, 4).otherwise(5)))
    sizes = data.groupBy("quarter").agg(F.count("*").alias("n_test"), F.avg("target").alias("default_rate"))
    known = data.groupBy("known").agg(F.count("*").alias("n"), F.sum("target").alias("bad")).collect()
    trained = {}
    for quarter in sorted(r.quarter for r in sizes.select("quarter").collect()):
        n, bad = (sum(r[c] for r in known if r.known <= quarter) for c in ("n", "bad"))
        if 0 < bad < n:
            trained[quarter] = n
    if not trained:
        return data.sparkSession.createDataFrame([], "quarter_start date, n_train long, n_test long, default_rate double, auc double")
    preps = _preprocessors(data, "known", list(trained), "known <= learner")

    def score(quarter: int) -> DataFrame:
        model = fit_classifier(data.where(F.col("known") <= quarter), family, params, preps[quarter])
        return raw_scores(model, data.where(F.col("quarter") == quarter)).select("quarter", "target", "raw_score")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(score, trained))
    start = F.make_date(F.floor(F.col("quarter") / 4).cast("int"), F.col("quarter") % 4 * 3 + 1, F.lit(1))
    n_train = data.sparkSession.createDataFrame(list(trained.items()), "quarter int, n_train long")
    return sizes.join(n_train, "quarter").join(roc_auc_gini(scored, "target", "raw_score", ["quarter"]), "quarter").select(
        start.alias("quarter_start"), "n_train", "n_test", "default_rate", "auc")


def select_champion(fold_auc: DataFrame, order: list[str]) -> DataFrame:
    """Mean and population deviation of fold AUC per family; highest mean wins, earlier family on ties."""
    from riskline.operators.evaluation import with_scalars

    rank = F.create_map(*[x for i, f in enumerate(order) for x in (F.lit(f), F.lit(i))])
    summary = fold_auc.groupBy("family").agg(
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"), F.count("*").alias("n_folds"))
    best = summary.agg(F.max_by("family", F.struct(F.col("mean_auc"), -rank[F.col("family")])).alias("_best"))
    return (with_scalars(summary, best)
            .withColumn("is_champion", F.col("family") == F.col("_best")).drop("_best"))


def permutation_importance(model: PipelineModel, sample: DataFrame, columns: list[str], repeats: int = 3,
                           seed: int = 42, id_col: str = "application_id") -> DataFrame:
    """Mean AUC drop when one raw input is shuffled across the sample, per input, largest first.

    Every (column, repeat) variant of the sample is built as rows, scored in
    one ``transform`` and evaluated with one grouped AUC.
    """
    from pyspark.sql import Window

    from riskline.operators.evaluation import roc_auc_gini, with_scalars

    spark = sample.sparkSession
    base = sample.withColumn("_i", F.row_number().over(Window.orderBy(id_col)))
    variants = spark.createDataFrame([(c, r) for c in columns for r in range(repeats)],
                                     "column_name string, rep int")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("string").alias("value")) for c in columns]))
    values = base.select("_i", F.col(id_col).alias("_src"), cells.alias("c")).select("_i", "_src", "c.*")
    shuffled = values.join(variants, "column_name", "inner").withColumn(
        "_j", F.row_number().over(Window.partitionBy("column_name", "rep").orderBy(
            F.xxhash64(F.lit(seed), F.col("rep"), F.col("column_name"), F.col("_src")), "_src")))
    moved = shuffled.select("column_name", "rep", F.col("_j").alias("_i"), F.col("value").alias("_new"))
    grid = base.join(moved, "_i", "inner")
    types = dict(sample.dtypes)
    grid = grid.withColumns({c: F.when(F.col("column_name") == c, F.col("_new").cast(types[c]))
                            .otherwise(F.col(c)) for c in columns})
    scored = raw_scores(model, grid).select("column_name", "rep", "target", "raw_score")
    auc = roc_auc_gini(scored, "target", "raw_score", ["column_name", "rep"])
    baseline = roc_auc_gini(raw_scores(model, sample), "target", "raw_score").select(F.col("auc").alias("_base"))
    drops = (with_scalars(auc, baseline)
             .groupBy("column_name").agg(F.avg(F.col("_base") - F.col("auc")).alias("importance_mean"),
                                         F.stddev_pop(F.col("_base") - F.col("auc")).alias("importance_std")))
    return drops.orderBy(F.desc("importance_mean"), "column_name")

"""Statistical jobs: raking weights, gender imputation and an enrolment forecast.

* Raking (iterative proportional fitting) runs per year with
  `applyInPandas`: a year's cells are the few hundred census-matched
  (region, band, gender) cells, already aggregated by Spark, so each group
  is small and bounded by the census, whatever the size of the cohort.
* Gender imputation fits a Spark ML logistic regression on feature
  combinations weighted by their row counts: the likelihood is the same
  as over the individual rows, but training reads a few thousand rows.
* The forecast is simple exponential smoothing written as column
  arithmetic over the yearly distinct counts of each region.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import domains as D
from ..functions import age_band
from ..sources.tables import bounded_broadcast

# ----------------------------------------------------------------- raking

RAKING_SCHEMA = ("year int, region string, age_band string, gender string, nb_etudiants bigint, "
                 "population_insee bigint, weight double, weighted double")


def raking_cells(students: DataFrame, cells: DataFrame) -> DataFrame:
    """Census-matched (year, region, band, F/M) cells with learners n and population p."""
    s = (students.where(F.col("gender").isin(*D.BINARY_GENDERS))
         .withColumn("age_band", age_band("age_group"))
         .groupBy(F.col("year_path_started").alias("year"), "region", "age_band", "gender")
         .agg(F.count_distinct("user_id").alias("nb_etudiants")))
    c = cells.where(F.col("gender").isin(*D.BINARY_GENDERS)).select(
        "year", "region", F.col("age_group_insee").alias("age_band"), "gender", "population_insee")
    return s.join(bounded_broadcast(c), ["year", "region", "age_band", "gender"], "inner")


#: Columns of each census margin, in the order in which a round meets them.
REGION_MARGINS = (("region",), ("age_band", "gender"))
REGION_GENDER_MARGINS = (("region", "gender"), ("age_band",))


def rake_year(pdf: pd.DataFrame, rounds: int = 100, margins=REGION_MARGINS) -> pd.DataFrame:
    """Iterative proportional fitting of one year's cells to the census margins."""
    n = pdf["nb_etudiants"].to_numpy(dtype=float)
    p = pdf["population_insee"].to_numpy(dtype=float)
    codes = [pdf.groupby(list(columns), sort=False).ngroup().to_numpy() for columns in margins]
    total_n, total_p = n.sum(), p.sum()
    w = np.ones(len(pdf))
    if total_p > 0:
        targets = [total_n * np.bincount(groups, weights=p) / total_p for groups in codes]
        for _ in range(rounds):
            for groups, target in zip(codes, targets):
                current = np.bincount(groups, weights=n * w, minlength=len(target))
                factor = np.divide(target, current, out=np.ones_like(target), where=current > 0)
                w = w * factor[groups]
    out = pdf[["year", "region", "age_band", "gender", "nb_etudiants", "population_insee"]].copy()
    out["weight"] = w
    out["weighted"] = n * w
    return out


def raking_weights(students: DataFrame, cells: DataFrame, rounds: int = 100) -> DataFrame:
    """Post-stratification weights per year after exactly `rounds` rounds."""
    return (raking_cells(students, cells).groupBy("year")
            .applyInPandas(lambda pdf: rake_year(pdf, rounds), RAKING_SCHEMA))


def raking_weights_by_region_gender(students: DataFrame, cells: DataFrame, rounds: int = 100) -> DataFrame:
    """Weights that meet region and gender together, and age bands. Cells without inhabitants take no part."""
    inhabited = raking_cells(students, cells).where("population_insee > 0")
    return inhabited.groupBy("year").applyInPandas(
        lambda pdf: rake_year(pdf, rounds, REGION_GENDER_MARGINS), RAKING_SCHEMA)


# --------------------------------------------------------- gender imputation

FEATURES = ["region", "age_group", "year_path_started", "path_category_name"]


@dataclass
class ImputationModel:
    """A fitted imputation: per-feature-combination P(female) and its held-out check."""
    predict: object          # callable DataFrame -> DataFrame adding p_female
    heldout_logloss: float
    baseline_logloss: float
    reg_param: float | None  # None when the model is the training share of F


def _weighted(df: DataFrame) -> DataFrame:
    """Labelled rows aggregated per feature combination and label."""
    return (df.withColumn("label", (F.col("gender") == "F").cast("double"))
            .withColumn("year_path_started", F.col("year_path_started").cast("string"))
            .groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def _fit(train: DataFrame, reg_param: float):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in FEATURES]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in FEATURES],
                        outputCols=[f"{c}_v" for c in FEATURES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=reg_param, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*idx, enc, vec, lr]).fit(train)


def _p_female(model, df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return (model.transform(df)
            .withColumn("p_female", vector_to_array("probability").getItem(1))
            .drop(*[f"{c}_i" for c in FEATURES], *[f"{c}_v" for c in FEATURES], "features",
                  "rawPrediction", "probability", "prediction"))


def _logloss(scored: DataFrame, p_col: str = "p_female") -> float:
    eps = 1e-15
    p = F.least(F.greatest(F.col(p_col), F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    r = scored.agg((F.sum(ll * F.col("weight")) / F.sum("weight")).alias("ll")).first()
    return float(r["ll"]) if r["ll"] is not None else float("nan")


def _share_f(weighted: DataFrame) -> float:
    r = weighted.agg((F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("s")).first()
    return float(r["s"]) if r["s"] is not None else 0.5


def _select(train_rows: DataFrame, seed: int, candidates) -> float | None:
    """Regularisation chosen on an inner fifth of the training rows; None
    (the training share of F) if no candidate beats that share there."""
    inner_train, inner_val = train_rows.randomSplit([0.8, 0.2], seed=seed + 1)
    it, iv = _weighted(inner_train).persist(), _weighted(inner_val).persist()
    best, best_ll = None, _logloss(iv.withColumn("p_female", F.lit(_share_f(it))))
    for r in candidates:
        ll = _logloss(_p_female(_fit(it, r), iv))
        if ll < best_ll:
            best, best_ll = r, ll
    return best


def _predictor(rows: DataFrame, reg: float | None):
    weighted = _weighted(rows).persist()
    if reg is None:
        share = _share_f(weighted)
        return lambda df: df.withColumn("p_female", F.lit(share))
    model = _fit(weighted, reg)
    return lambda df: _p_female(model, df)


def fit_gender_imputation(students: DataFrame, seed: int = 7,
                          candidates=(0.3, 0.03, 0.003)) -> ImputationModel:
    """Fits P(female | region, age group, year, path) on staged F/M rows.

    The held-out check trains without a random fifth of the labelled rows
    (choosing the regularisation inside the training part only) and
    compares the log-loss on that fifth with predicting the training share
    of F for every row. The returned predictor is refit on every labelled
    row with the chosen regularisation.
    """
    labelled = students.where(F.col("gender").isin(*D.BINARY_GENDERS)).select(*FEATURES, "gender")
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    reg = _select(train, seed, candidates)
    tw, sw = _weighted(train).persist(), _weighted(test).persist()
    heldout = _logloss(_predictor(train, reg)(sw))
    baseline = _logloss(sw.withColumn("p_female", F.lit(_share_f(tw))))
    return ImputationModel(_predictor(labelled, reg), heldout, baseline, reg)


def gender_imputation(students: DataFrame, model: ImputationModel) -> DataFrame:
    """P(female) and the predicted gender for each staged row of unknown gender.

    The model is applied once per distinct feature combination (a small
    table) and the result joined back, so equal features get equal
    predictions and the large side is never sent through the model.
    """
    unknown = students.where(F.col("gender") == D.UNKNOWN_GENDER)
    combos = (unknown.select(*FEATURES).distinct()
              .withColumn("year_key", F.col("year_path_started").cast("string")))
    scored = model.predict(combos.withColumn("year_path_started", F.col("year_key"))
                           .withColumn("label", F.lit(0.0)).withColumn("weight", F.lit(1.0)))
    scored = scored.select(F.col("region"), F.col("age_group"),
                           F.col("year_key").cast("int").alias("year_path_started"),
                           F.col("path_category_name"), F.col("p_female"))
    j = unknown.join(bounded_broadcast(scored), FEATURES, "left")
    return j.select("user_id", "path_category_name", "age_group", "region", "year_path_started",
                    "p_female", F.when(F.col("p_female") >= 0.5, F.lit("F")).otherwise(F.lit("M"))
                    .alias("predicted_gender"))


def women_share_with_imputed_gender(students: DataFrame, imputed: DataFrame) -> DataFrame:
    """Women's share of staged rows per (year, region) with unknown genders
    counted by their imputed probability of being female."""
    g = (students.groupBy(F.col("year_path_started").alias("year"), "region")
         .agg(F.count_if(F.col("gender") == "F").alias("n_f"),
              F.count_if(F.col("gender") == "M").alias("n_m"),
              F.count_if(F.col("gender") == D.UNKNOWN_GENDER).alias("n_unknown")))
    p = (imputed.groupBy(F.col("year_path_started").alias("year"), "region")
         .agg(F.sum("p_female").alias("__p")))
    j = g.join(p, ["year", "region"], "left")
    total = F.col("n_f") + F.col("n_m") + F.col("n_unknown")
    return j.select("year", "region", "n_f", "n_m", "n_unknown",
                    F.when(total > 0, (F.col("n_f") + F.coalesce("__p", F.lit(0.0))) / total)
                    .alias("share_f_imputed"))


# --------------------------------------------------------------- forecast

def yearly_learners(students: DataFrame, years=D.YEARS) -> DataFrame:
    """Per region: distinct learners for each year of the series (absent -> 0)."""
    return (students.groupBy("region")
            .pivot("year_path_started", list(years))
            .agg(F.count_distinct("user_id"))
            .fillna(0, subset=[str(y) for y in years]))


def exponential_smoothing(series: list, alpha: float) -> F.Column:
    """Level of simple exponential smoothing started at the first value.

    The forecast is a weighted mean of the observations, so it is never
    negative, equals a constant series and never exceeds the largest value.
    """
    level = series[0].cast("double")
    for s in series[1:]:
        level = F.lit(alpha) * s.cast("double") + F.lit(1 - alpha) * level
    return level


def enrolment_forecast(students: DataFrame, alpha: float = 0.6, years=D.YEARS) -> DataFrame:
    """Next year's distinct learners per region from the yearly series."""
    y = yearly_learners(students, years)
    cols = [F.col(f"`{v}`") for v in years]
    return y.select("region", cols[-1].cast("bigint").alias("last_actual"),
                    exponential_smoothing(cols, alpha).alias(f"forecast_{years[-1] + 1}"))


def forecast_backtest(students: DataFrame, alpha: float = 0.6, years=D.YEARS) -> DataFrame:
    """Forecasts the last year from the earlier ones and compares with the actual."""
    y = yearly_learners(students, years)
    cols = [F.col(f"`{v}`") for v in years]
    pred = exponential_smoothing(cols[:-1], alpha)
    per_region = y.select("region", cols[-1].alias("actual"), pred.alias("forecast"))
    return per_region.agg(
        F.lit(years[-1]).alias("backtest_year"),
        F.count(F.lit(1)).alias("n_regions"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        (F.sum(F.abs(F.col("forecast") - F.col("actual"))) / F.sum("actual")).alias("wape"))

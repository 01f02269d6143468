"""Learned models on Spark MLlib: match outcomes, final positions and table kinds.

Features are Spark column expressions and the estimators are MLlib's, so
training and scoring are distributed; no feature is computed in Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.functions.names import LEAGUE, join_null_safe, season_year
from leaguelake.operators.matches import team_match_rows
from leaguelake.operators.staged import clean_positions, dedupe_match_results

SEASON_KEY = LEAGUE + ["season"]


# ---- match outcomes ------------------------------------------------------------------------

def _previous_season_form(m: DataFrame) -> DataFrame:
    """Each team's form in the league's previous season (per league season).

    Form = goal difference and points per match (3 per win, 1 per draw) over
    the previous season's matches, which are all earlier than any match of
    the season it describes.
    """
    rows = team_match_rows(m)
    form = (rows.groupBy(*SEASON_KEY, "team")
            .agg(F.avg(F.col("gf") - F.col("ga")).alias("gd"),
                 F.avg(F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1)
                       .otherwise(0)).alias("ppm")))
    seasons = m.select(*SEASON_KEY).distinct().withColumn("year", season_year("season"))
    by_year = Window.partitionBy(*LEAGUE).orderBy("year", "season")
    seasons = seasons.withColumn("prev_season", F.lag("season").over(by_year))
    prev = form.withColumnRenamed("season", "prev_season")
    joined = join_null_safe(seasons.select(*LEAGUE, "season", "prev_season"), prev,
                            LEAGUE + ["prev_season"])
    return joined.select(*SEASON_KEY, "team", "gd", "ppm")


def match_features(results: DataFrame) -> DataFrame:
    """Deduplicated matches with outcome label and pre-season features of both teams."""
    m = dedupe_match_results(results)
    form = _previous_season_form(m)
    home = form.select(*SEASON_KEY, F.col("team").alias("local"), F.col("gd").alias("h_gd"),
                       F.col("ppm").alias("h_ppm"))
    away = form.select(*SEASON_KEY, F.col("team").alias("away"), F.col("gd").alias("a_gd"),
                       F.col("ppm").alias("a_ppm"))
    x = join_null_safe(m, home, SEASON_KEY + ["local"], "left")
    x = join_null_safe(x, away, SEASON_KEY + ["away"], "left")
    label = (F.when(F.col("local_goals") > F.col("away_goals"), 0.0)
             .when(F.col("local_goals") == F.col("away_goals"), 1.0).otherwise(2.0))
    return x.select(
        *SEASON_KEY, "local", "away", season_year("season").alias("year"), label.alias("label"),
        F.coalesce("h_gd", F.lit(0.0)).alias("h_gd"), F.coalesce("a_gd", F.lit(0.0)).alias("a_gd"),
        F.coalesce("h_ppm", F.lit(1.0)).alias("h_ppm"), F.coalesce("a_ppm", F.lit(1.0)).alias("a_ppm"),
        F.col("h_gd").isNull().cast("double").alias("h_new"),
        F.col("a_gd").isNull().cast("double").alias("a_new"),
        (F.coalesce("h_gd", F.lit(0.0)) - F.coalesce("a_gd", F.lit(0.0))).alias("gd_diff"))


OUTCOME_FEATURES = ["h_gd", "a_gd", "h_ppm", "a_ppm", "h_new", "a_new", "gd_diff"]


def match_outcome_model(results: DataFrame, split_year: int = 2015) -> DataFrame:
    """Home-win, draw and away-win probabilities for matches from ``split_year`` on.

    A multinomial logistic regression on each team's previous-season form in
    the same league, trained on the matches before ``split_year``.
    """
    data = match_features(results)
    assembler = VectorAssembler(inputCols=OUTCOME_FEATURES, outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.001)
    model = Pipeline(stages=[assembler, lr]).fit(data.where(F.col("year") < split_year))
    scored = model.transform(data.where(F.col("year") >= split_year))
    p = vector_to_array("probability")
    total = p[0] + p[1] + p[2]
    return scored.select(*SEASON_KEY, "local", "away", (p[0] / total).alias("p_home"),
                         (p[1] / total).alias("p_draw"), (p[2] / total).alias("p_away"))


# ---- final positions ---------------------------------------------------------------------

def halfway_features(positions: DataFrame) -> DataFrame:
    """Per team of a qualifying season: first-half features and the final position.

    h is half the season's last matchday; a season qualifies when every team
    has a position at h and at the last matchday. Only matchdays up to h feed
    the features.
    """
    p = clean_positions(positions)
    season = Window.partitionBy(*SEASON_KEY)
    p = p.withColumn("last", F.max("fixture").over(season)) \
         .withColumn("h", F.floor(F.col("last") / 2).cast("bigint"))
    team = (p.groupBy(*SEASON_KEY, "team", "last", "h")
            .agg(F.max(F.when(F.col("fixture") == F.col("h"), F.col("position"))).alias("pos_h"),
                 F.max(F.when(F.col("fixture") == F.col("last"), F.col("position"))).alias("final"),
                 F.avg(F.when(F.col("fixture") <= F.col("h"), F.col("position"))).alias("mean_h"),
                 F.min(F.when(F.col("fixture") <= F.col("h"), F.col("position"))).alias("best_h"),
                 F.max(F.when(F.col("fixture") <= F.col("h"), F.col("position"))).alias("worst_h")))
    team = team.withColumn("n_teams", F.count(F.lit(1)).over(season)) \
               .withColumn("ok", F.min((F.col("pos_h").isNotNull() & F.col("final").isNotNull())
                                       .cast("int")).over(season))
    return (team.where((F.col("ok") == 1) & (F.col("h") >= 1))
            .withColumn("year", season_year("season"))
            .withColumn("rel_h", F.col("pos_h") / F.col("n_teams"))
            .select(*SEASON_KEY, "team", "year", F.col("pos_h").cast("double").alias("pos_h"),
                    "mean_h", F.col("best_h").cast("double").alias("best_h"),
                    F.col("worst_h").cast("double").alias("worst_h"),
                    F.col("n_teams").cast("double").alias("n_teams"), "rel_h",
                    F.col("final").cast("double").alias("label")))


POSITION_FEATURES = ["pos_h", "mean_h", "best_h", "worst_h", "n_teams", "rel_h"]


def final_position_forecast(positions: DataFrame, split_year: int = 2015) -> DataFrame:
    """Predicted final position of each team from the table at the halfway matchday.

    A linear regression trained on seasons before ``split_year``. If on its
    own training seasons it is no better (mean absolute error) than carrying
    the halfway position forward, the halfway position is used instead.
    """
    data = halfway_features(positions)
    train = data.where(F.col("year") < split_year)
    assembler = VectorAssembler(inputCols=POSITION_FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(regParam=0.01)]).fit(train)
    fitted = model.transform(train)
    errors = fitted.agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model"),
                        F.avg(F.abs(F.col("pos_h") - F.col("label"))).alias("carry")).first()
    test = data.where(F.col("year") >= split_year)
    if errors["model"] is not None and errors["model"] < errors["carry"]:
        out = model.transform(test).withColumn("predicted", F.col("prediction"))
    else:
        out = test.withColumn("predicted", F.col("pos_h"))
    return out.select(*SEASON_KEY, "team", F.col("predicted").cast("double").alias("predicted"))


# ---- table kinds -------------------------------------------------------------------------

def grid_features(grids: DataFrame) -> DataFrame:
    """Numeric description of a captured table from its header, body and class only."""
    h = F.lower(F.concat_ws(" | ", F.col("header")))
    cells = F.flatten(F.col("body"))
    n_cells = F.greatest(F.size(cells), F.lit(1))

    def share(pred):
        return F.size(F.filter(cells, pred)) / n_cells

    first_col = F.transform(F.col("body"), lambda r: F.get(r, 0))
    return grids.select(
        "grid_id", "kind",
        F.size("header").cast("double").alias("n_cols"), F.size("body").cast("double").alias("n_rows"),
        h.contains("pts").cast("double").alias("h_pts"),
        h.contains("local").cast("double").alias("h_local"),
        h.contains("jornada").cast("double").alias("h_jornada"),
        h.contains("oles").cast("double").alias("h_goles"),
        h.contains("jugador").cast("double").alias("h_jugador"),
        h.contains("equipo").cast("double").alias("h_equipo"),
        F.coalesce(F.get(F.col("header"), 0), F.lit("")).contains("Pos").cast("double").alias("h0_pos"),
        share(lambda c: c.contains("–")).alias("dash_share"),
        share(lambda c: c.rlike(r"^ *[+-]?[0-9]+\*{0,2} *$")).alias("int_share"),
        (F.size(F.filter(first_col, lambda c: c.rlike(r"^[0-9]+$"))) /
         F.greatest(F.size("body"), F.lit(1))).alias("first_col_int"),
        F.coalesce(F.col("table_class").contains("sortable"), F.lit(False)).cast("double")
        .alias("sortable"))


KIND_FEATURES = ["n_cols", "n_rows", "h_pts", "h_local", "h_jornada", "h_goles", "h_jugador",
                 "h_equipo", "h0_pos", "dash_share", "int_share", "first_col_int", "sortable"]


def table_kind_classifier(grids: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predicted kind of each held-out grid (grid_id divisible by ``holdout_mod``).

    A decision tree over header keywords, shape and cell statistics, trained on
    the detector's labels of the other grids.
    """
    data = grid_features(grids)
    holdout = (F.col("grid_id") % holdout_mod) == 0
    indexer = StringIndexer(inputCol="kind", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=KIND_FEATURES, outputCol="features")
    tree = DecisionTreeClassifier(maxDepth=8, seed=7)
    model = Pipeline(stages=[indexer, assembler, tree]).fit(data.where(~holdout))
    labels = model.stages[0].labels
    scored = model.transform(data.where(holdout))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select("grid_id", "kind",
                         F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"))

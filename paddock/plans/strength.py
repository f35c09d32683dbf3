"""Models of strength: the driver's part and the car's part in a score, and chances of a podium."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.plans.laps import latest_results
from paddock.session import materialize

#: The solver stops once the equations hold to this (root of the summed squares).
RESIDUAL = 1e-5
#: Starts that a record counts as having at the average share, so that short ones say little.
PRIOR_STARTS = 20.0


def driver_car_split(results: DataFrame, residual: float = RESIDUAL) -> DataFrame:
    """What each driver would score in an average car, and each team with an average driver.

    A start's score (11 less the position for the first ten, else 0) is explained by a base, an effect
    of the driver and one of the team, by least squares with the squares of all effects added.  With
    the drivers' effects written in terms of the others, what is left are equations for the base and
    the teams.  Conjugate gradients solve them: each step joins the teams' values to the numbers of
    starts of driver and team, a table far smaller than the starts, and sums them up again.
    """
    rows = latest_results(results.where("constructor_id is not null"))
    score = F.when(F.col("position").between(1, 10), position_score("position")).otherwise(F.lit(0))
    pairs = (rows.groupBy(F.col("driver_id").alias("driver"), F.col("constructor_id").alias("team"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(score).cast("double").alias("s")))
    driver = Window.partitionBy("driver")
    pairs = materialize(pairs.withColumn("of", F.sum("n").over(driver)))

    def without_drivers(value):
        """A value less what the drivers' effects take of it."""
        return value - F.col("n") * F.sum(value).over(driver) / (F.col("of") + 1)

    # The residual of the zero solution, and the diagonal by which steps are scaled.
    state = materialize(pairs.withColumn("r", without_drivers(F.col("s"))).groupBy("team").agg(
        F.sum("r").alias("r"), (F.sum("n") + 1).alias("m")).select(
        "team", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("m")).alias("p"), "m"))
    first = state.agg(F.sum("r"), F.sum("m"), F.sum(F.col("r") ** 2 / F.col("m")), F.sum(F.col("r") ** 2)).first()
    base, base_r, base_m = 0.0, first[0] or 0.0, first[1] or 1.0
    base_p = base_r / base_m
    scaled, rest = (first[2] or 0.0) + base_r * base_p, (first[3] or 0.0) + base_r ** 2
    while rest > residual ** 2:
        moved = pairs.join(state.select("team", "p"), "team").withColumn(
            "q", without_drivers(F.col("n") * (F.col("p") + base_p)))
        state = materialize(state.join(moved.groupBy("team").agg(F.sum("q").alias("q")), "team")
                            .withColumn("q", F.col("q") + F.col("p")))
        sums = state.agg(F.sum(F.col("p") * F.col("q")), F.sum(F.col("q") - F.col("p"))).first()
        step = scaled / (sums[0] + base_p * sums[1])
        r = F.col("r") - step * F.col("q")
        base, base_r = base + step * base_p, base_r - step * sums[1]
        left = state.agg(F.sum(r ** 2 / F.col("m")), F.sum(r ** 2)).first()
        before, scaled = scaled, left[0] + base_r ** 2 / base_m
        rest = left[1] + base_r ** 2
        turn = scaled / before
        state = state.select("team", (F.col("x") + step * F.col("p")).alias("x"), r.alias("r"),
                             (r / F.col("m") + turn * F.col("p")).alias("p"), "m")
        base_p = base_r / base_m + turn * base_p
    teams = state.select(F.lit("team").alias("kind"), F.col("team").alias("id"),
                         (F.col("m") - 1).cast("long").alias("starts"),
                         (F.col("x") + base).alias("expected_score"))
    left = F.col("s") - F.col("n") * (F.col("x") + base)
    drivers = pairs.join(state.select("team", "x"), "team").groupBy("driver").agg(
        F.sum("n").alias("starts"), (F.sum(left) / (F.sum("n") + 1) + base).alias("expected_score"))
    return teams.unionByName(drivers.select(F.lit("driver").alias("kind"), F.col("driver").alias("id"),
                                            "starts", "expected_score"))


def podium_forecast(results: DataFrame, races: DataFrame, since: int = 2016) -> DataFrame:
    """The chance of each starter to finish in the first three, for seasons from ``since`` on.

    A logistic regression on what is known at the start: how often starts from the grid slot, of the
    driver and of the team ended on the podium.  For a season to learn from, the records reach to the
    season before it; for the forecast, to the one before ``since``, so no later outcome is used.
    """
    seasons = races.where("race_year is not null").select("race_id", "race_year").dropDuplicates(["race_id"])
    starts = materialize(latest_results(results).join(seasons, "race_id").select(
        "race_id", "driver_id", "constructor_id", "grid", "race_year",
        F.coalesce(F.col("position").between(1, 3), F.lit(False)).alias("podium")))
    past = starts.where(F.col("race_year") < since)
    share, known = past.agg(F.avg(F.col("podium").cast("double")), F.count(F.lit(1))).first()
    coming = F.when(F.col("race_year") < since, F.col("race_year")).otherwise(F.lit(since))
    rows = starts.withColumn("_season", coming)
    if not share or share == 1:  # nothing to tell apart yet
        return (rows.where(F.col("race_year") >= since)
                .select("race_id", "driver_id", F.lit(float(share or 0)).alias("chance"), "podium"))
    features = []
    for key in ("grid", "driver_id", "constructor_id"):
        record = _records(past, key, since)
        same = rows[key].eqNullSafe(record["_key"]) & (rows["_season"] == record["_until"])
        good, all_ = (F.coalesce(x, F.lit(0)) for x in ("_good", "_all"))
        rate = (good + PRIOR_STARTS * share) / (all_ + PRIOR_STARTS)
        name = f"_{key}_odds"
        rows = (rows.join(record, same, "left").withColumn(name, F.log(rate / (1 - rate)))
                .drop("_key", "_until", "_good", "_all"))
        features.append(name)
    rows = materialize(rows)
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        rows.where(F.col("race_year") < since).withColumn("label", F.col("podium").cast("double")))
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(assembled)
    total = reduce(lambda a, b: a + b, [F.col(x) * float(w) for x, w in
                                        zip(features, model.coefficients, strict=True)],
                   F.lit(float(model.intercept)))
    return rows.where(F.col("race_year") >= since).select(
        "race_id", "driver_id", (1 / (1 + F.exp(-total))).alias("chance"), "podium")


def _records(past: DataFrame, key: str, since: int) -> DataFrame:
    """Podiums and starts of each ``key`` before every season it starts in, and before ``since``."""
    yearly = past.groupBy(F.col(key).alias("_key"), F.col("race_year").alias("_until")).agg(
        F.count_if("podium").alias("_good"), F.count(F.lit(1)).alias("_all"))
    last = yearly.select("_key").distinct().select("_key", F.lit(since).alias("_until"),
                                                   F.lit(0).cast("long").alias("_good"),
                                                   F.lit(0).cast("long").alias("_all"))
    before = Window.partitionBy("_key").orderBy("_until").rowsBetween(Window.unboundedPreceding, -1)
    return yearly.unionByName(last).select(
        "_key", "_until", *[F.sum(x).over(before).alias(x) for x in ("_good", "_all")])

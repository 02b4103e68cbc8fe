"""Who came back and when, from the days that players really played.

A save lists the dates on which its player played. Rolling counts and curves are built from differences: a
player adds 1 where a span begins and takes it away where it ends, so nobody is repeated for every day or window
they count in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiverlake.functions.coerce import as_object
from quiverlake.functions.stats import pct, utc_date
from quiverlake.operators.cohort import players_clean
from quiverlake.tables import PlayerTables

DAYS_PLAYED_PATH = "$.METRICS.sessions.daysPlayedSet"
#: Window lengths in days of the daily, weekly and monthly counts.
WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def played_days(data: Column) -> Column:
    """The dates on which a save's player played, as a sorted array; names that are no dates are left out."""
    names = F.filter(F.map_keys(as_object(data, DAYS_PLAYED_PATH)), lambda n: n.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    dates = F.filter(F.transform(names, lambda n: n.try_cast("date")), lambda d: d.isNotNull())
    return F.array_sort(F.coalesce(dates, F.array().cast("array<date>")))


def _span_changes(name: str, width: int) -> list[Column]:
    """Where the player's spans of days counted in one window length begin (1) and have ended (-1)."""

    def change(day: Column, by: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(by if n == name else 0).alias(n) for n in WINDOWS])

    def starts(day: Column, i: Column) -> Column:
        return (i == 0) | (F.date_diff(day, F.get("days", i - 1)) > width)

    def ends(day: Column, i: Column) -> Column:
        return (i == F.size("days") - 1) | (F.date_diff(F.get("days", i + 1), day) > width)

    return [
        F.transform(F.filter("days", starts), lambda day: change(day, 1)),
        F.transform(F.filter("days", ends), lambda day: change(F.date_add(day, width), -1)),
    ]


def active_users(t: PlayerTables) -> DataFrame:
    """Distinct players active on each day and in the 7 and 30 days that end with it.

    One row per day between the first and the last active day of anyone, without stretches in which nobody was
    active for 30 days. Days after a player's last fetch are ignored.
    """
    until = utc_date(F.col("last_fetched_at"))
    players = players_clean(t.players).select(until.alias("until"), played_days(F.col("data")).alias("days"))
    players = players.select(F.filter("days", lambda d: d <= F.col("until")).alias("days"))

    # In each window length, a played day counts until the window has passed or the next played day takes over.
    changes = players.select(F.inline(F.concat(*[part for name, width in WINDOWS.items() for part in _span_changes(name, width)])))
    changes = changes.groupBy("day").agg(*[F.sum(n).alias(n) for n in WINDOWS])
    # From here on there is at most one row per calendar day, so one ordered window is small.
    order = Window.orderBy("day")
    sums = changes.select("day", F.lead("day").over(order).alias("next"), *[F.sum(n).over(order).alias(n) for n in WINDOWS])
    last = F.max(F.when(F.col("dau") > 0, F.date_sub("next", 1))).over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    known = sums.withColumn("last", last).where((F.col("mau") > 0) & (F.col("day") <= F.col("last")))
    days = known.withColumn("day", F.explode(F.sequence("day", F.least(F.date_sub("next", 1), "last"))))
    return days.select("day", *WINDOWS, (F.col("dau") / F.col("mau")).alias("stickiness"))


def retention_curve(t: PlayerTables) -> DataFrame:
    """Per signup week, the share of players who played exactly ``day_n`` days after they joined.

    Only players whose day had passed when they were last fetched count for it, so ``players`` falls
    as ``day_n`` grows, and young accounts don't lower the curve.
    """
    players = players_clean(t.players).where("join_date is not null").select(
        F.to_date(F.date_trunc("week", "join_date")).alias("week"),
        F.date_diff(utc_date(F.col("last_fetched_at")), "join_date").alias("observed"),
        F.transform(played_days(F.col("data")), lambda d: F.date_diff(d, "join_date")).alias("days"),
    ).where("observed > 0")
    # Players per week and length of observation; those observed longer count for all shorter days, too.
    lengths = players.groupBy("week", "observed").agg(F.count("*").alias("n"))
    longer = Window.partitionBy("week").orderBy(F.desc("observed"))
    shorter = F.coalesce(F.lead("observed").over(longer), F.lit(0))
    at_risk = lengths.select("week", F.sum("n").over(longer).alias("players"), shorter.alias("first"), "observed")
    at_risk = at_risk.select("week", F.explode(F.sequence("first", F.col("observed") - 1)).alias("day_n"), "players")
    played = players.select("week", F.explode(F.filter("days", lambda n: (n >= 0) & (n < F.col("observed")))).alias("day_n"))
    active = played.groupBy("week", "day_n").agg(F.count("*").alias("active"))
    rows = at_risk.join(active, ["week", "day_n"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return rows.select("week", "day_n", "players", "active", pct(F.col("active"), F.col("players")).alias("pct"))


#: Hours after joining before which it isn't known whether a player comes back.
KNOWN_AFTER_HOURS = 48
#: Size of the vector that a session's fields are hashed into, and the pull of the fit towards equal chances.
HASHED_FIELDS, REGULARISATION = 1 << 12, 1e-3


def return_prediction(t: PlayerTables) -> DataFrame:
    """How likely players are to come back on another day, judged by their first session alone.

    A logistic regression over all fields of the session but its time, fitted by Spark on all players of whom it is
    known (``returned``). Its constant is free, so the mean estimate equals the share who returned.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    known = F.col("last_fetched_at") >= F.col("first_join_at") + F.make_dt_interval(hours=F.lit(KNOWN_AFTER_HOURS))
    players = players_clean(t.players).select("user_id", F.when(known, F.coalesce("days_played", F.lit(0)) >= 2).alias("returned"))
    sessions = t.sessions.where("idx = 1").drop("idx", "ts")
    fields = [f for f in sessions.schema.fields if f.name != "user_id"]
    numbers = [f.name for f in fields if f.dataType.typeName() in ("integer", "long", "double")]
    # Counters run from 0 to huge; their logarithms are on one scale. A missing number is a fact of its own.
    inputs = [(F.signum(n) * F.log1p(F.abs(F.col(n).cast("double")))).alias(n) for n in numbers]
    inputs += [F.coalesce(F.col(f.name).cast("string"), F.lit("")).alias(f.name) for f in fields if f.name not in numbers]
    missing = F.concat_ws(",", *[F.when(F.col(n).isNull(), F.lit(n)) for n in numbers]).alias("missing")
    rows = players.join(sessions, "user_id").select("user_id", "returned", *inputs, missing)
    rows = FeatureHasher(inputCols=[*(f.name for f in fields), "missing"], outputCol="features", numFeatures=HASHED_FIELDS).transform(rows)
    rows = rows.select("user_id", "returned", "features")

    seen, back = rows.agg(F.count("returned"), F.count_if("returned")).first()
    if back in (0, seen):
        chance = F.lit(back / seen if seen else 0.5)
        return rows.select("user_id", "returned", chance.cast("double").alias("p_return"))
    labelled = rows.where("returned is not null").withColumn("label", F.col("returned").cast("double"))
    fitted = LogisticRegression(regParam=REGULARISATION, maxIter=100).fit(labelled).transform(rows)
    return fitted.select("user_id", "returned", vector_to_array("probability")[1].alias("p_return"))

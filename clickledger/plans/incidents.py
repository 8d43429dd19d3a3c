"""Bird-strike incident queries: counts, extremes, bands and positional picks.

Each is a single-table scan with column pruning; the positional picks use a
top-n under a total order (ties broken by ``id``), never an unsorted limit.
Text compares exactly unless a query says otherwise: the aircraft prefix
match alone ignores case and accents, through a collation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions import calendar as cal
from clickledger.functions.numeric import exact_mean
from clickledger.functions.sqltext import half_up
from clickledger.operators.ranking import first_by_order
from clickledger.sources.tables import read_table

ACCENT_BLIND = "UNICODE_CI_AI"


def distinct_aircraft_count(incidents: DataFrame) -> DataFrame:
    return incidents.agg(F.countDistinct("aircraft").alias("n_aircraft"))


def min_speed_aircraft_prefix(incidents: DataFrame, prefix: str = "H") -> DataFrame:
    """Lowest speed among aircraft starting with ``prefix``, ignoring case and accents."""
    match = F.startswith(F.collate(F.col("aircraft"), ACCENT_BLIND), F.lit(prefix))
    return incidents.where(F.col("speed").isNotNull() & match).agg(
        F.min("speed").alias("min_speed")
    )


def phase_counts(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("phase_of_flight").agg(F.count(F.lit(1)).alias("n_incidents"))


def rarest_flight_phase(incidents: DataFrame) -> DataFrame:
    """The phase with the fewest incidents; ties to the lowest phase, NULL first."""
    return first_by_order(
        phase_counts(incidents), [F.asc("n_incidents"), F.asc_nulls_first("phase_of_flight")]
    )


def costliest_phase_by_rounded_avg(incidents: DataFrame) -> DataFrame:
    """The phase with the highest mean cost, rounded to a whole number first."""
    per_phase = incidents.groupBy("phase_of_flight").agg(
        exact_mean(F.sum("cost"), F.count("cost"), 0, 20).cast("bigint").alias("avg_cost")
    )
    return first_by_order(
        per_phase.where(F.col("avg_cost").isNotNull()),
        [F.desc("avg_cost"), F.asc_nulls_first("phase_of_flight")],
    )


def fastest_short_state(incidents: DataFrame, max_bytes: int = 5) -> DataFrame:
    """Highest mean speed among states of at most ``max_bytes`` UTF-8 bytes."""
    short = incidents.where(
        F.col("state").isNotNull() & (F.octet_length("state") <= max_bytes)
    )
    per_state = short.groupBy("state").agg(
        exact_mean(F.sum("speed"), F.count("speed"), 4, 14).alias("avg_speed")
    )
    return first_by_order(
        per_state.where(F.col("avg_speed").isNotNull()), [F.desc("avg_speed"), F.asc("state")]
    )


def incident_stats_by_phase(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("phase_of_flight").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.sum("cost").alias("total_cost"),
        exact_mean(F.sum("cost"), F.count("cost"), 4, 23).alias("avg_cost"),
    )


def nth_incident_state(incidents: DataFrame, n: int = 145) -> DataFrame:
    return first_by_order(incidents.select("id", "state"), [F.asc("id")], n)


def latest_flight_date(incidents: DataFrame) -> DataFrame:
    return incidents.agg(F.max("flight_date").alias("latest_flight_date"))


def nth_highest_distinct_cost(incidents: DataFrame, n: int = 50) -> DataFrame:
    costs = incidents.where(F.col("cost").isNotNull()).select("cost").distinct()
    return first_by_order(costs, [F.desc("cost")], n)


def second_complete_incident_state(incidents: DataFrame, n: int = 2) -> DataFrame:
    """The ``n``-th incident by id with a known bird size and a non-blank state."""
    complete = incidents.where(
        F.col("bird_size").isNotNull() & F.col("state").isNotNull() & (F.col("state") != "")
    )
    return first_by_order(complete.select("id", "state", "bird_size"), [F.asc("id")], n)


def week52_incident_age(
    incidents: DataFrame,
    state: str = "Colorado",
    iso_week: int = 52,
    as_of: dt.date = dt.date(2015, 6, 30),
) -> DataFrame:
    """Days from each incident of one state in one ISO week to ``as_of``."""
    week = cal.week_iso(F.col("flight_date"))
    return incidents.where((F.col("state") == F.lit(state)) & (week == F.lit(iso_week))).select(
        "id", "state", "flight_date",
        week.alias("iso_week"),
        F.datediff(F.lit(as_of), F.col("flight_date")).alias("day_diff"),
    )


def speed_bands(incidents: DataFrame, cut: int = 100) -> DataFrame:
    """'High speed' at or above ``cut``; 'Low speed' below it or when unknown."""
    label = F.when(F.col("speed") >= F.lit(cut), F.lit("High speed")).otherwise(F.lit("Low speed"))
    return incidents.select("id", "speed", label.alias("speed_cat"))


def distinct_states(incidents: DataFrame) -> DataFrame:
    return incidents.select("state").distinct()


def _over_incidents(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_table(spark, tables_dir, "birdstrikes"))

    run.__name__ = f"{fn.__name__}_run"
    run.__doc__ = f"{fn.__name__} over the stored incident table, with default parameters."
    return run


distinct_aircraft_count_run = _over_incidents(distinct_aircraft_count)
min_speed_aircraft_prefix_run = _over_incidents(min_speed_aircraft_prefix)
rarest_flight_phase_run = _over_incidents(rarest_flight_phase)
costliest_phase_by_rounded_avg_run = _over_incidents(costliest_phase_by_rounded_avg)
fastest_short_state_run = _over_incidents(fastest_short_state)
incident_stats_by_phase_run = _over_incidents(incident_stats_by_phase)
nth_incident_state_run = _over_incidents(nth_incident_state)
latest_flight_date_run = _over_incidents(latest_flight_date)
nth_highest_distinct_cost_run = _over_incidents(nth_highest_distinct_cost)
second_complete_incident_state_run = _over_incidents(second_complete_incident_state)
week52_incident_age_run = _over_incidents(week52_incident_age)
speed_bands_run = _over_incidents(speed_bands)
distinct_states_run = _over_incidents(distinct_states)


# Reference SQL (DuckDB) over the raw ``birdstrikes`` table, default parameters.
DISTINCT_AIRCRAFT_COUNT_SQL = "SELECT count(DISTINCT aircraft) AS n_aircraft FROM birdstrikes"
MIN_SPEED_AIRCRAFT_PREFIX_SQL = """
SELECT min(speed) AS min_speed FROM birdstrikes
WHERE speed IS NOT NULL AND strip_accents(lower(aircraft)) LIKE 'h%'"""
RAREST_FLIGHT_PHASE_SQL = """
SELECT phase_of_flight, count(*) AS n_incidents FROM birdstrikes GROUP BY phase_of_flight
ORDER BY n_incidents, phase_of_flight NULLS FIRST LIMIT 1"""
COSTLIEST_PHASE_BY_ROUNDED_AVG_SQL = f"""
SELECT phase_of_flight, avg_cost FROM (
  SELECT phase_of_flight, CAST({half_up("sum(cost)", "count(cost)", 0, 20)} AS BIGINT) AS avg_cost
  FROM birdstrikes GROUP BY phase_of_flight
) WHERE avg_cost IS NOT NULL ORDER BY avg_cost DESC, phase_of_flight NULLS FIRST LIMIT 1"""
FASTEST_SHORT_STATE_SQL = f"""
SELECT state, avg_speed FROM (
  SELECT state, {half_up("sum(speed)", "count(speed)", 4, 14)} AS avg_speed
  FROM birdstrikes WHERE state IS NOT NULL AND strlen(state) <= 5 GROUP BY state
) WHERE avg_speed IS NOT NULL ORDER BY avg_speed DESC, state LIMIT 1"""
INCIDENT_STATS_BY_PHASE_SQL = f"""
SELECT phase_of_flight, count(*) AS n_incidents, CAST(sum(cost) AS BIGINT) AS total_cost,
  {half_up("sum(cost)", "count(cost)", 4, 23)} AS avg_cost
FROM birdstrikes GROUP BY phase_of_flight"""
NTH_INCIDENT_STATE_SQL = "SELECT id, state FROM birdstrikes ORDER BY id LIMIT 1 OFFSET 144"
LATEST_FLIGHT_DATE_SQL = "SELECT max(flight_date) AS latest_flight_date FROM birdstrikes"
NTH_HIGHEST_DISTINCT_COST_SQL = """
SELECT DISTINCT cost FROM birdstrikes WHERE cost IS NOT NULL ORDER BY cost DESC LIMIT 1 OFFSET 49"""
SECOND_COMPLETE_INCIDENT_STATE_SQL = """
SELECT id, state, bird_size FROM birdstrikes
WHERE bird_size IS NOT NULL AND state IS NOT NULL AND state <> ''
ORDER BY id LIMIT 1 OFFSET 1"""
WEEK52_INCIDENT_AGE_SQL = """
SELECT id, state, flight_date, CAST(weekofyear(flight_date) AS INT) AS iso_week,
  CAST(date_diff('day', flight_date, DATE '2015-06-30') AS INT) AS day_diff
FROM birdstrikes WHERE state = 'Colorado' AND weekofyear(flight_date) = 52"""
SPEED_BANDS_SQL = """
SELECT id, speed, CASE WHEN speed >= 100 THEN 'High speed' ELSE 'Low speed' END AS speed_cat
FROM birdstrikes"""
DISTINCT_STATES_SQL = "SELECT DISTINCT state FROM birdstrikes"

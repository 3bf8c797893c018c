"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``police_feed.parquet``, ``court_feed.parquet``, ``corrections_feed.parquet``,
``landing_lines.parquet``, ``crime_extract.parquet``) and returns a DataFrame.

The star is built once per application and input folder (``plans.star.star_for``)
and reused by every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import reports as R
from .plans import star as ST


def _star(spark: SparkSession, data_dir: str) -> dict:
    return ST.star_for(spark, data_dir)


# --- star ------------------------------------------------------------------------


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole star and return the fact."""
    return _star(spark, data_dir)["fact_crime_case"]


def _dim(name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _star(spark, data_dir)[name]

    job.__name__ = name
    job.__doc__ = f"The {name} dimension of the star."
    return job


dim_date = _dim("dim_date")
dim_crime_type = _dim("dim_crime_type")
dim_city = _dim("dim_city")
dim_geolocation = _dim("dim_geolocation")
dim_court = _dim("dim_court")
dim_judge = _dim("dim_judge")
dim_officer = _dim("dim_officer")
dim_victim = _dim("dim_victim")
dim_defendant = _dim("dim_defendant")
dim_sentence_type = _dim("dim_sentence_type")
dim_verdict_type = _dim("dim_verdict_type")
dim_release_reason = _dim("dim_release_reason")


def star_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the thirteen tables as SQL views and list their row and column counts."""
    star = _star(spark, data_dir)
    parts = []
    for name in ST.STAR_TABLES:
        star[name].createOrReplaceTempView(name)
        ncols = len(star[name].columns)
        parts.append(
            spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count, {ncols} AS column_count FROM {name}")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_count", F.col("column_count").cast("int"))


STAR_BUILT_AT = "2026-03-18T00:00:00Z"


def star_incremental_refresh(spark: SparkSession, data_dir: str, built_at: str = STAR_BUILT_AT) -> DataFrame:
    """Build a star from what had arrived before ``built_at`` (messages without a readable time
    included), refresh it with the rest, and return the cases that differ."""
    from .functions.dates import parse_timestamp
    from .plans.refresh import refresh_star, remember_messages
    from .session import new_work_dir

    feeds = _feeds(spark, data_dir)
    late = F.coalesce(parse_timestamp(F.col("_ingested_at")) >= F.lit(built_at).cast("timestamp"), F.lit(False))
    early = {feed: rows.where(~late) for feed, rows in feeds.items()}
    base = new_work_dir(spark, "refreshed-star")
    ST.build_star(spark, *early.values(), base)
    remember_messages(spark, base, early)
    return refresh_star(spark, base, feeds)


# --- reports ---------------------------------------------------------------------


def _report(fn, **params):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_star(spark, data_dir), **params)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


filter_options = _report(R.filter_options)
overview_totals = _report(R.overview_totals)
star_cardinalities = _report(R.star_cardinalities)
cases_by_year = _report(R.cases_by_year)
cases_by_month = _report(R.cases_by_month)
cases_by_day = _report(R.cases_by_day)
cases_by_weekday = _report(R.cases_by_weekday)
completed_month_trend = _report(R.completed_month_trend)
peak_month = _report(R.peak_month)
avg_monthly_cases = _report(R.avg_monthly_cases)
crime_type_share = _report(R.crime_type_share)
cases_by_type_year = _report(R.cases_by_type_year)
top_cities = _report(R.top_cities)
avg_cases_per_city = _report(R.avg_cases_per_city)
city_crime_mix = _report(R.city_crime_mix)
top_city_crime_grid = _report(R.top_city_crime_grid)
cases_by_city_year = _report(R.cases_by_city_year)
city_yoy_growth = _report(R.city_yoy_growth)
city_yoy_swings = _report(R.city_yoy_swings)
verdict_share = _report(R.verdict_share)
conviction_rate = _report(R.conviction_rate)
verdicts_by_type = _report(R.verdicts_by_type)
verdict_composition = _report(R.verdict_composition)
top_courts = _report(R.top_courts)
court_workload = _report(R.court_workload)
sentence_type_counts = _report(R.sentence_type_counts)
sentence_by_type = _report(R.sentence_by_type)
avg_days_to_verdict = _report(R.avg_days_to_verdict)
days_to_verdict_by_type = _report(R.days_to_verdict_by_type)
judge_turnaround = _report(R.judge_turnaround)
imprisoned_total = _report(R.imprisoned_total)
still_incarcerated = _report(R.still_incarcerated)
imprisoned_by_type = _report(R.imprisoned_by_type)
imprisonment_rate = _report(R.imprisonment_rate)
avg_sentence = _report(R.avg_sentence)
avg_days_served = _report(R.avg_days_served)
release_reasons = _report(R.release_reasons)
release_reasons_by_type = _report(R.release_reasons_by_type)
release_trend = _report(R.release_trend)
age_profile = _report(R.age_profile)
age_by_role = _report(R.age_by_role)
bail_and_fines = _report(R.bail_and_fines)
key_insights = _report(R.key_insights)
officer_workload = _report(R.officer_workload)

# The example slice: crimes of 2023 that are thefts or frauds, anywhere.
EXAMPLE_FILTERS = R.Filters(years=(2023,), crime_types=("Theft", "Fraud"))


def filtered_case_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases of the example slice (2023; Theft or Fraud; any country and city)."""
    return R.filtered_case_view(_star(spark, data_dir), EXAMPLE_FILTERS)


def month_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months that a daily report of the example slice can offer."""
    return R.month_options(_star(spark, data_dir), EXAMPLE_FILTERS)


def fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact by crime month and read it back."""
    from .plans.monthly import store_by_month
    from .session import new_work_dir

    star = _star(spark, data_dir)
    return store_by_month(star["fact_crime_case"], star["dim_date"], new_work_dir(spark, "fact-by-month"))


def prison_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """People held in each prison on the first day of every month."""
    from .plans.custody import prison_population as count_inmates

    return count_inmates(ST.accepted_for(spark, data_dir)["records"])


def crime_to_custody_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported crimes followed through court, conviction, prison and release."""
    from .plans.custody import crime_to_custody_funnel as follow

    acc = ST.accepted_for(spark, data_dir)
    return follow(acc["crimes"], acc["cases"], acc["records"])


def reoffence_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every release from prison, the person's next crime and the days observed since."""
    from .plans.custody import reoffence_after_release as follow

    acc = ST.accepted_for(spark, data_dir)
    return follow(acc["crimes"], acc["cases"], acc["records"])


def near_repeat_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of crimes of one type within 14 days and 1,000 metres."""
    from .plans.near_repeats import near_repeat_crimes as pair

    return pair(ST.accepted_for(spark, data_dir)["crimes"])


def reoffending_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of released people who offend again within a number of days, per release reason."""
    from .plans import custody

    acc = ST.accepted_for(spark, data_dir)
    return custody.reoffending_curve(
        custody.reoffence_after_release(acc["crimes"], acc["cases"], acc["records"], keep=["release_reason"]))


def court_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custodial cases per court beside the number expected for its crimes and defendants."""
    from .plans.courts import court_severity as compare

    acc = ST.accepted_for(spark, data_dir)
    return compare(acc["crimes"], acc["cases"])


def crime_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells with crimes, and whether crime is concentrated around them beyond chance."""
    from .plans.hotspots import crime_hotspots as score

    return score(ST.accepted_for(spark, data_dir)["crimes"])


def open_data_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write court cases as open data in which nobody can be singled out, and read it back."""
    from .plans.open_data import anonymous_cases
    from .session import new_work_dir

    acc = ST.accepted_for(spark, data_dir)
    path = new_work_dir(spark, "open-data")
    anonymous_cases(acc["crimes"], acc["cases"]).write.parquet(path)
    return spark.read.parquet(path)


def identity_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """National IDs proposed for messages that were rejected only for lacking one."""
    from .plans.identity import identity_repair as repair
    from .session import new_work_dir

    acc = ST.accepted_for(spark, data_dir)
    return repair(spark, _feeds(spark, data_dir), acc["crimes"], acc["cases"], new_work_dir(spark, "repaired"))


def file_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each crime, case and record, with the time it was valid."""
    from .plans.history import file_history as trace
    from .session import new_work_dir

    acc = ST.accepted_for(spark, data_dir)
    return trace(spark, _feeds(spark, data_dir), acc["crimes"], acc["cases"], new_work_dir(spark, "history"))


def rule_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes, cases and records that each blocking rule alone keeps out."""
    from .plans.rule_cost import rule_cost as weigh

    acc = ST.accepted_for(spark, data_dir)
    return weigh(spark, _feeds(spark, data_dir), acc["crimes"], acc["cases"], acc["records"])


# --- ingestion ---------------------------------------------------------------------

_LAYERS: dict[tuple, str] = {}


def layers_for(spark: SparkSession, data_dir: str) -> str:
    """Stream the three feeds of ``data_dir`` into fresh bronze, silver and gold
    layers once per application, and return the layers folder."""
    from .session import configure_session
    from .sources.feeds import feeds_version

    configure_session(spark)
    key = feeds_version(spark, data_dir)
    if key not in _LAYERS:
        _LAYERS[key] = _new_layers(spark, data_dir)
    return _LAYERS[key]


def _new_layers(spark: SparkSession, data_dir: str) -> str:
    from .session import new_work_dir
    from .sources.feeds import FEED_TABLES, exists, table_path
    from .streaming.jobs import ingest

    root = new_work_dir(spark, "layers")
    sources = {feed: table_path(data_dir, table) for feed, table in FEED_TABLES.items()}
    ingest(spark, {f: p for f, p in sources.items() if exists(spark, p)}, f"{root}/data", f"{root}/checkpoint")
    return root


def compact_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds and merge what that leaves; rows and files of each partition."""
    from .plans.layers import compact_layers as merge

    return merge(spark, f"{_new_layers(spark, data_dir)}/data")


def _ingested(feed: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        from .streaming.jobs import accepted_from_layers

        return accepted_from_layers(spark, f"{layers_for(spark, data_dir)}/data")[feed]

    return job


ingest_police_stream = _ingested("police")
ingest_police_stream.__doc__ = "Stream police messages into the layers; the final accepted crimes."
ingest_court_stream = _ingested("court")
ingest_court_stream.__doc__ = "Stream court messages into the layers; the final accepted cases."
ingest_corrections_stream = _ingested("corrections")
ingest_corrections_stream.__doc__ = "Stream corrections messages into the layers; the final accepted records."


def _feeds(spark: SparkSession, data_dir: str) -> dict:
    from .session import configure_session
    from .sources.feeds import load_feeds

    configure_session(spark)
    return load_feeds(spark, data_dir)


def stream_batch_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and eight-hour ingestion batch: total, passed, dropped, matched, orphaned."""
    from .plans.layers import batch_funnel

    acc = ST.accepted_for(spark, data_dir)
    return batch_funnel(_feeds(spark, data_dir), acc["crimes"], acc["cases"])


def orphan_resolution_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ingestion batches children waited for their parents, per feed."""
    from .plans.layers import orphan_resolution_latency as wait

    return wait(_feeds(spark, data_dir))


def bronze_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every message to bronze by UTC ingestion date; rows per feed and partition."""
    from .plans.layers import bronze_partitions as write_and_count
    from .session import new_work_dir

    return write_and_count(spark, _feeds(spark, data_dir), new_work_dir(spark, "bronze"))


def orphan_replay_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locally valid court and corrections rows whose parent is not accepted."""
    from .plans.feeds import orphan_queue

    feeds = _feeds(spark, data_dir)
    acc = ST.accepted_for(spark, data_dir)
    return orphan_queue(feeds["court"], feeds["corrections"], acc["crimes"], acc["cases"])


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store messages that break a blocking rule; what each business ID's messages break."""
    from .plans.quarantine import quarantine
    from .session import new_work_dir

    return quarantine(_feeds(spark, data_dir), new_work_dir(spark, "quarantine"))


def layer_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and rows per layer and feed after ingestion, growth and a health verdict."""
    from .plans.layers import layer_audit

    root = layers_for(spark, data_dir)
    return layer_audit(spark, f"{root}/data", f"{root}/audit")


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    from .session import configure_session
    from .sources.feeds import load_table

    configure_session(spark)
    return load_table(spark, data_dir, "landing_lines")


_TOPICS: dict[tuple, str] = {}


def _published(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The landing lines as messages, and the folder of them.  One ledger serves all calls of an
    application, so only batches that are new are published."""
    from .session import new_work_dir
    from .sources.landing import publish_landing

    lines = _landing(spark, data_dir)
    root = _TOPICS.setdefault((spark.sparkContext.applicationId, data_dir.rstrip("/")), new_work_dir(spark, "topics"))
    return publish_landing(spark, lines, f"{root}/messages", f"{root}/ledger"), f"{root}/messages"


def landing_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landing batches once, in order, as keyed messages; one row per valid line."""
    return _published(spark, data_dir)[0].select("line_id", "topic", "key", "value")


def bus_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topics of the landing messages, ingest them, and say what became of each
    business ID."""
    from .plans.landing import message_outcomes
    from .session import new_work_dir
    from .streaming.jobs import read_bus, run_feeds, stream_session

    root = new_work_dir(spark, "bus")
    feeds = read_bus(stream_session(spark), _published(spark, data_dir)[1], "parquet")
    run_feeds(feeds, f"{root}/layers", f"{root}/checkpoint").awaitTermination()
    return message_outcomes(spark, f"{root}/layers")


def landing_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines through bronze, silver and gold; accepted business keys per feed."""
    from .plans.landing import ingest_landing
    from .session import new_work_dir

    return ingest_landing(spark, _landing(spark, data_dir), new_work_dir(spark, "landing"))


# --- exports -----------------------------------------------------------------------


def serving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the thirteen star tables, and the model result tables that a training run has left,
    into a JSON serving store; a status per table."""
    from .ml.jobs import result_tables
    from .session import new_work_dir
    from .sources.exports import load_serving

    star = _star(spark, data_dir)
    tables = {t: star[t] for t in ST.STAR_TABLES} | result_tables(spark, data_dir)
    return load_serving(spark, tables, new_work_dir(spark, "serving")).drop("reason")


def star_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each star table as a folder of headed CSV files."""
    from .session import new_work_dir
    from .sources.exports import export_csv

    star = _star(spark, data_dir)
    return export_csv(spark, {t: star[t] for t in ST.STAR_TABLES}, new_work_dir(spark, "csv"))


_REFRESHED: dict[tuple, str] = {}


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take new messages through star and models into the serving store; a status per served table.
    Calls of one application share the star and the store, so later ones find earlier messages."""
    from .ml.refresh import full_refresh as refresh
    from .session import new_work_dir

    feeds = _feeds(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    root = _REFRESHED.setdefault(key, new_work_dir(spark, "full-refresh"))
    return refresh(spark, feeds, f"{root}/star", f"{root}/store", new_work_dir(spark, "full-refresh-models"))

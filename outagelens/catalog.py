"""Named jobs over a data folder of Parquet tables.

Every function takes ``(spark, data_dir)`` (plus keyword parameters with the
defaults a data team runs) and returns a DataFrame. The folder holds
``outage_obs`` (raw history), ``feed_responses`` (logged fetch attempts),
``extract_runs`` (run settings) and ``query_requests`` (logged queries), each
as ``<name>.parquet``.

Model-table jobs compute their plan from the raw table. Jobs that read the
outage view use the published model snapshot of the raw table, built once
and reused while the raw files are unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagelens import functions as FN
from outagelens.config import code_version, fresh_path, work_root
from outagelens.operators.runs import mark_day_starts, runs_from_days
from outagelens.plans import availability as A
from outagelens.plans import build as B
from outagelens.plans import extract as X
from outagelens.plans import history as H
from outagelens.plans import model as M
from outagelens.plans import reports as R
from outagelens.plans import requests as Q
from outagelens.plans import view as V
from outagelens.plans.audit import record_outcomes
from outagelens.plans.landing import landed_feed
from outagelens.plans.plant_keys import PlantKeyStore, keys_after_runs
from outagelens.plans.refresh import refresh_job
from outagelens.plans.replay import Replay, apply_runs, requests_sent, stored_replay
from outagelens.plans.revisions import RevisionStore, bring_up_to_date
from outagelens.plans.schedule import Schedule
from outagelens.sources import feed as FD
from outagelens.sources.snapshots import MODEL_TABLES, ModelStore, TableVersions
from outagelens.sources.tables import read_history, read_table, table_path
from outagelens.streaming import history_stream as S


# ---------------------------------------------------------------- inputs

def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outage_obs")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.normalize_observations(raw_table(spark, data_dir))


def model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return B.published_model(spark, table_path(data_dir, "outage_obs"))


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outage view (the stored one of the published snapshot)."""
    return stored_view(spark, data_dir).select(*V.VIEW_COLUMNS)


def stored_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored view with its start-year folder column, for filters that prune on it."""
    return model(spark, data_dir)[V.VIEW_TABLE]


def _filtered_view(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    stored = stored_view(spark, data_dir)
    return stored.where(V.view_filter(year_column=V.VIEW_YEAR, **filters)).select(*V.VIEW_COLUMNS)


def feed(spark: SparkSession, data_dir: str) -> X.Feed:
    """The logged feed; its pages are landed and parsed once for each state of the log."""
    responses, runs = read_table(spark, data_dir, "feed_responses"), read_table(spark, data_dir, "extract_runs")
    name = hashlib.sha1(table_path(data_dir, "feed_responses").encode()).hexdigest()[:16]
    return X.Feed(responses, runs, landed=landed_feed(spark, responses, runs, f"{work_root(spark)}/landed/{code_version()}/{name}"))


# ---------------------------------------------------------------- feed

def land_feed_pages(spark, data_dir):
    """One landed page per run and offset: status, attempts, body."""
    return feed(spark, data_dir).landed.select("run_id", "page_offset", "page_length", "status", "attempts", "body")


def fetched_pages(spark, data_dir):
    """The logged pages that each run fetches: all up to its first stopping page."""
    logged = feed(spark, data_dir)
    return FD.kept_records(logged.landed, logged.kept_pages).select("run_id", "page_offset", "page_length", "status", "attempts", "body")


def page_unnest(spark, data_dir):
    """One row per record of every landed page, with its arrival position."""
    return feed(spark, data_dir).records.select(*FD.RECORD_COLUMNS)


def page_cutoff(spark, data_dir):
    """Pages up to each run's first stopping page, with record counts and stop reason."""
    return feed(spark, data_dir).kept_pages.select("run_id", "page_offset", "records", "reason")


def record_cap(spark, data_dir):
    """Records within each run's record cap, with their arrival rank."""
    return feed(spark, data_dir).capped().select("run_id", "seq", "rank")


def drop_incomplete_rows(spark, data_dir):
    """Feed records that have period, facility and generator."""
    return FD.drop_incomplete(feed(spark, data_dir).records).select(*FD.RECORD_COLUMNS)


def dropped_incomplete_counts(spark, data_dir):
    """Per run: feed records dropped for a missing required field."""
    return FD.incomplete_counts(feed(spark, data_dir).records)


def drop_unparsed_periods(spark, data_dir):
    """Feed records whose period parses, period as a date."""
    recs = FD.with_parsed_period(feed(spark, data_dir).records).where(F.col("period").isNotNull())
    return recs.select(
        "run_id", "seq", "period", "facility", "facilityName", "generator",
        "capacity", "outage", "percentOutage", "outageType",
    )


def dropped_unparsed_counts(spark, data_dir):
    """Per run: feed records whose period does not parse."""
    return FD.unparsed_counts(feed(spark, data_dir).records)


def feed_run_health(spark, data_dir):
    """Per run: pages, attempts, errors, page outcomes and records."""
    f = feed(spark, data_dir)
    return FD.run_health(f.responses, f.runs, f.landed, f.records)


def feed_field_profile(spark, data_dir):
    """Per run and record field: presence, non-null values, JSON numbers."""
    return FD.field_profile(feed(spark, data_dir).parsed)


def ingest_counts(spark, data_dir):
    """Per run: pages kept, records collected, dropped and kept, and whether a full extract fails."""
    return X.ingest_counts(feed(spark, data_dir))


def feed_key_repeats(spark, data_dir):
    """Per run: keys delivered more than once, and the copy an insert-only merge keeps."""
    recs = feed(spark, data_dir).incoming().where(
        F.col("facility").isNotNull() & F.col("generator").isNotNull()
    )
    return (
        recs.groupBy("run_id", *M.KEY)
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.count_distinct("page_offset").cast("long").alias("pages"),
            # Earliest page wins, then the last record on it.
            F.min_by("seq", F.struct(F.col("page_offset"), -F.col("seq"))).cast("long").alias("winner_seq"),
        )
        .where(F.col("copies") > 1)
    )


# ---------------------------------------------------------------- history

def raw_scan_checked(spark, data_dir):
    """The raw table, failing when a required column is missing."""
    return M.checked_raw(raw_table(spark, data_dir))


def normalize_observations(spark, data_dir):
    """Raw rows with period as a date and identifiers as text."""
    return observations(spark, data_dir)


def history_key_set(spark, data_dir):
    """Distinct stored observation keys with a parsed period."""
    return H.history_key_set(observations(spark, data_dir))


def high_water_mark(spark, data_dir):
    """The newest stored observation day."""
    return H.high_water_mark(observations(spark, data_dir))


def dedup_keep_last(spark, data_dir):
    """One row per observation key: the latest arrival."""
    return H.keep_latest(observations(spark, data_dir))


def key_conflicts(spark, data_dir):
    """Keys stored more than once, with distinct versions and batches."""
    return H.key_conflicts(observations(spark, data_dir))


def late_rows(spark, data_dir):
    """Per batch: rows dated on or before the newest day of earlier batches."""
    return H.late_rows(observations(spark, data_dir))


def facility_name_variants(spark, data_dir):
    """Facilities whose rows carry differently spelled names."""
    return H.facility_name_variants(observations(spark, data_dir))


def many_to_one_check(spark, data_dir):
    """Generators that carry more than one plant name."""
    return M.many_to_one_check(observations(spark, data_dir))


def daily_generators_out(spark, data_dir):
    """Per observed day: rows, distinct generators and facilities."""
    return R.daily_generators_out(observations(spark, data_dir))


# ---------------------------------------------------------------- merge

def new_rows_anti_join(spark, data_dir, run_id: int = 12):
    """A run's incoming rows whose key is neither stored nor on an earlier page."""
    f = feed(spark, data_dir).for_run(run_id)
    keys = H.history_key_set(observations(spark, data_dir))
    return X.new_rows(f.incoming(), keys).select("run_id", "seq", *M.KEY)


def early_stop_page(spark, data_dir):
    """Per run: the page where incremental paging stops."""
    f = feed(spark, data_dir)
    hist = observations(spark, data_dir)
    fresh = X.new_rows(f.incoming(), H.history_key_set(hist))
    return X.early_stop_pages(f.incoming(), fresh, f.runs, X.high_water_value(hist))


def missed_backfills(spark, data_dir):
    """New rows on pages after each run's early-stop page."""
    f = feed(spark, data_dir)
    hist = observations(spark, data_dir)
    fresh = X.new_rows(f.incoming(), H.history_key_set(hist))
    stops = X.early_stop_pages(f.incoming(), fresh, f.runs, X.high_water_value(hist)).where(
        F.col("stop_offset").isNotNull()
    )
    return fresh.join(stops, "run_id").where(F.col("page_offset") > F.col("stop_offset")).select(
        "run_id", "page_offset", "seq", *M.KEY
    )


def append_union(spark, data_dir, run_id: int = 12):
    """Raw history stacked with a run's incoming records by column name."""
    raw = raw_table(spark, data_dir)
    batch = X.next_batch(raw)
    kept = feed(spark, data_dir).for_run(run_id).kept
    incoming = kept.select(
        *[c for c in X.RAW_COLUMNS if c not in ("batch", "seq")], F.lit(batch).cast("long").alias("batch"), "seq"
    )
    return raw.unionByName(incoming, allowMissingColumns=True).select(*X.RAW_COLUMNS)


def ignored_corrections(spark, data_dir):
    """Incoming records restating a stored key with values no stored row has."""
    recs = feed(spark, data_dir).incoming().where(F.col("facility").isNotNull() & F.col("generator").isNotNull())
    hist = observations(spark, data_dir).where(F.col("period").isNotNull())
    versions = hist.select(*M.KEY, *H.MEASURES).distinct()
    known = recs.join(hist.select(*M.KEY).distinct(), list(M.KEY), "left_semi")
    cols = [*M.KEY, *H.MEASURES]
    cond = None
    for c in cols:
        term = F.col(f"r.{c}").eqNullSafe(F.col(f"v.{c}"))
        cond = term if cond is None else cond & term
    return known.alias("r").join(versions.alias("v"), cond, "left_anti").select(
        "run_id", "seq", *M.KEY
    )


def _raw_store(spark, data_dir, kind: str = "raw") -> TableVersions:
    name = hashlib.sha1(table_path(data_dir, "outage_obs").encode()).hexdigest()[:16]
    return TableVersions(spark, f"{work_root(spark)}/{kind}/{code_version()}/{name}")


def extract_counts(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """What the extract behind the current raw version counted: its run, pages and rows; nothing before the first one."""
    version = _raw_store(spark, data_dir).current()
    return version.counts if version else {}


def full_extract(spark, data_dir, run_id: int = 1, allow_partial: bool = False):
    """Replace the raw table with one run's feed records (a new version)."""
    result = X.run_full_extract(spark, feed(spark, data_dir), run_id, _raw_store(spark, data_dir), allow_partial)
    if result.table is None:
        return raw_table(spark, data_dir).withColumn("outageType", F.lit(None).cast("string")).select(*X.RAW_COLUMNS)
    return result.table.select(*X.RAW_COLUMNS)


def incremental_extract(spark, data_dir, run_id: int = 12, allow_partial: bool = False):
    """Insert-only merge of one run's feed into the raw history (a new version)."""
    history = read_history(spark, table_path(data_dir, "outage_obs"), M.KEY)
    if history is None:  # nothing to build on: the run starts the history
        table = X.run_full_extract(spark, feed(spark, data_dir), run_id, _raw_store(spark, data_dir), allow_partial).table
        if table is None:
            table = spark.createDataFrame([], f"period date, {', '.join(f'{c} string' for c in X.RAW_COLUMNS[1:])}")
        return table.withColumn("period", FN.parse_period("period")).select(*X.RAW_COLUMNS)
    result = X.run_incremental_extract(
        spark, feed(spark, data_dir), run_id, _raw_store(spark, data_dir), history, allow_partial
    )
    return M.normalize_observations(result.table).select(*X.RAW_COLUMNS)


def incremental_stream(spark, data_dir):
    """Every run applied in order as a restartable stream of insert-only merges."""
    return S.run_history_stream(spark, data_dir).history


def audited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fields of every record the feed delivered, with its ``outcome`` in the stream; stored in a folder per outcome."""
    merged = S.run_history_stream(spark, data_dir)
    path = fresh_path(spark, "record-audit")
    record_outcomes(feed(spark, data_dir), merged.history, merged.met, f"{path}/judged").write.partitionBy("outcome").parquet(f"{path}/records")
    return spark.read.parquet(f"{path}/records")


def feed_record_audit(spark, data_dir):
    """Per record of the feed: stored in the history, or why not."""
    return audited_records(spark, data_dir).select("run_id", "seq", "outcome")


def stream_batch_counts(spark, data_dir):
    """Per stream batch: status, rows added, history size after it."""
    return S.run_history_stream(spark, data_dir).batches


def refresh(spark, data_dir, run_id: int = 12):
    """Extract one run, rebuild the model from the new raw table, publish, report."""
    return refresh_job(
        spark,
        feed(spark, data_dir),
        run_id,
        raw_table(spark, data_dir),
        _raw_store(spark, data_dir),
        _refreshed_models(spark, data_dir),
    )


def _refreshed_models(spark, data_dir) -> ModelStore:
    return ModelStore(spark, f"{_raw_store(spark, data_dir).root}/model")


def refreshed_model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables that the last successful ``refresh`` published; a failed one changes nothing here."""
    return _refreshed_models(spark, data_dir).read()


def refreshed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outage view of the refreshed model."""
    m = refreshed_model(spark, data_dir)
    return V.outage_view(m["dim_plant"], m["dim_date"], m["fact_outage"])


def refreshed_outage_view(spark, data_dir, run_id: int = 12):
    """Refresh, then read the outage view as every later query does: the new model's, or the old one's after a failure."""
    if refresh(spark, data_dir, run_id).first()["status"] == "ok":
        return refreshed_view(spark, data_dir)
    return view(spark, data_dir)


def replayed_runs(spark: SparkSession, data_dir: str) -> Replay:
    """All logged runs applied in order to nothing, once for each state of the log."""
    return stored_replay(spark, feed(spark, data_dir), _raw_store(spark, data_dir, "replays").root)


def raw_table_from_runs(spark, data_dir):
    """The raw table that all logged runs, applied in order to nothing, leave: the latest row of each key."""
    table = replayed_runs(spark, data_dir).table
    if table is None:
        raw = raw_table(spark, data_dir).withColumn("outageType", F.lit(None).cast("string"))
        table = raw.select(*X.RAW_COLUMNS).where(F.lit(False))
    return H.keep_latest(M.normalize_observations(table)).select(*X.RAW_COLUMNS)


def extract_report(spark, data_dir):
    """Per logged run: how it worked, the records it collected, dropped and kept, and the table's rows after it."""
    return replayed_runs(spark, data_dir).report.drop("why", "last_page", "parts")


def extract_from_feed(spark, data_dir):
    """Every request that the runs send when each stops paging as soon as its rows are settled, with the pause after it."""
    logged = feed(spark, data_dir)
    return requests_sent(logged, apply_runs(spark, logged, stop_paging=True).report)


def stable_plant_keys(spark, data_dir):
    """Every generator that the logged runs ever stored, with a key that no later run changes."""
    replay = replayed_runs(spark, data_dir)
    return keys_after_runs(PlantKeyStore(spark, f"{replay.report_path}-plant-keys"), replay)


def schedule(spark: SparkSession, data_dir: str) -> Schedule:
    """The logged schedule with a repaired model published after each run, worked through once for each state of the log."""
    replay = replayed_runs(spark, data_dir)
    done = Schedule(spark, f"{replay.report_path}-schedule")
    if done.logs.current() is None:
        done.work_through(replay)
    return done


def scheduled_refreshes(spark, data_dir):
    """The outage view after the whole schedule: that of the model published last."""
    return schedule(spark, data_dir).view()


def observation_revisions(spark, data_dir):
    """Every value ever reported for an outage day, with the loads that started and ended it."""
    source = B.fingerprint(raw_table(spark, data_dir))
    store = RevisionStore(spark, _raw_store(spark, data_dir, "revisions").root)
    return bring_up_to_date(store, observations(spark, data_dir), feed(spark, data_dir), source)


def outage_changes(spark, data_dir):
    """Outage events that the logged runs added, removed or ended on another day."""
    return R.outage_changes(observations(spark, data_dir), incremental_stream(spark, data_dir))


def refreshed_preview(spark: SparkSession, data_dir: str, head: int = 5) -> DataFrame:
    """First rows of the current raw table and of each table of the refreshed model."""
    raw = _raw_store(spark, data_dir).read()
    return R.table_preview(raw_table(spark, data_dir) if raw is None else raw, refreshed_model(spark, data_dir), head)


# ---------------------------------------------------------------- model

def dim_plant(spark, data_dir):
    """Plant dimension with dense keys in text order."""
    return M.dim_plant(observations(spark, data_dir))


def dim_date(spark, data_dir):
    """Date dimension of the observed days."""
    return M.dim_date(observations(spark, data_dir))


def _observations_without_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    M.require_buildable(obs, periods=False)
    return obs


def key_lookup_join(spark, data_dir):
    """Keyed observations with their PlantKey; fails on a generator with two names."""
    obs = _observations_without_conflicts(spark, data_dir)
    return M.key_lookup_join(obs, M.dim_plant(obs))


def fact_outage(spark, data_dir):
    """Outage events from the raw rows, repeats kept (the published model's fact)."""
    return model(spark, data_dir)["fact_outage"]


def fact_outage_dedup(spark, data_dir):
    """Outage events with every (day, generator) counted once.

    Built from the published model's day table, so it fails exactly when the
    model build does.
    """
    m = model(spark, data_dir)
    # The day table already holds one row per (generator, day): count each once.
    days = m["_days"].select(*M.GEN, "period", F.lit(1).cast("long").alias("rows"))
    return M.fact_from_days(mark_day_starts(days, M.GEN, "period"), m["dim_plant"])


def gap_flag(spark, data_dir):
    """Per generator and day: rows and event starts."""
    obs = _observations_without_conflicts(spark, data_dir)
    return M.gap_flag(obs, M.dim_plant(obs))


def run_id(spark, data_dir):
    """Every observation tagged with its event number."""
    obs = _observations_without_conflicts(spark, data_dir)
    return M.run_id(obs, M.dim_plant(obs))


def collapse_runs(spark, data_dir):
    """Per generator event: first day, last day, length."""
    obs = _observations_without_conflicts(spark, data_dir)
    return M.collapse_runs(obs, M.dim_plant(obs))


def star_schema_build(spark, data_dir):
    """Build and publish the model; one row per table with its row count."""
    store = B.store_for(spark, table_path(data_dir, "outage_obs") + "#build")
    counts = B.build_snapshot(spark, raw_table(spark, data_dir), store)
    return B.counts_frame(spark, counts)


# ---------------------------------------------------------------- view

def outage_view(spark, data_dir):
    """Each event with its plant and start date."""
    return view(spark, data_dir)


def filter_facility(spark, data_dir, facility_id: str | None = None):
    """View rows of one facility code (exact text)."""
    return _filtered_view(spark, data_dir, facility_id=facility_id)


def filter_generator(spark, data_dir, generator: str | None = None):
    """View rows of one generator label, across facilities."""
    return _filtered_view(spark, data_dir, generator=generator)


def filter_plant_key(spark, data_dir, plant_key: int | None = None):
    """View rows of one plant key."""
    return _filtered_view(spark, data_dir, plant_key=plant_key)


def filter_plant_name(spark, data_dir, plant_name: str | None = None, regex: bool = True):
    """View rows whose plant name matches a case-insensitive pattern."""
    return _filtered_view(spark, data_dir, plant_name=plant_name, regex=regex)


def filter_start_range(spark, data_dir, start_date: str | None = None, end_date: str | None = None):
    """View rows whose event starts within an inclusive day range."""
    return _filtered_view(spark, data_dir, start_date=start_date, end_date=end_date)


def filter_combined(
    spark, data_dir, facility_id=None, generator=None, plant_key=None, plant_name=None, start_date=None, end_date=None,
):
    """View rows passing every filter that is set."""
    return _filtered_view(
        spark, data_dir, facility_id=facility_id, generator=generator, plant_key=plant_key,
        plant_name=plant_name, start_date=start_date, end_date=end_date,
    )


def match_total(spark, data_dir, **filters):
    """Number of view rows matching the filters."""
    matches = _filtered_view(spark, data_dir, **filters)
    return V.match_total(matches)


def sorted_page(spark, data_dir, page: int = 1, limit: int = 100):
    """One page of the view, newest start first."""
    return V.sorted_page(stored_view(spark, data_dir), page, limit)


def query_outages(spark, data_dir, page=1, limit=100, **filters):
    """One filtered, sorted page of the view with the match total."""
    V.check_paging(page, limit)
    matches = stored_view(spark, data_dir).where(V.view_filter(year_column=V.VIEW_YEAR, **filters))
    return V.query_outages(matches, page, limit)


def answer_request_batch(spark, data_dir):
    """Every logged query request answered: status, total and the page's outage keys."""
    return Q.answer_requests(read_table(spark, data_dir, "query_requests"), view(spark, data_dir))


def invalid_requests(spark, data_dir):
    """Logged requests the query service must reject, with the first failing check."""
    return Q.invalid_requests(read_table(spark, data_dir, "query_requests"))


def table_preview(spark, data_dir, head: int = 5):
    return R.table_preview(raw_table(spark, data_dir), model(spark, data_dir), head)


# ---------------------------------------------------------------- reports

def hours_by_facility(spark, data_dir):
    m = model(spark, data_dir)
    return R.hours_by_facility(m["fact_outage"], m["dim_plant"])


def top_facilities(spark, data_dir):
    m = model(spark, data_dir)
    return R.top_facilities(m["fact_outage"], m["dim_plant"])


def events_by_month(spark, data_dir):
    m = model(spark, data_dir)
    return R.events_by_month(m["fact_outage"], m["dim_date"])


def last_months(spark, data_dir):
    m = model(spark, data_dir)
    return R.last_months(m["fact_outage"], m["dim_date"])


def generator_outage_summary(spark, data_dir):
    m = model(spark, data_dir)
    return R.generator_outage_summary(m["fact_outage"], m["dim_plant"])


def monthly_facility_hours(spark, data_dir):
    m = model(spark, data_dir)
    return R.monthly_facility_hours(m["fact_outage"], m["dim_plant"])


def outages_active_on_day(spark, data_dir, day: str = "2025-06-15"):
    """Events under way on a day, whenever they started."""
    stored = stored_view(spark, data_dir)
    d = V.parse_day_bound(day, "day")
    # An event under way on the day started on or before it: later years are skipped.
    return R.outages_active_on_day(stored.where(F.col(V.VIEW_YEAR) <= d.year), day).select(*V.VIEW_COLUMNS)


def longest_outages(spark, data_dir):
    return R.longest_outages(view(spark, data_dir))


def lost_energy_by_month(spark, data_dir):
    """Energy each facility lost to outages per month, by the latest value of each day."""
    return R.lost_energy_by_month(dedup_keep_last(spark, data_dir))


def unavailability_by_year(spark, data_dir):
    """Share of each generator's possible energy that outages cost per year, also in years without one."""
    return A.unavailability_by_year(observations(spark, data_dir))


def whole_plant_outages(spark, data_dir):
    """Periods in which all generators of a facility were out at once, and the energy lost in them."""
    return A.whole_plant_outages(observations(spark, data_dir))


# ---------------------------------------------------------------- stores

def history_scan(spark, data_dir):
    """The stored raw history, normalized; empty when there is none to build on."""
    history = read_history(spark, table_path(data_dir, "outage_obs"), M.KEY)
    if history is None:
        return spark.createDataFrame([], "period date, facility string, facilityName string, generator string")
    return M.normalize_observations(history)


def raw_sink(spark, data_dir):
    """Write the raw table as a new stored version (nothing when empty); the version read back."""
    raw = M.checked_raw(raw_table(spark, data_dir))
    store = _raw_store(spark, data_dir, "raw-copies")
    if raw.isEmpty():
        current = store.read()
        return current if current is not None else raw
    return spark.read.parquet(store.write(raw, note="raw table copy"))


def model_sink(spark, data_dir):
    """Row counts the model build recorded for each table of the current snapshot."""
    store = B.store_for(spark, table_path(data_dir, "outage_obs"))
    model(spark, data_dir)
    entry = store.current()
    return B.counts_frame(spark, {t: entry[t] for t in MODEL_TABLES})


def model_scan(spark, data_dir):
    """The three tables of the current snapshot, read and counted: one row per table."""
    tables = model(spark, data_dir)
    counted = [tables[t].select(F.lit(t).alias("table")).groupBy("table").count() for t in MODEL_TABLES]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out.select("table", F.col("count").cast("long").alias("rows"))


def snapshot_publish(spark, data_dir):
    """Every published snapshot of the raw table's model, newest first."""
    store = B.store_for(spark, table_path(data_dir, "outage_obs"))
    model(spark, data_dir)
    return spark.read.parquet(store.manifest_path).orderBy(F.desc("version"))


# ---------------------------------------------------------------- keys and joins

def view_projection(spark, data_dir):
    """The outage view joined from the snapshot's three tables, in the view's column order."""
    m = model(spark, data_dir)
    return V.outage_view(m["dim_plant"], m["dim_date"], m["fact_outage"])


def natural_key_join(spark, data_dir):
    """Events with their facility and generator put back from the plant dimension."""
    m = model(spark, data_dir)
    plants = m["dim_plant"].select("PlantKey", "EIA_FacilityID", "Generator")
    return m["fact_outage"].join(plants, "PlantKey", "left").select(
        "OutageKey", "PlantKey", "EIA_FacilityID", "Generator", "OutageStartTimestamp"
    )


def surrogate_keys(spark, data_dir):
    """Dense plant and outage keys computed from the raw rows, with what they number."""
    obs = _observations_without_conflicts(spark, data_dir)
    plants = M.dim_plant(obs)
    fact = M.fact_outage(obs, plants)
    return fact.join(plants.select("PlantKey", "EIA_FacilityID", "Generator"), "PlantKey").select(
        "OutageKey", "PlantKey", "EIA_FacilityID", "Generator", "OutageStartTimestamp", "OutageEndTimestamp"
    )


# ---------------------------------------------------------------- column functions

def parse_period(spark, data_dir):
    """Every raw period text beside the day it parses to (null when it is not a day)."""
    raw = raw_table(spark, data_dir)
    return raw.select(F.col("period").alias("period_text"), FN.parse_period("period").alias("Date"))


def date_key(spark, data_dir):
    """Every observation day with its integer YYYYMMDD key."""
    obs = observations(spark, data_dir)
    return obs.select(F.col("period").alias("Date"), FN.date_key("period").alias("DateKey"))


def calendar_attributes(spark, data_dir):
    """Every observation day with its year, month, day name and weekend flag."""
    obs = observations(spark, data_dir)
    attrs = FN.calendar_attributes("period")
    return obs.select(F.col("period").alias("Date"), *[v.alias(k) for k, v in attrs.items()])


def unit_name(spark, data_dir):
    """Every observation's generator with its display unit name."""
    obs = observations(spark, data_dir)
    return obs.select(F.col("generator").alias("Generator"), FN.unit_name("generator").alias("UnitName"))


def _runs_with_plants(spark, data_dir) -> DataFrame:
    """Generator events from the published model's day table, with plant key and identifiers.

    The snapshot stores each (generator, day) already marked for the run
    collapse, so the events come from one aggregation over it, not from the
    raw rows again.
    """
    m = model(spark, data_dir)
    runs = runs_from_days(m["_days"], M.GEN, "period")
    plants = m["dim_plant"].select(
        "PlantKey", F.col("EIA_FacilityID").alias("facility"), F.col("Generator").alias("generator")
    )
    return runs.join(plants, list(M.GEN)).select(
        "PlantKey",
        "run_id",
        "first_day",
        "last_day",
        F.col("facility").alias("EIA_FacilityID"),
        F.col("generator").alias("Generator"),
    )


def event_bounds(spark, data_dir):
    """Per generator event: midnight of its first day and the exclusive midnight after its last."""
    runs = _runs_with_plants(spark, data_dir)
    return runs.select(
        "PlantKey",
        "run_id",
        FN.event_start("first_day").alias("OutageStartTimestamp"),
        FN.event_end("last_day").alias("OutageEndTimestamp"),
    )


def duration_hours(spark, data_dir):
    """Per generator event: its length in hours (24 per day)."""
    runs = _runs_with_plants(spark, data_dir)
    return runs.select("PlantKey", "run_id", FN.duration_hours("first_day", "last_day").alias("OutageDurationHours"))


def outage_id(spark, data_dir):
    """Per generator event: its natural key facility-generator-YYYYMMDD of the first day."""
    runs = _runs_with_plants(spark, data_dir)
    return runs.select(
        "PlantKey",
        "run_id",
        FN.outage_id("EIA_FacilityID", "Generator", FN.date_key("first_day")).alias("EIA_OutageID"),
    )

"""Jobs over a folder of the shop's Parquet tables.

Each job takes a SparkSession and the data folder and returns a DataFrame.  The
folder holds ``shop_events``, ``event_csv_lines``, ``model_scores``,
``tree_nodes`` and ``tree_models`` as ``<name>.parquet``.  Jobs that store
results (training tables, models, stream outputs) write under the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import inspect
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import cartlens
from cartlens.functions import events as evf
from cartlens.functions import hashing
from cartlens.operators import clickstream as cs
from cartlens.operators import encoding as enc
from cartlens.operators import funnel as fn
from cartlens.operators import learning as ln
from cartlens.operators import metrics as mt
from cartlens.operators import ordering as od
from cartlens.operators import sessions as ss
from cartlens.operators import splitting as sp
from cartlens.operators import trees as tr
from cartlens.plans import backtest as bt
from cartlens.plans import cart_time as ct
from cartlens.plans import comparison as cp
from cartlens.plans import deliveries as dl
from cartlens.plans import feature_table as ft
from cartlens.plans import promotion as pm
from cartlens.plans import training as trn
from cartlens.plans import training_table as tt
from cartlens.plans import tuning as tun
from cartlens.plans import validation as val
from cartlens.sources import csv_lines as cl
from cartlens.sources import models as md
from cartlens.sources import store
from cartlens.streaming import jobs as sj
from cartlens.sources.tables import read_event_csv_lines, read_model_scores, read_shop_events, read_table, table_path


log = logging.getLogger("cartlens")


def _code_version(*modules) -> str:
    """A short hash of the package version and the source of the given modules,
    so stored results are rebuilt when the code that made them changes."""
    h = hashlib.sha1(cartlens.__version__.encode())
    for m in modules:
        h.update(inspect.getsource(m).encode())
    return h.hexdigest()[:12]


# ---------------------------------------------------------------- event rows

def events_with_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream rows that belong to a session (non-null user_session), repeats kept."""
    return cs.events_with_session(read_shop_events(spark, data_dir))


def event_type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows with 0/1 purchase and view flags, for counting by type."""
    return cs.event_type_flags(read_shop_events(spark, data_dir))


def cart_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart and purchase rows of sessions: the rows that make training rows and history."""
    return cs.cart_purchase_events(read_shop_events(spark, data_dir))


def purchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each product of a session was bought at any time in it: the training label."""
    return cs.purchase_label(read_shop_events(spark, data_dir))


def session_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """View events per session, a feature of every training row of the session."""
    return cs.session_view_count(read_shop_events(spark, data_dir))


def product_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of each product within each session, a feature of its training row."""
    return cs.product_view_count(read_shop_events(spark, data_dir))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category codes with their first two dotted levels (category and sub-category)."""
    return cs.category_levels(read_shop_events(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event time texts with the UTC instants they name."""
    return cs.parsed_event_times(read_shop_events(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC day, hour, minute and weekday of every distinct event time."""
    return cs.calendar_features(read_shop_events(spark, data_dir))


def dedup_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest row per (event type, product, user, session)."""
    return cs.dedup_first_event(read_shop_events(spark, data_dir))


def dedup_session_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest cart or purchase row per (session, product): the source of a training row."""
    return cs.dedup_session_product(read_shop_events(spark, data_dir))


def user_session_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's first cart or purchase time in each session."""
    return cs.user_session_first_event(read_shop_events(spark, data_dir))


def user_product_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's first cart or purchase time of each product in each session."""
    return cs.user_product_first_event(read_shop_events(spark, data_dir))


def prev_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the shopper's earlier sessions had a cart or purchase (a history feature)."""
    return cs.prev_session_count(cs.user_session_first_event(read_shop_events(spark, data_dir)))


def prev_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """In how many earlier sessions the shopper carted or bought the same product."""
    return cs.prev_product_count(cs.user_product_first_event(read_shop_events(spark, data_dir)))


def attach_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """First cart and purchase rows with their session's within-day duration."""
    return ss.attach_session_duration(read_shop_events(spark, data_dir))


def ordered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clickstream row with its position in time order."""
    return ss.ordered_events(read_shop_events(spark, data_dir))


# ---------------------------------------------------------------- sessions

def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event time of every session."""
    return ss.session_bounds(read_shop_events(spark, data_dir))


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of every session."""
    return ss.session_event_counts(read_shop_events(spark, data_dir))


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of every session in seconds and minutes, and the within-day span used for training."""
    return ss.session_duration(read_shop_events(spark, data_dir))


def multi_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with more than one row, with their bounds and full span."""
    return ss.multi_event_sessions(read_shop_events(spark, data_dir))


def session_duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each multi-event session lasts at most, under or over an hour."""
    return ss.session_duration_bands(read_shop_events(spark, data_dir))


def mean_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean full span of multi-event sessions."""
    return ss.mean_session_duration(read_shop_events(spark, data_dir))


def session_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-bin histogram of the minutes of multi-event sessions of at most an hour."""
    return ss.session_duration_histogram(read_shop_events(spark, data_dir))


def events_in_long_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of sessions spanning more than an hour."""
    return ss.events_in_long_sessions(read_shop_events(spark, data_dir))


def long_session_event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each event type among the rows of sessions spanning more than an hour."""
    return ss.long_session_event_share(read_shop_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewing, carting and buying sessions per UTC day and top-level category."""
    return fn.conversion_funnel(read_shop_events(spark, data_dir))


def brand_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand spellings that differ only by case or surrounding spaces."""
    return fn.brand_variants(read_shop_events(spark, data_dir))


def sessions_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, carting and buying sessions per UTC weekday and hour."""
    return fn.sessions_by_hour_of_week(read_shop_events(spark, data_dir))


# ---------------------------------------------------------------- training table

def _training_key(spark: SparkSession, events: DataFrame) -> str:
    """Stored-copy key of the training table: its input files and code."""
    return store.input_fingerprint(events, _code_version(tt, cs, od, evf))


def training_table(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """The stored training table, rebuilt when no complete copy exists or on refresh."""
    events = read_shop_events(spark, data_dir)
    return store.materialize(spark, lambda: tt.purchase_dataset(events), "purchase_dataset",
                             _training_key(spark, events), refresh=refresh)


def purchase_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the clickstream and write a fresh stored copy."""
    return training_table(spark, data_dir, refresh=True)


def materialize_or_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table, reusing the newest complete stored copy when there is one."""
    return training_table(spark, data_dir, refresh=False)


def cart_time_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that hold only what was known when the product was carted; built once per input and stored."""
    events = read_shop_events(spark, data_dir)
    return store.materialize(spark, lambda: ct.cart_time_dataset(events), "cart_time_dataset",
                             store.input_fingerprint(events, _code_version(ct, od, evf)))


def cart_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each cart's product, brand and categories had been carted and then bought before."""
    return ct.cart_track_record(read_shop_events(spark, data_dir))


# ---------------------------------------------------------------- encoding and splits

def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with missing brand, category and sub-category replaced by 'unknown'."""
    rows = training_table(spark, data_dir)
    return enc.fill_unknown(rows).select("user_session", "product_id", *enc.CATEGORICAL_COLUMNS)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of brand, category and sub-category of the training rows (sorted value order)."""
    filled = enc.fill_unknown(training_table(spark, data_dir))
    return enc.label_encode(filled).select("user_session", "product_id", *enc.CATEGORICAL_COLUMNS)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value-to-code tables behind the encoding, with the rows holding each value."""
    return enc.category_vocabulary(enc.fill_unknown(training_table(spark, data_dir)))


def encoded_tables(spark: SparkSession, data_dir: str, refresh: bool = False) -> dict:
    """The stored encoded table, features, labels and vocabulary (reused when complete)."""
    events = read_shop_events(spark, data_dir)
    key = store.input_fingerprint(events, _code_version(tt, cs, od, evf, ft, enc, sp, hashing))

    builders = ft.stored_builders(lambda: training_table(spark, data_dir))
    return store.materialize_set(spark, builders, "encoded_split_dataset", key, refresh=refresh,
                                 partition_by=ft.PARTITIONS)


def encoded_split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill, encode and split the training table; store all parts; return the full table."""
    return encoded_tables(spark, data_dir)["encoded"].select(*ft.ENCODED_COLUMNS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 75/25 train/test assignment of every training row."""
    return sp.train_test_split(training_table(spark, data_dir)).select("user_session", "product_id", "split")


def repeated_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0-3 of every encoded row in each of 3 independent repeats."""
    return sp.repeated_kfold(encoded_split_dataset(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each encoded row's 13 features as one array of doubles, next to its label and keys."""
    return enc.assemble_features(encoded_split_dataset(spark, data_dir))


def feature_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` encoded rows by (user_session, product_id)."""
    return encoded_split_dataset(spark, data_dir).orderBy("user_session", "product_id").limit(n)


# ---------------------------------------------------------------- evaluation of stored scores

def threshold_predict(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Each stored score turned into a 0/1 class (1 when it reaches the threshold)."""
    return mt.threshold_predict(read_model_scores(spark, data_dir), t)


def confusion_counts(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """True and false positives and negatives per model and split at a threshold."""
    return mt.confusion_counts(read_model_scores(spark, data_dir), t)


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class precision, recall and F1 per model and split (positive above 0.5)."""
    return mt.precision_recall_f1(read_model_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per model and split at 500 evenly spaced thresholds."""
    return mt.threshold_sweep(read_model_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve per model and split at every distinct score."""
    return mt.pr_curve(read_model_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve per model and split at every distinct score."""
    return mt.roc_curve(read_model_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per model and split."""
    return mt.roc_auc(read_model_scores(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate area under the ROC curve from at most 1,000 score bins, for very large score tables."""
    return mt.roc_auc_binned(read_model_scores(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and positive share in 20 equal score bins per model and split."""
    return mt.calibration_curve(read_model_scores(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score histogram per model, split and true class."""
    return mt.score_histogram(read_model_scores(spark, data_dir))


def score_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and exact median score per model, split and true class."""
    return mt.score_class_stats(read_model_scores(spark, data_dir))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score quartiles per model, split and true class from a mergeable sketch."""
    return mt.score_quantiles_approx(read_model_scores(spark, data_dir))


# ---------------------------------------------------------------- stored tree models

def stored_models(spark: SparkSession, data_dir: str) -> dict:
    """Load the stored tree ensembles (bounded in size) from the model tables."""
    return tr.load_ensembles(read_table(spark, data_dir, "tree_nodes"), read_table(spark, data_dir, "tree_models"))


def stored_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-odds and probability of every encoded row under each stored tree model."""
    models = stored_models(spark, data_dir)
    return tr.score_rows(encoded_split_dataset(spark, data_dir), models)


def model_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily label rate and mean score of each stored tree model over the training
    rows, dated by their first cart, to watch calibration drift."""
    return mt.daily_score_rates(stored_model_score(spark, data_dir),
                                tt.first_cart_days(read_shop_events(spark, data_dir)))


def shap_base_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected log-odds of each stored tree model, the base that contributions add to."""
    return tr.base_values(read_table(spark, data_dir, "tree_nodes"), read_table(spark, data_dir, "tree_models"))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley contribution of every feature to every encoded row's log-odds, per stored model."""
    return tr.shap_values(encoded_split_dataset(spark, data_dir), stored_models(spark, data_dir))


def shap_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's log-odds and probability rebuilt from the base value and its contributions."""
    return tr.reconstruct(shap_values(spark, data_dir), shap_base_value(spark, data_dir))


def explain_rows(spark: SparkSession, data_dir: str, model_id: str = "gbt_tuned",
                 keys: DataFrame | None = None) -> DataFrame:
    """Labelled contributions for picked rows; by default every row of the test split.

    Only the picked rows are explained, and only under the one model.
    """
    rows = encoded_split_dataset(spark, data_dir)
    picked = rows.where(rows.split == "test") if keys is None else rows.join(keys, ["user_session", "product_id"], "left_semi")
    return tr.explain_rows(picked, stored_models(spark, data_dir)[model_id], shap_base_value(spark, data_dir))


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the 20 features with the largest mean absolute contribution, with their spread."""
    return tr.shap_summary(shap_values(spark, data_dir))


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature value against contribution for product_id, hour and num_views_session."""
    return tr.shap_dependence(tr.contributions(encoded_split_dataset(spark, data_dir), stored_models(spark, data_dir)))


# ---------------------------------------------------------------- delivered CSV files

def ingested_csv(spark: SparkSession, data_dir: str, refresh: bool = False) -> dict:
    """Delivered lines parsed once and stored partitioned by kind (header, empty,
    valid, invalid), with the event table and the quarantine written from the
    stored parse; reused when a complete copy exists."""
    lines = read_event_csv_lines(spark, data_dir)
    key = store.input_fingerprint(lines, _code_version(cl, evf))
    builders = {"lines": lambda _w: cl.parse_lines(lines).select(*cl.PARSED_COLUMNS),
                "events": lambda w: cl.valid_events(w["lines"]),
                "quarantine": lambda w: cl.quarantined_lines(w["lines"])}
    return store.materialize_set(spark, builders, "csv_event_ingest", key, refresh=refresh,
                                 partition_by={"lines": ["kind"]})


def csv_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event rows of every valid delivered line, stored with the quarantine beside them."""
    return ingested_csv(spark, data_dir)["events"].select(*cl.VALID_COLUMNS)


def csv_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered data lines that fail validation."""
    return ingested_csv(spark, data_dir)["quarantine"].select("file_name", "line_no", "line")


def refresh_training_table(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    """Bring the stored training table up to date with delivered CSV files; return it.

    ``files`` names those to take in (all by default).  Each version is stored with
    the lines that it took in, and counts only when both are complete: lines of any
    earlier version are never taken twice, and after a stop the old version stands.
    """
    events = read_shop_events(spark, data_dir)
    key = store.fingerprint(_training_key(spark, events), _code_version(dl, cl))
    root = store.table_root(spark, "refreshed_training_table", key)
    versions = store.complete_sets(spark, root, ["lines", "table"])
    current = spark.read.parquet(f"{versions[-1]}/table") if versions else training_table(spark, data_dir)
    lines = csv_event_ingest(spark, data_dir)
    if files is not None:
        lines = lines.where(F.col("file_name").isin(files))
    known = events
    if versions:
        taken = spark.read.parquet(*[f"{v}/lines" for v in versions])
        lines = lines.join(taken, ["file_name", "line_no"], "left_anti")
        known = events.unionByName(dl.clickstream_rows(taken))
    if lines.isEmpty():
        return current
    return store.materialize_set(spark, {
        "lines": lambda _w: lines,
        "table": lambda w: dl.refreshed_training_table(current, known, dl.clickstream_rows(w["lines"])),
    }, "refreshed_training_table", key, refresh=True)["table"]


def score_deliveries(spark: SparkSession, data_dir: str, model_id: str = "gbt_tuned") -> DataFrame:
    """Score every cart of the delivered sessions with a stored model and the stored encoding; the rows are stored."""
    events, delivered = read_shop_events(spark, data_dir), dl.clickstream_rows(csv_event_ingest(spark, data_dir))
    model = {model_id: stored_models(spark, data_dir)[model_id]}
    vocabulary = encoded_tables(spark, data_dir)["vocabulary"]
    key = store.fingerprint(_training_key(spark, events), store.input_fingerprint(read_event_csv_lines(spark, data_dir)),
                            store.input_fingerprint(read_table(spark, data_dir, "tree_nodes"), model_id, _code_version(dl, cl, tr, enc)))
    return store.materialize(spark, lambda: dl.score_training_rows(dl.delivered_training_rows(events, delivered), vocabulary, model),
                             "scored_deliveries", key)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature and the label have moved between the training table and the delivered sessions."""
    events, delivered = read_shop_events(spark, data_dir), dl.clickstream_rows(csv_event_ingest(spark, data_dir))
    return dl.delivery_drift(training_table(spark, data_dir), dl.delivered_training_rows(events, delivered))


def open_carts(spark: SparkSession, data_dir: str, model_id: str = "gbt_tuned") -> DataFrame:
    """Products still in each shopper's cart at the end of the log, with their purchase score, to pick whom to remind."""
    carts = dl.open_carts(read_shop_events(spark, data_dir))
    rows = encoded_split_dataset(spark, data_dir).join(carts, ["user_session", "product_id"], "left_semi")
    scores = tr.score_rows(rows, {model_id: stored_models(spark, data_dir)[model_id]})
    return carts.join(scores.select("user_session", "product_id", "score"), ["user_session", "product_id"], "left") \
        .select("user_id", "product_id", "user_session", "cart_time", "price", "score")


# ---------------------------------------------------------------- streaming

def stream_work_dir(spark: SparkSession, data_dir: str, name: str, table: str, *modules) -> str:
    """Checkpoint and sink folder of a streaming job for this table and code version;
    files that arrive later belong to the same stream."""
    return store.table_root(spark, "streams/" + name, store.fingerprint(table_path(data_dir, table), _code_version(*modules)))


def streaming_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session counts and time bounds kept up to date from the clickstream read as a stream."""
    work = stream_work_dir(spark, data_dir, "session_summary", "shop_events", sj)
    return sj.streaming_session_summary(spark, data_dir, work)


def streaming_hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per UTC hour and type kept up to date from the clickstream read as a stream."""
    work = stream_work_dir(spark, data_dir, "hourly_type_counts", "shop_events", sj)
    return sj.streaming_hourly_type_counts(spark, data_dir, work)


def streaming_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV lines ingested as a stream: valid events and quarantined lines, resumable."""
    work = stream_work_dir(spark, data_dir, "csv_ingest", "event_csv_lines", sj, cl)
    return sj.streaming_csv_ingest(spark, data_dir, work)


# ---------------------------------------------------------------- training and tuning

def _ml_key(spark: SparkSession, data_dir: str, *modules) -> str:
    """Stored-result key of training and tuning: input files and the code of every step."""
    events = read_shop_events(spark, data_dir)
    return store.input_fingerprint(events, _code_version(tt, cs, od, evf, ft, enc, sp, hashing, ln, *modules))


def holdout_results(spark: SparkSession, data_dir: str) -> dict:
    """Metrics, test predictions and stored model of the default classifier fitted
    on the train part; one fit per input, then reused."""
    encoded = encoded_split_dataset(spark, data_dir)
    key = _ml_key(spark, data_dir, trn)
    model_root = store.table_root(spark, "models/holdout", key)
    fitted: dict = {}

    def metrics(_w):
        rows, fitted["model"] = trn.fit_holdout(encoded)
        md.save_model(spark, fitted["model"], model_root, "holdout")
        return rows

    def predictions(_w):
        return ln.predictions(fitted["model"], ln.model_frame(encoded.where(F.col("split") == "test")))

    tables = store.materialize_set(spark, {"metrics": metrics, "test_predictions": predictions}, "holdout", key)
    return tables | {"model_path": md.latest_model_path(spark, model_root)}


def cross_validation_metrics(spark: SparkSession, data_dir: str, parallelism: int = 12) -> DataFrame:
    """Metric rows of the 12 fold models; each is computed once per input and stored."""
    rows = trn.cross_validate(encoded_split_dataset(spark, data_dir), _ml_key(spark, data_dir, trn), parallelism=parallelism)
    summary = trn.cv_summary(rows).first()
    log.info("mean train F1 %.4f, mean test F1 %.4f over the folds", summary[0] or 0.0, summary[1] or 0.0)
    return rows


def train_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated 4-fold cross-validation on all rows and a holdout fit: 26 metric rows."""
    return cross_validation_metrics(spark, data_dir).unionByName(holdout_results(spark, data_dir)["metrics"]) \
        .select(*trn.CV_COLUMNS)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test F1 of each of the 12 fold models."""
    return cross_validation_metrics(spark, data_dir).groupBy("repeat", "fold").agg(
        F.max(F.when(F.col("side") == "train", F.col("f1"))).alias("train_f1"),
        F.max(F.when(F.col("side") == "test", F.col("f1"))).alias("test_f1"))


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1, precision and recall of the holdout model on the train and test parts."""
    return holdout_results(spark, data_dir)["metrics"].select("side", "f1", "precision", "recall")


def gbt_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row probabilities and classes of the default model fitted on the train part."""
    return holdout_results(spark, data_dir)["test_predictions"].select(
        "user_session", "product_id", "label", "probability", "prediction")


def saved_model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of the fitted holdout model against those of its stored copy, loaded anew."""
    results = holdout_results(spark, data_dir)
    loaded = md.load_model(results["model_path"])
    test = ln.model_frame(encoded_split_dataset(spark, data_dir).where(F.col("split") == "test"))
    after = ln.predictions(loaded, test).select("user_session", "product_id",
                                                F.col("probability").alias("probability_after"))
    before = results["test_predictions"].select("user_session", "product_id", "label",
                                                F.col("probability").alias("probability_before"))
    return before.join(after, ["user_session", "product_id"]).select(
        "user_session", "product_id", "label", "probability_before", "probability_after")


def search_results(spark: SparkSession, data_dir: str, n_trials: int = 20, parallelism: int = 8) -> dict:
    """Trials and per-(trial, fold) F1 of the search on the train part, stored once."""
    encoded = encoded_split_dataset(spark, data_dir)
    key = _ml_key(spark, data_dir, tun) + f"-{n_trials}"
    builders = {"trials": lambda _w: tun.search_trials(spark, n_trials),
                "scores": lambda w: tun.hyperparameter_search(encoded, w["trials"], key, parallelism=parallelism)}
    return store.materialize_set(spark, builders, "search", key)


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of every candidate setting on each of 4 folds of the train part."""
    res = search_results(spark, data_dir)
    best = tun.rank_trials(res["trials"], res["scores"]).where("is_best").first()
    log.info("best trial %s with mean F1 %s", best["trial"], best["mean_f1"])
    return res["scores"].select("trial", "fold", "f1")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten settings each of a logistic regression and a random forest by mean fold F1, to see which suits the purchase data."""
    compared = cp.compare_classifiers(encoded_split_dataset(spark, data_dir), _ml_key(spark, data_dir, cp))
    log.info("best classifier: %s %s", *cp.best_settings(compared))
    return compared


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase classifier trained on all weeks before each week, and how well it predicts that week's carts."""
    return bt.weekly_backtest(cart_time_dataset(spark, data_dir), _ml_key(spark, data_dir, ct, bt))


def retrain_and_promote(spark: SparkSession, data_dir: str, stored_model: str = "gbt_tuned") -> DataFrame:
    """Retrain the classifier without the delivered sessions, compare it there with the stored model, and put the better one into use.

    The retrained model is saved with its encoding once per input; both models are kept.
    """
    events, delivered = read_shop_events(spark, data_dir), dl.clickstream_rows(csv_event_ingest(spark, data_dir))
    encoded = encoded_split_dataset(spark, data_dir)
    key = store.fingerprint(_ml_key(spark, data_dir, dl, pm), store.input_fingerprint(read_event_csv_lines(spark, data_dir)))
    root = store.table_root(spark, "models/retrained", key)
    path = md.latest_model_path(spark, root)
    if path is None:
        frame = ln.sized_for_training(ln.model_frame(encoded.join(delivered.select("user_session").distinct(), "user_session", "left_anti")))
        path = md.save_model(spark, ln.fit_stored(ln.DEFAULT_PARAMS, frame), root, "retrained", encoded_tables(spark, data_dir)["vocabulary"])
        frame.unpersist()
    rows = enc.apply_vocabulary(enc.fill_unknown(dl.delivered_training_rows(events, delivered)), md.load_vocabulary(spark, path))
    retrained = ln.predictions(md.load_model(path), ln.model_frame(rows)).select("user_session", "product_id", F.col("probability").alias("retrained"))
    stored = score_deliveries(spark, data_dir, stored_model).select(
        "user_session", "product_id", F.col("purchased").alias("label"), F.col("score").alias("stored"))
    compared = pm.compare_models(stored.join(retrained, ["user_session", "product_id"]))
    better = compared.first().promoted
    pm.promote(spark, store.fingerprint(data_dir), *((stored_model, None) if better == "stored" else ("retrained", path)))
    return compared


def refit_results(spark: SparkSession, data_dir: str) -> dict:
    """The best trial refitted on all train rows, its test predictions and stored model."""
    res = search_results(spark, data_dir)
    ranked = tun.rank_trials(res["trials"], res["scores"])
    best = ranked.where("is_best").first()
    encoded = encoded_split_dataset(spark, data_dir)
    key = _ml_key(spark, data_dir, tun) + f"-refit-{best['trial']}"
    model_root = store.table_root(spark, "models/tuned", key)

    def predictions(_w):
        frame = ln.sized_for_training(ln.model_frame(encoded))
        model = tun.trial_params(best).estimator().fit(frame.where(F.col("split") == "train"))
        md.save_model(spark, model, model_root, f"trial {best['trial']}")
        return ln.predictions(model, frame.where(F.col("split") == "test"))

    tables = store.materialize_set(spark, {"test_predictions": predictions}, "refit", key)
    tables["ranked"] = ranked
    tables["model_path"] = md.latest_model_path(spark, model_root)
    return tables


def _test_report(pred: DataFrame) -> DataFrame:
    """Precision, recall and F1 of a prediction table's positive class."""
    counts = pred.agg(F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).alias("tp"),
                      F.count_if((F.col("prediction") == 1) & (F.col("label") != 1)).alias("fp"),
                      F.count_if((F.col("prediction") == 0) & (F.col("label") == 1)).alias("fn"))
    return mt.precision_recall_f1_from_counts(counts, [])


def refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row probabilities and classes of the best searched setting refitted on all train rows."""
    pred = refit_results(spark, data_dir)["test_predictions"]
    r = _test_report(pred).first()
    log.info("refit test precision %.4f recall %.4f F1 %.4f", r["precision"], r["recall"], r["f1"])
    return pred.select("user_session", "product_id", "label", "probability", "prediction")


def tune_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 searched settings with mean fold F1 and the best marked; the best is refitted and stored."""
    res = refit_results(spark, data_dir)
    r = _test_report(res["test_predictions"]).first()
    log.info("refit test precision %.4f recall %.4f F1 %.4f", r["precision"], r["recall"], r["f1"])
    return res["ranked"].select(*tun.TRIAL_COLUMNS, "mean_f1", "is_best")


def validate_model_report(spark: SparkSession, data_dir: str, model_id: str = "gbt_tuned") -> DataFrame:
    """Load a stored tree model, score the test split and report calibration, score densities,
    ROC, precision-recall, AUC and Shapley tables; the tables are stored."""
    chosen = {model_id: stored_models(spark, data_dir)[model_id]}
    test = encoded_split_dataset(spark, data_dir).where(F.col("split") == "test")
    key = _ml_key(spark, data_dir, val, tr) + f"-{model_id}"
    builders = val.report_builders(lambda: val.test_scores(test, chosen), lambda: tr.contributions(test, chosen))
    return val.report(store.materialize_set(spark, builders, "validation_report", key))


def trained_model_tables(spark: SparkSession, data_dir: str, model_path: str | None = None) -> dict:
    """The validation tables of a model trained here: by default the holdout model, else the one saved at ``model_path``
    (that of :func:`refit_results`, say).  The model is loaded from where it is stored."""
    path = model_path or holdout_results(spark, data_dir)["model_path"]
    nodes, table = md.tree_tables(spark, path, "trained", enc.FEATURE_COLUMNS, ln.MISSING)
    test = encoded_split_dataset(spark, data_dir).where(F.col("split") == "test")
    scored = ln.positive_probability(md.load_model(path).transform(ln.model_frame(test)))
    scores = scored.select(F.lit("trained").alias("model_id"), "user_session", "product_id", "split",
                           F.col("purchased").alias("label"), F.col("probability_1").alias("score"))
    builders = val.report_builders(lambda: scores, lambda: tr.contributions(
        scored, tr.load_ensembles(nodes, table), keep=("probability_1",)).join(tr.base_values(nodes, table), "model_id"))
    return store.materialize_set(spark, builders, "trained_model_report", store.fingerprint(path, _code_version(val, tr, md)))


def explain_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test prediction of the trained classifier, explained by the Shapley contribution of each feature."""
    return trained_model_tables(spark, data_dir)["explanation"].select(
        "user_session", "product_id", "feature", "value", "phi", "base_value", F.col("probability_1").alias("probability"))


def trained_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report as :func:`validate_model_report`, for the classifier trained here."""
    return val.report(trained_model_tables(spark, data_dir))

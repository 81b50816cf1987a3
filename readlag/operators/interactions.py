"""Operators on the typed shelf log.

Per-user statistics are computed as ``groupBy`` aggregates (partial
aggregation runs map-side) and joined back, rather than as windows over
``user_id``: a window puts every row of a user into one task, while the
join back lets adaptive execution split a reader who holds a large share
of the log across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.functions.dates import parse_event_time, seconds_between
from readlag.functions.splitting import split_of_user
from readlag.functions.values import present
from readlag.operators import histories
from readlag.session import written_copy

DAY_SECONDS = 86400
YEAR_SECONDS = 31536000

# Named bands of the start delay in seconds: (low, high, low inclusive, high inclusive).
DELAY_BANDS = {
    "positive": (0, None, False, False),
    "nonnegative": (0, None, True, False),
    "over_day": (DAY_SECONDS, None, False, False),
    "year_band": (DAY_SECONDS, YEAR_SECONDS, True, True),
}

INTERACTION_COLUMNS = ["review_id", "user_id", "book_id", "date_added", "read_at", "started_at"]


def start_delay() -> F.Column:
    return seconds_between("date_added", "started_at")


def with_durations(df: DataFrame) -> DataFrame:
    """Add ``time_to_start_seconds`` and ``time_to_read_seconds`` (signed)."""
    return (df.withColumn("time_to_start_seconds", start_delay())
            .withColumn("time_to_read_seconds", seconds_between("started_at", "read_at")))


def delay_condition(preset: str = "positive", column: str = "time_to_start_seconds") -> F.Column:
    if preset not in DELAY_BANDS:
        raise ValueError(f"preset must be one of {sorted(DELAY_BANDS)}")
    lo, hi, lo_in, hi_in = DELAY_BANDS[preset]
    d = F.col(column)
    cond = (d >= lo) if lo_in else (d > lo)
    if hi is not None:
        cond = cond & ((d <= hi) if hi_in else (d < hi))
    return cond


def filter_delay(df: DataFrame, preset: str = "positive") -> DataFrame:
    """Rows whose start delay lies in a named band (see ``DELAY_BANDS``)."""
    if "time_to_start_seconds" not in df.columns:
        df = df.withColumn("time_to_start_seconds", start_delay())
    return df.filter(delay_condition(preset))


def near_threshold_rows(df: DataFrame, low: int = DAY_SECONDS, width: int = 3600) -> DataFrame:
    """Rows whose start delay lies strictly between ``low`` and ``low + width``."""
    d = start_delay()
    return (df.withColumn("time_to_start_seconds", d)
            .filter((F.col("time_to_start_seconds") > low)
                    & (F.col("time_to_start_seconds") < low + width)))


def restrict_to_catalog(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Interactions with shelving and start times whose book is in the catalog.

    A semi join: the catalog's ids never multiply rows.
    """
    return (interactions
            .filter(F.col("date_added").isNotNull() & F.col("started_at").isNotNull())
            .join(catalog.select("book_id"), "book_id", "left_semi")
            .select(*INTERACTION_COLUMNS))


def split_by_user(df: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``split`` from the user id alone; no shuffle and no sampling."""
    return df.withColumn("split", split_of_user("user_id", seed))


def label_rows(splits: DataFrame) -> DataFrame:
    """Split rows with a positive start delay, with the delay as ``time_to_start_seconds``."""
    return (splits.withColumn("time_to_start_seconds", start_delay())
            .filter(F.col("time_to_start_seconds") > 0))


def add_user_mean(df: DataFrame, label: str = "time_to_start_seconds",
                  keys: tuple[str, ...] = ("split", "user_id")) -> DataFrame:
    """Add the mean label of the row's user and split, with and without the row."""
    # Spark splits a reader with very many rows only if the sums are read, not computed, in the join's plan.
    stats = written_copy(df.groupBy(*keys).agg(F.sum(label).alias("_s"), F.count(label).alias("_n")), "user-sums")
    y = F.col(label).cast("double")
    return (df.join(stats, list(keys), "left")
            .withColumn("user_avg_time_to_start", F.col("_s") / F.col("_n"))
            .withColumn("user_avg_excluding_self",
                        F.when(F.col("_n") > 1, (F.col("_s") - y) / (F.col("_n") - 1)))
            .drop("_s", "_n"))


def interaction_summary(df: DataFrame, stage: str, approx: bool = False,
                        rsd: float = 0.02) -> DataFrame:
    """Rows, distinct users and books, and rows per user, as one row."""
    distinct = (lambda c: F.approx_count_distinct(c, rsd)) if approx else F.count_distinct
    return df.agg(F.count(F.lit(1)).alias("n_rows"), distinct("user_id").alias("n_users"),
                  distinct("book_id").alias("n_books")).select(
        F.lit(stage).alias("stage"), F.col("n_rows").cast("bigint"),
        F.col("n_users").cast("bigint"), F.col("n_books").cast("bigint"),
        F.try_divide(F.col("n_rows").cast("double"), F.col("n_users")).alias("rows_per_user"))


def user_activity(raw: DataFrame, below: int | None = None) -> DataFrame:
    """Per user: rows and usable (parsed) shelving, start and finish times."""
    out = raw.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(parse_event_time("date_added")).alias("n_date_added"),
        F.count(parse_event_time("started_at")).alias("n_started_at"),
        F.count(parse_event_time("read_at")).alias("n_read_at"))
    if below is not None:
        out = out.filter(F.col("n_rows") < below)
    return out


def user_mean_durations(durations: DataFrame) -> DataFrame:
    return durations.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("time_to_start_seconds").alias("mean_time_to_start_seconds"),
        F.avg("time_to_read_seconds").alias("mean_time_to_read_seconds"))


def split_mean_delay(splits: DataFrame) -> DataFrame:
    """Per split, the unweighted mean of per-user mean delays."""
    per_user = (splits.withColumn("d", start_delay())
                .groupBy("split", "user_id").agg(F.avg("d").alias("user_mean")))
    return per_user.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("user_mean").alias("mean_user_delay_seconds"))


def split_counts(splits: DataFrame) -> DataFrame:
    return splits.groupBy("split").agg(F.count_distinct("user_id").alias("n_users"),
                                       F.count(F.lit(1)).alias("n_rows"))


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered from 1."""
    from pyspark.sql import Window
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn("row_number", F.row_number().over(Window.orderBy(*order_by)))


def user_histories(labels: DataFrame) -> DataFrame:
    """Each user's ascending list of book ids per split, repeats kept.

    Rows are first counted per (split, user, book), so the list is built
    from distinct books with their multiplicity.
    """
    per_book = labels.groupBy("split", "user_id", "book_id").agg(F.count(F.lit(1)).alias("c"))
    grouped = per_book.groupBy("split", "user_id").agg(
        F.array_sort(F.collect_list(F.struct("book_id", "c"))).alias("_bc"),
        F.sum("c").alias("n_books"), F.count(F.lit(1)).alias("n_distinct_books"))
    return grouped.select(
        "split", "user_id",
        F.flatten(F.transform("_bc", lambda x: F.array_repeat(x["book_id"], x["c"].cast("int")))).alias("book_ids"),
        F.col("n_books").cast("bigint"), F.col("n_distinct_books").cast("bigint"))


# --- record versions -------------------------------------------------------

RAW_COLUMNS = ["review_id", "user_id", "book_id", "date_added", "read_at",
               "started_at", "date_updated"]


def _version_key() -> F.Column:
    """Later versions sort higher; unparsable update times lose; text breaks ties.

    The key holds every column of the record, so that the greatest key is the record.
    """
    return F.struct(parse_event_time("date_updated").alias("t"), F.col("date_added"),
                    F.col("read_at"), F.col("started_at"), F.col("user_id"),
                    F.col("book_id"), F.col("date_updated"))


def latest_versions(raw: DataFrame, replaced: str | None = None) -> DataFrame:
    """One row per ``review_id``: its latest version, all columns as text.

    With ``replaced``, a column of that name tells whether there was another version.
    """
    version = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\\N")) for c in RAW_COLUMNS[1:]])
    others = [(F.min(version) != F.max(version)).alias(replaced)] if replaced else []
    return (raw.groupBy("review_id")
            .agg(F.max(_version_key()).alias("m"), *others)
            .select("review_id", *(f"m.{c}" for c in RAW_COLUMNS[1:]), *([replaced] if replaced else [])))


@dataclass
class UpsertReport:
    table: DataFrame
    inserted: int
    replaced: int


def upsert_versions(current: DataFrame | None, updates: DataFrame) -> UpsertReport:
    """Merge ``updates`` into a keyed table of latest versions.

    Keeping the maximum version is associative, so applying batches in
    turn gives the same table as one pass over all rows.
    """
    new = latest_versions(updates)
    if current is None:
        return UpsertReport(new, new.count(), 0)
    merged = latest_versions(current.select(*RAW_COLUMNS).unionByName(new.select(*RAW_COLUMNS)))
    keys_before = current.select("review_id")
    inserted = new.join(keys_before, "review_id", "left_anti").count()
    before = current.select(*RAW_COLUMNS).alias("b")
    same = F.lit(True)
    for c in RAW_COLUMNS:
        same = same & F.col(f"m.{c}").eqNullSafe(F.col(f"b.{c}"))
    changed = (merged.alias("m").join(before, same, "left_anti")
               .join(keys_before, "review_id", "left_semi").count())
    return UpsertReport(merged, inserted, changed)


def backlog_at_shelving(latest: DataFrame) -> DataFrame:
    """How many books each reader had waiting when they shelved another, a plain cause of long waits.

    ``latest`` has one row per record, as text.  A book waits from its
    shelving until it is started or finished, whichever is earlier.  Records
    whose times don't parse drop.  Returns ``review_id``, ``user_id``,
    ``book_id``, ``date_added``, ``n_waiting`` and ``time_to_start_seconds``.
    Records shelved later never change a row.
    """
    times = {c: parse_event_time(c) for c in ("date_added", "started_at", "read_at")}
    read = latest.select("review_id", "user_id", "book_id", *(t.alias(c) for c, t in times.items()),
                         *((t.isNotNull() | ~present(c)).alias(f"_{c}") for c, t in times.items()))
    rows = written_copy(read.where("date_added is not null and _started_at and _read_at")
                        .select("review_id", "user_id", "book_id", "date_added", F.least("started_at", "read_at").alias("_end"),
                                start_delay().alias("time_to_start_seconds")), "waiting-books")
    waits = rows.where("_end is null or _end > date_added")
    event = lambda df, time, step: df.withColumn("time", F.col(time)).withColumn("step", F.lit(step))
    # At the same moment, waits end before the question and new ones begin after it.
    ended = histories.adds(event(waits.where("_end is not null"), "_end", 0), n_rows=-1)
    asking = histories.asks(event(rows, "date_added", 1), "review_id", "user_id", "book_id", "date_added", "time_to_start_seconds")
    begun = histories.adds(event(waits, "date_added", 2), n_rows=1)
    names = ["user_id", "time", "step", *histories.NOTHING]
    events = asking.select(*names).unionByName(ended.select(*names)).unionByName(begun.select(*names))
    answers = histories.answer_in_order(histories.cut_by_day(events, ["user_id"]), ["user_id"])
    return answers.select("review_id", "user_id", "book_id", "date_added", F.col("n_rows").alias("n_waiting"),
                          F.col("time_to_start_seconds").cast("bigint"))

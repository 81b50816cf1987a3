"""Mean cosine similarity of a book to a reader's history.

For unit vectors, the mean over a history ``H`` of ``cos(b, h)`` equals
``dot(v(b), S) / |H|`` with ``S`` the sum of the history's vectors.  The
job therefore sums vectors per (split, user) once and takes one dot
product per distinct (split, user, book) pair: linear in the history, with
no self-join.  Sparse vectors are packed, one row per book; dense vectors are
summed dimension by dimension inside a single aggregate.  A reader with very
many books is worked on by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.operators import histories
from readlag.session import written_copy

HISTORY_KEYS = ["split", "user_id"]


def _excluding_self(dot: str, own: str, n: str, known: str) -> F.Column:
    """The mean without the book itself, which is among the ``n`` books if ``known`` is 1."""
    return F.coalesce(F.try_divide(F.col(dot) - F.col(known) * F.col(own), F.col(n) - F.col(known)), F.lit(0.0)).alias("sim_excluding_self")


def closeness(asked: DataFrame, history: DataFrame, vectors: DataFrame, keys: list[str], name: str = "tfidf_similarity") -> DataFrame:
    """Mean cosine of each distinct book in ``asked`` to the distinct books in ``history`` of the same ``keys``.

    ``vectors`` are unit vectors as :func:`readlag.operators.histories.pack_vectors` returns them.
    Returns ``keys``, ``book_id``, ``name`` (null without a history) and ``sim_excluding_self`` (0 without other books).
    A book without a vector has similarity 0 but still counts.
    """
    mark = lambda df, known: df.select(*keys, "book_id", F.lit(known).alias("_known"), F.lit(1 - known).alias("_asked"))
    pairs = written_copy(mark(history, 1).union(mark(asked, 0)).groupBy(*keys, "book_id")
                         .agg(F.max("_known").alias("_known"), F.max("_asked").alias("_asked")), "reader-books")
    long = written_copy(pairs.groupBy(*keys).agg(F.ceil(F.count("*") / histories.PART_EVENTS).cast("int").alias("_parts")).where("_parts > 1"), "long-histories")
    # In a long history, the first parts hold the books and as many others ask, each with the totals of all books.
    books = (pairs.join(long, keys, "left").join(vectors, "book_id", "left")
             .withColumn("part", F.coalesce(F.pmod(F.xxhash64("book_id"), "_parts").cast("int"), F.lit(0)))
             .withColumn("time", F.lit(None).cast("timestamp_ntz")))
    known = histories.adds(books.where("_known = 1").withColumn("step", F.lit(0)), n_books=1)
    asking = histories.asks(books.where("_asked = 1").withColumn("part", F.col("part") + F.coalesce("_parts", F.lit(0))).withColumn("step", F.lit(1)),
                            *keys, "book_id", "_known")
    events = written_copy(known.unionByName(asking).drop("_parts", "_known", "_asked"), "history-events")
    answers = histories.answer_in_order(events, keys)
    return answers.select(*keys, "book_id", F.try_divide("dot", "n_books").alias(name), _excluding_self("dot", "own", "n_books", "_known"))


def history_similarity_sparse(rows: DataFrame, vectors: DataFrame, name: str = "tfidf_similarity",
                              keys: list[str] | None = None) -> DataFrame:
    """Add ``name`` and ``sim_excluding_self``, the :func:`closeness` of each row's book to its reader's books."""
    keys = keys or HISTORY_KEYS
    return rows.join(closeness(rows, rows, vectors, keys, name), [*keys, "book_id"], "left")


def known_at_shelving(labels: DataFrame, vectors: DataFrame) -> DataFrame:
    """For each label row, what its reader's finished waits told when the book was shelved.

    Only rows of the same reader whose ``started_at`` is before the row's
    ``date_added`` count, so later rows never change a result.  Adds
    ``n_prior``, ``prior_mean_delay_seconds`` (null without prior rows) and
    ``prior_similarity``, the mean cosine to the distinct books of the prior
    rows (0 without any).  Repeated rows count and are returned as often as they occur.
    """
    user, columns = ["user_id"], labels.columns
    labels = written_copy(labels, "label-rows")
    event = lambda df, time, step: df.withColumn("time", F.col(time)).withColumn("step", F.lit(step))
    waits = histories.adds(event(labels, "started_at", 1), n_rows=1, label_sum="time_to_start_seconds")
    first = labels.groupBy("user_id", "book_id").agg(F.min("started_at").alias("started_at"))
    books = histories.adds(event(first, "started_at", 1).join(vectors, "book_id", "left"), n_books=1)
    asking = histories.asks(event(labels, "date_added", 0).join(vectors, "book_id", "left"), *columns)
    names = ["user_id", "time", "step", *histories.NOTHING]
    events = waits.select(*names).unionByName(books.select(*names)).unionByName(asking.select(*names))
    answers = histories.answer_in_order(histories.cut_by_day(written_copy(events, "shelf-events"), user), user)
    return answers.select(*columns, F.col("n_rows").alias("n_prior"),
                          F.try_divide("label_sum", "n_rows").alias("prior_mean_delay_seconds"),
                          F.coalesce(F.try_divide("dot", "n_books"), F.lit(0.0)).alias("prior_similarity"))


def unit_vectors(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """Dense vectors scaled to unit length; null and all-zero vectors are dropped."""
    norm = F.sqrt(F.aggregate(F.col(column), F.lit(0.0), lambda acc, x: acc + x * x))
    return (vectors.filter(F.col(column).isNotNull())
            .withColumn("_norm", norm).filter(F.col("_norm") > 0)
            .select("book_id", F.transform(column, lambda x: x / F.col("_norm")).alias("unit")))


def history_similarity_dense(rows: DataFrame, vectors: DataFrame, dim: int,
                             name: str = "dense_similarity", keys: list[str] | None = None,
                             column: str = "vector") -> DataFrame:
    """As ``history_similarity_sparse`` for ``(book_id, vector)`` rows of ``dim`` numbers."""
    keys = keys or HISTORY_KEYS
    units = unit_vectors(vectors, column)
    pairs = rows.select(*keys, "book_id").distinct()
    # Spark splits a reader with very many books only if both sides of the join are read, not computed, in its plan.
    books = written_copy(pairs.join(units, "book_id", "left"), "reader-vectors")
    sums = written_copy(books.groupBy(*keys).agg(
        F.count("*").alias("_n"), *[F.coalesce(F.sum(F.col("unit")[i]), F.lit(0.0)).alias(f"_s{i}") for i in range(dim)]), "history-sums")
    dot = sum((F.col("unit")[i] * F.col(f"_s{i}") for i in range(1, dim)), F.col("unit")[0] * F.col("_s0"))
    scored = (books.join(sums, keys).withColumn("_dot", F.coalesce(dot, F.lit(0.0)))
              .withColumn("_own", F.col("unit").isNotNull().cast("double")).withColumn("_one", F.lit(1)))
    return rows.join(scored.select(*keys, "book_id", (F.col("_dot") / F.col("_n")).alias(name), _excluding_self("_dot", "_own", "_n", "_one")),
                     [*keys, "book_id"], "left")

"""Min-max scaling, supervised sequences and chronological splits per symbol.

The pipeline is:

    feature rows ──► dense feature position r and row count m per symbol
                 ──► min-max scaler per (symbol, feature)
                 ──► scaled vectors ──► 20 preceding vectors + next close = a sample
                 ──► holdout split (first 80 % train) ──► expanding CV folds

Scalers are small per-symbol tables joined back to the rows; adaptive
execution broadcasts them when their measured size allows. Sample windows
run on bounded buckets of the ordered feature rows, so a very long series
is cut across tasks rather than gathered into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numeric import min_max_scale, min_max_unscale
from tickframe.operators.indicators import (FEATURE_TABLE_COLUMNS, add_indicators, feature_table, indicator_rows,
                                            is_feature_row, quote_series)
from tickframe.operators.ordering import DEFAULT_BUCKET_ROWS, drop_halo, halo_windows
from tickframe.schema import CV_FOLDS, FEATURES, KEY, SEQUENCE_LENGTH


def train_count(samples: F.Column) -> F.Column:
    """floor(0.8 n) in exact integer arithmetic."""
    return F.floor(samples * F.lit(4) / F.lit(5)).cast("long")


def indexed_feature_rows(quotes: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Feature rows with ``r``, their 0-based position in the symbol's feature rows, and ``m``, the symbol's count.

    The indicator windows already count feature rows inside each
    (symbol, bucket). A table with one row per bucket turns those counts into
    offsets: a prefix sum per symbol over its buckets. Its size is the number
    of buckets, not of rows, and it is joined back.
    """
    rows = add_indicators(quote_series(quotes), bucket_rows, rank_features=True).where(F.col("_feature"))
    counts = rows.groupBy(KEY, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_bucket = Window.partitionBy(KEY).orderBy("_bucket")
    offsets = counts.select(
        KEY, "_bucket",
        F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(KEY)).alias("m"))
    indexed = rows.join(offsets, [KEY, "_bucket"])
    return indexed.select(*FEATURE_TABLE_COLUMNS, (F.col("_before") + F.col("_bucket_rank") - 1).alias("r"),
                          F.col("m").cast("long").alias("m"))


# Scaler --------------------------------------------------------------------------------------------------------


def fit_scaler(rows: DataFrame) -> DataFrame:
    """Per-symbol minimum and maximum of the six features, one row per symbol (``<feature>_min``, ``<feature>_max``)."""
    aggs = []
    for f in FEATURES:
        aggs += [F.min(f).alias(f"{f}_min"), F.max(f).alias(f"{f}_max")]
    return rows.groupBy(KEY).agg(*aggs)


def scaler_table(wide: DataFrame) -> DataFrame:
    """The scaler as a table of (symbol, feature, min, max)."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}_min").alias("min"),
                                 F.col(f"{f}_max").alias("max")) for f in FEATURES])
    return wide.select(KEY, F.inline(entries))


def wide_scaler(table: DataFrame) -> DataFrame:
    """A stored :func:`scaler_table` back in the form that :func:`apply_scaler` takes."""
    value = lambda f, edge: F.max(F.when(F.col("feature") == f, F.col(edge))).alias(f"{f}_{edge}")
    return table.groupBy(KEY).agg(*[value(f, edge) for f in FEATURES for edge in ("min", "max")])


def train_rows(indexed: DataFrame) -> DataFrame:
    """Feature rows read by training samples: rows 0 .. n_train + 19 of symbols with more than 20 rows."""
    n_train = train_count(F.col("m") - F.lit(SEQUENCE_LENGTH))
    return indexed.where((F.col("m") > SEQUENCE_LENGTH) & (F.col("r") <= n_train + F.lit(SEQUENCE_LENGTH - 1)))


def scaler_fit(quotes: DataFrame) -> DataFrame:
    """Min-max scaler over each symbol's whole feature series, as (symbol, feature, min, max)."""
    return scaler_table(fit_scaler(feature_table(quotes)))


def scaler_fit_train_only(quotes: DataFrame) -> DataFrame:
    """Min-max scaler fitted only on the feature rows that training samples read."""
    return scaler_table(fit_scaler(train_rows(indexed_feature_rows(quotes))))


def apply_scaler(rows: DataFrame, wide: DataFrame) -> DataFrame:
    """Replace the six features by their scaled values; the symbol's scaler columns are kept."""
    joined = rows.join(wide, KEY)
    for f in FEATURES:
        joined = joined.withColumn(f, min_max_scale(F.col(f), F.col(f"{f}_min"), F.col(f"{f}_max")))
    return joined


def store_scaled_rows(quotes: DataFrame, out: str) -> DataFrame:
    """Write the feature rows and the scaler table under ``out``; return the scaled rows with ``r``, ``m`` and the scaler's columns."""
    spark = quotes.sparkSession
    indexed_feature_rows(quotes).write.mode("overwrite").parquet(f"{out}/feature_rows")
    rows = spark.read.parquet(f"{out}/feature_rows")
    scaler_table(fit_scaler(rows)).write.mode("overwrite").parquet(f"{out}/scalers")
    return apply_scaler(rows, wide_scaler(spark.read.parquet(f"{out}/scalers")))


def scale_features(quotes: DataFrame) -> DataFrame:
    """Each symbol's six features scaled to [0, 1] with its own scaler."""
    rows = feature_table(quotes)
    return apply_scaler(rows, fit_scaler(rows)).select(KEY, "event_time", "seq", *FEATURES)


def unscale_close(quotes: DataFrame) -> DataFrame:
    """Scaled closes mapped back to prices with each symbol's close scaler."""
    rows = feature_table(quotes)
    scaled = apply_scaler(rows, fit_scaler(rows))
    back = min_max_unscale(F.col("close"), F.col("close_min"), F.col("close_max"))
    return scaled.select(KEY, "event_time", "seq", F.col("close").alias("scaled_close"), back.alias("close"))


# Samples -------------------------------------------------------------------------------------------------------


def cut_sequences(scaled: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """One sample per scaled feature row with ``r >= 20``.

    ``x`` holds the 20 preceding vectors, oldest first, and ``y`` is this
    row's scaled close. ``idx = r - 20``, and ``n = m - 20`` is the
    symbol's sample count. Needs ``r`` and ``m`` from
    :func:`indexed_feature_rows`; windows run over buckets of ``r`` per
    symbol, with the 20 rows before each bucket copied in.
    """
    vectors = scaled.withColumn("_vec", F.array(*FEATURES))
    spread, w = halo_windows(vectors, KEY, "r", SEQUENCE_LENGTH, bucket_rows)
    windowed = spread.withColumn("x", F.collect_list("_vec").over(w.rowsBetween(-SEQUENCE_LENGTH, -1)))
    samples = drop_halo(windowed).where(F.col("r") >= SEQUENCE_LENGTH)
    return samples.select(
        KEY, (F.col("r") - SEQUENCE_LENGTH).alias("idx"), "event_time", "seq", "x",
        F.col("close").alias("y"), (F.col("m") - SEQUENCE_LENGTH).alias("n"), "r")


def with_split(samples: DataFrame) -> DataFrame:
    """Add ``split``: 'train' for idx < floor(0.8 n), else 'test'."""
    return samples.withColumn(
        "split", F.when(F.col("idx") < train_count(F.col("n")), F.lit("train")).otherwise(F.lit("test")))


def prepared_samples(quotes: DataFrame, fit_on: str = "all", bucket_rows: int = DEFAULT_BUCKET_ROWS,
                     ) -> tuple[DataFrame, DataFrame]:
    """Samples with their split, and the wide scaler that scaled them.

    ``fit_on="all"`` fits each scaler on the symbol's whole feature series;
    ``fit_on="train"`` only on the rows training samples read, so holdout
    values may fall outside [0, 1]. In the latter case symbols with 20 or
    fewer feature rows are absent.
    """
    indexed = indexed_feature_rows(quotes, bucket_rows)
    if fit_on == "all":
        wide = fit_scaler(indexed)
    elif fit_on == "train":
        wide = fit_scaler(train_rows(indexed))
    else:
        raise ValueError("fit_on must be 'all' or 'train'")
    samples = with_split(cut_sequences(apply_scaler(indexed, wide), bucket_rows))
    return samples, wide


def sequences(quotes: DataFrame) -> DataFrame:
    """Supervised samples: 20 preceding scaled vectors and the next scaled close."""
    samples, _ = prepared_samples(quotes)
    return samples.select(KEY, "idx", "event_time", "seq", "x", "y")


def holdout_split(quotes: DataFrame) -> DataFrame:
    """Chronological 80/20 split of each symbol's samples."""
    indexed = indexed_feature_rows(quotes)
    samples = indexed.where(F.col("r") >= SEQUENCE_LENGTH).select(
        KEY, (F.col("r") - SEQUENCE_LENGTH).alias("idx"), "event_time", (F.col("m") - SEQUENCE_LENGTH).alias("n"))
    return with_split(samples).select(KEY, "idx", "event_time", "split")


def training_samples(quotes: DataFrame, fit_on: str = "all") -> DataFrame:
    """Scaled 20-step samples of every symbol with their chronological split."""
    samples, _ = prepared_samples(quotes, fit_on)
    return samples.select(KEY, "idx", "event_time", "x", "y", "split")


def training_samples_train_fit(quotes: DataFrame) -> DataFrame:
    """Training samples scaled with scalers fitted on training rows only."""
    return training_samples(quotes, fit_on="train")


# Folds and readiness -------------------------------------------------------------------------------------------


def fold_assignments(samples: DataFrame, folds: int = CV_FOLDS) -> DataFrame:
    """Expanding-window folds over each symbol's training samples.

    With ``n`` training samples and ``t = n div (folds + 1)``, fold ``f``
    tests on ``[n - (folds + 1 - f) t, n - (folds - f) t)`` and trains on
    every earlier idx. Symbols with fewer than ``folds + 1`` training samples
    get no rows. ``samples`` needs ``symbol``, ``idx`` and ``n``.
    """
    n_train = train_count(F.col("n"))
    t = F.floor(n_train / F.lit(folds + 1))
    train = samples.where((F.col("idx") < n_train) & (n_train >= folds + 1))
    exploded = train.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
    start = n_train - (F.lit(folds + 1) - F.col("fold")) * t
    end = n_train - (F.lit(folds) - F.col("fold")) * t
    role = F.when(F.col("idx") < start, F.lit("train")).when(F.col("idx") < end, F.lit("test"))
    return exploded.withColumn("role", role).where(F.col("role").isNotNull())


def cv_folds(quotes: DataFrame) -> DataFrame:
    """Three expanding-window CV folds per symbol: (symbol, fold, idx, role)."""
    indexed = indexed_feature_rows(quotes)
    samples = indexed.where(F.col("r") >= SEQUENCE_LENGTH).select(
        KEY, (F.col("r") - SEQUENCE_LENGTH).alias("idx"), (F.col("m") - SEQUENCE_LENGTH).alias("n"))
    return fold_assignments(samples).select(KEY, F.col("fold").cast("int").alias("fold"), "idx", "role")


def training_readiness(quotes: DataFrame, folds: int = CV_FOLDS) -> DataFrame:
    """Per symbol: series rows, feature rows, samples, training samples and 'ok' or 'too_short'.

    One map-side aggregate over the indicator rows gives both counts.
    """
    rows = indicator_rows(quotes)
    counts = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("quotes"),
                                   F.sum(F.when(is_feature_row(), 1).otherwise(0)).cast("long").alias("feature_rows"))
    samples = F.greatest(F.col("feature_rows") - F.lit(SEQUENCE_LENGTH), F.lit(0))
    out = (counts.withColumn("samples", samples.cast("long"))
           .withColumn("train_samples", train_count(F.col("samples")))
           .withColumn("status", F.when(F.col("train_samples") >= folds + 1, F.lit("ok")).otherwise(F.lit("too_short"))))
    return out.select(KEY, "quotes", "feature_rows", "samples", "train_samples", "status")

"""Schemas and fixed names shared by the operators."""

from pyspark.sql import types as T

# The eight fields of a quote record, in message order.
QUOTE_FIELDS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "previous_close"]

# The six price fields of a quote, each a double.
PRICE_FIELDS = ["open", "high", "low", "close", "volume", "previous_close"]

# Response-body keys of the quote service, paired with the quote field they fill.
BODY_KEYS = [("o", "open"), ("h", "high"), ("l", "low"), ("c", "close"), ("v", "volume"), ("pc", "previous_close")]

QUOTE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField("timestamp", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in PRICE_FIELDS]
)

# Body of a quote response.
BODY_SCHEMA = T.StructType([T.StructField(key, T.DoubleType()) for key, _ in BODY_KEYS])

# Feature vector of a quote row, in model order; position 0 is the forecast target.
FEATURES = ["close", "returns", "volatility", "moving_avg_5", "moving_avg_10", "price_diff"]

# Number of preceding feature vectors that form one training sample.
SEQUENCE_LENGTH = 20

# Number of expanding-window cross-validation folds.
CV_FOLDS = 3

# Share of each symbol's samples that train; the rest is the holdout.
TRAIN_FRACTION = 0.8

# Default key, order and time columns of the quote table.
KEY = "symbol"
TIME = "event_time"
TIEBREAK = "seq"

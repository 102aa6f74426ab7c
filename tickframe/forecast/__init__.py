"""Per-symbol forecasters: a NumPy LSTM regressor and its parallel training and scoring on Spark."""

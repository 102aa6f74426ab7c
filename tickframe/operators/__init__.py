"""DataFrame operators over the quote tables.

Each module holds plain ``DataFrame -> DataFrame`` functions:

* :mod:`~tickframe.operators.ingest`: poll responses to quotes and messages.
* :mod:`~tickframe.operators.messages`: topic validation, quarantine, decoding, census.
* :mod:`~tickframe.operators.archive`: the JSON-lines archive.
* :mod:`~tickframe.operators.quotes`: selections, counts, rankings, ordered views.
* :mod:`~tickframe.operators.reports`: local time and the price-chart series.
* :mod:`~tickframe.operators.windows`: tumbling-window averages and the late-arrival audit.
* :mod:`~tickframe.operators.indicators`: returns, volatility, moving averages, feature rows.
* :mod:`~tickframe.operators.samples`: scalers, sequences, splits and folds.
* :mod:`~tickframe.operators.metrics`: forecast errors and the last-value baseline.
* :mod:`~tickframe.operators.routing`: forecaster presets per symbol.
* :mod:`~tickframe.operators.ordering`: dense positions and bounded row windows.
"""

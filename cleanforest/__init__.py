"""cleanforest: tabular cleaning, feature preparation, random-forest
classification and model explanation, written on Spark DataFrames and
Spark ML so that every step runs distributed.

The layout:

* ``sources``   — reading tables and CSV text, writing CSV, run logs.
* ``functions`` — column-expression helpers (dates, NaN, hashing, quantiles).
* ``operators`` — the cleaning, profiling, imputation, transform, selection,
  model, evaluation and explanation operators.
* ``plans``     — end-to-end jobs over named tables: cleaning chains,
  experiment presets, the configuration sweep.
* ``streaming`` — Structured Streaming versions of cleaning, scoring and
  running summaries.
"""

__version__ = "0.3.0"

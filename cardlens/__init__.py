"""cardlens: payment-record analytics on Spark.

Cleaning, feature derivation, spend analysis, profiling and fraud / anomaly
models for card payment tables, written as composable ``DataFrame`` operators
(``cardlens.operators``), column functions (``cardlens.functions``), readers
and writers (``cardlens.sources``), batch jobs (``cardlens.plans``) and
Structured Streaming jobs (``cardlens.streaming``).
"""

__version__ = "0.1.0"

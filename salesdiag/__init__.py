"""Spark-native sales-force diagnostics: deployment reports, their ingest and
export, data checks, feed, roster and streaming jobs. See ``salesdiag.jobs``."""

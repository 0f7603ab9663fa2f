"""Helpers to compare a Spark result with a reference result computed by
another engine: rows are normalised (timestamps to naive UTC, dates to ISO
text, binary to hex, doubles compared with a relative tolerance) and matched as
multisets."""

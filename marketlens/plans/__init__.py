"""Assembled plans: the product report, the batch job and the streaming job,
plus ready-made results over a folder of Parquet tables."""

"""Engagement analytics on Apache Spark: ingest, store and analyse views, likes, shares and comments."""

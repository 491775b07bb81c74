"""Readers and writers: stored tables, landed API pages, CSV and Parquet exports, manifests."""

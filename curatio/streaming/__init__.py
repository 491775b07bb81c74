"""Incremental refresh jobs built on Structured Streaming."""

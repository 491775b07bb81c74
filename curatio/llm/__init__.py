"""Operators that prepare training data for language models, each on whole tables of any size."""

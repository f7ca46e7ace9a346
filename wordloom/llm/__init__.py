"""Preparation of training data for language models: cleaning, duplicates,
benchmark leaks, mixing, sharding, chat formatting and token files."""

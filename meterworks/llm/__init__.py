"""Preparing text corpora for training language models: quality rules, deduplication,
mixing, tokenising and archive formats, each as a Spark job over whole tables."""

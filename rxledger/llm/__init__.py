"""Preparing text for language-model training: quality, language, tokens,
secrets, repeated passages, near-duplicates, benchmark overlap, source mixing
and sharding, each as a Spark job over whole tables."""

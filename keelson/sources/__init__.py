"""Readers and writers: typed tables, raw lines, LIBSVM, Parquet model tables and saved models."""

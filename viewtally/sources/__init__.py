"""Readers for the view log, summary shards and text files, and the file sinks jobs publish with."""

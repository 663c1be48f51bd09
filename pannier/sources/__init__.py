"""Readers and writers. Every path is passed as an argument and may be any Hadoop-compatible URI."""

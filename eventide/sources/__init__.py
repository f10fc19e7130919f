"""Readers and writers: tables, text lines, log topics and result sinks."""

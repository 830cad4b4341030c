"""Readers and writers: raw tables, text, messages, synthetic rows, file and callback sinks."""

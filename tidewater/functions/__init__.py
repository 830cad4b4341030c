"""Column expressions shared by the operators: parsing, codecs, rendering, text, time."""

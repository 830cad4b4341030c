"""Structured Streaming forms of the operators: stateful folds, windowed counts and sinks."""

"""Structured Streaming forms of the jobs: keyed state, timers and restartable sinks."""

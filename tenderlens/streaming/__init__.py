"""Structured Streaming jobs that turn raw contract messages into alerts."""

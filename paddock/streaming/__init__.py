"""Structured Streaming sinks that apply streamed feeds with the batch semantics."""

"""Reading topics (batch and streaming) and writing sinks."""

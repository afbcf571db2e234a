"""The reports as Structured Streaming queries over a folder of arriving feed files."""

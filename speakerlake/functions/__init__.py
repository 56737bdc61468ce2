"""Column expressions: WAV audio, JSON documents, vectors, times, paths and version messages."""

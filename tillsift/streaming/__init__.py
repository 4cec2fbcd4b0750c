"""Tables maintained incrementally with Structured Streaming.

Each stream is a class backed by one ``store`` directory, which holds its tables and checkpoint.
``start`` starts or resumes the stream, and ``read`` returns the current result. A stream can be
stopped and restarted at any time without losing or duplicating rows. The tables and the checkpoint
must stay in sync: use a new store to start from scratch or to process another year.

Rows can arrive months late and must still be included, so no stream uses a watermark.
"""

"""Structured Streaming jobs. All of them resume from checkpoints and never drop late records."""

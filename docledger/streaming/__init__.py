"""Structured Streaming jobs. None uses a watermark, because late delivery notes must never be dropped."""

"""Structured Streaming jobs that incrementally update tables as rentals, deliveries and files arrive.

None of them uses a watermark: rentals can arrive days or months late and must still be counted.
"""

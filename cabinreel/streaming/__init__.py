"""Structured Streaming jobs that keep stored tables up to date as files arrive.

They accept arbitrarily late data, so they set no watermark: results do not depend on arrival order
or micro-batch boundaries. The trade-off is that their state grows with the history.
"""

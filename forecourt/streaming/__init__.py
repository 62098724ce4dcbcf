"""Structured Streaming jobs that keep warehouse tables up to date.

Rows can arrive arbitrarily late, so no job sets a watermark: a late row corrects the stored result.
"""

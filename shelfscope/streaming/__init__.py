"""Report requests arriving as files, answered per micro-batch."""

from shelfscope.streaming.requests import start_report_stream

__all__ = ["start_report_stream"]

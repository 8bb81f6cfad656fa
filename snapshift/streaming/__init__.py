"""Incremental jobs over a message log that keeps arriving."""

from snapshift.streaming.reply_window import (
    read_reply_window,
    start_reply_window,
    stream_last_customer_message,
)

__all__ = ["read_reply_window", "start_reply_window", "stream_last_customer_message"]

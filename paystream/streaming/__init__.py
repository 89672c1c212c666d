"""Structured Streaming jobs over the message stream.

Every job is a streaming plan plus a sink with its own checkpoint. Run live with a processing-time
trigger, or as a bounded replay with ``until_caught_up=True`` (``availableNow``), after which
windows that are still open in the state store can be flushed with :mod:`paystream.streaming.drain`.
"""

"""Structured Streaming form of the refresh."""

from ledgerlens.streaming.refresh_stream import first_accepted_versions, process_batch, streaming_refresh

__all__ = ["first_accepted_versions", "process_batch", "streaming_refresh"]

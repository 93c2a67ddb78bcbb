"""Structured Streaming jobs over the feed and the publisher's revisions."""

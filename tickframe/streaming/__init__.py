"""Structured Streaming jobs: live quote processing, the topic archiver and the publisher."""

"""The stream job: topic messages to per-window metrics published to their topics."""

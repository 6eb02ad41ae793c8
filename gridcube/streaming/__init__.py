"""Structured Streaming jobs. Each runs with ``availableNow`` (process what has arrived, then
stop), keeps its progress in a checkpoint folder, and writes through the exactly-once file sink
or an idempotent per-batch write, so stopping and restarting loses and repeats nothing."""

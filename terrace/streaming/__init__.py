"""Structured Streaming loads: raw purchases, the audit record and landed customer files.

Each job takes a streaming DataFrame (any source: files landing in a folder, Kafka,
...), a checkpoint folder and a target folder. Checkpoints make a restart resume
where the previous run stopped, and the file sink commits each micro-batch once.
"""

"""Quarterly panel analytics on Spark: tidy landed statistical extracts, align
mixed-frequency series to quarters, and build a validated quarterly mart."""

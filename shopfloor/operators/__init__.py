"""Operators Spark lacks as one call: dense numbering, global lag, key checks, sketches, components."""

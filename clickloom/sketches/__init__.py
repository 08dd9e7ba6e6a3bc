"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results are too expensive."""

"""Reusable table operators: best-per-key, skew-safe positions, runs, tiled pairs, components, joins, aggregates."""

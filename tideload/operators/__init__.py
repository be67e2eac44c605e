"""DataFrame-to-DataFrame operators: mapping, slices, merges, keys and skew-safe windows."""

"""Column builders: day keys, rounding, rating labels and the scorecard."""

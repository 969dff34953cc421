"""Storage-agnostic DataFrame-in, DataFrame-out transformations."""

"""Report plans: pure functions from source DataFrames to report DataFrames."""

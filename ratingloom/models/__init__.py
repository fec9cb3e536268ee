"""Models that are fitted on Spark and applied to DataFrames."""

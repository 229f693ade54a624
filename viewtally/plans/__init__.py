"""The queries and jobs, each a function of (spark, data_dir) over a folder of input tables."""

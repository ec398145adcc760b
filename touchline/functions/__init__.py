"""Column expressions shared by the jobs: statistic values, keys, codecs."""

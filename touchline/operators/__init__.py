"""Row and group operators the jobs are composed of."""

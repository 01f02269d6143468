"""Column expressions shared by the jobs: names, seasons and dirty-cell parsing."""

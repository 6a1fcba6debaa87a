"""Column expressions shared by all jobs: time arithmetic, metrics and sketches."""

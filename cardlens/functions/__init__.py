"""Column expressions. None of them runs a job, so all work on batch and streaming frames alike."""

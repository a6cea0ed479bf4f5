"""Session utilities used by all jobs: size limits, shared scratch space and file system access."""

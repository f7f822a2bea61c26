"""Multi-step jobs: the incremental load and its parts."""

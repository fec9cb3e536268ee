"""End-to-end jobs that compose operators over raw inputs and persisted outputs."""

"""End-to-end jobs that compose operators to read and write warehouse tables."""

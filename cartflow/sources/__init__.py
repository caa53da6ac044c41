"""Data sources and storage: landing files, Parquet datasets and warehouse tables."""

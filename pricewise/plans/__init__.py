"""End-to-end pipelines that write the warehouse tables."""

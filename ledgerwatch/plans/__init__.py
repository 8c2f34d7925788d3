"""End-to-end pipelines that orchestrate the loads and the report, and can resume if interrupted."""

"""End-to-end pipelines for migrating, previewing and verifying a schema."""

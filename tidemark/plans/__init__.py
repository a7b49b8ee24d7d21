"""Composed plans: the decoded-table view, the table store, the ingest job and dashboards."""

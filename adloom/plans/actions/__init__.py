"""Downstream jobs for ingested website actions: lake maintenance, warehouse loads and audience metrics."""

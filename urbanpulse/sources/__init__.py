"""Readers, ingest jobs and writers for the three feeds."""
from urbanpulse.sources.ingest import (
    IngestResult, ingest_accident_reports, ingest_arrival_feed, ingest_dock_feed,
)
from urbanpulse.sources.tables import load_table

__all__ = [
    "IngestResult",
    "ingest_accident_reports", "ingest_arrival_feed", "ingest_dock_feed", "load_table",
    
    
]

"""Spark analytics for urban-mobility feeds.

Three city feeds are covered: bike-dock station readings, transit arrival-board
polls and road-accident person records.  Every analysis is a lazy function from
DataFrames to a DataFrame, built only from Spark's native column expressions so
that Catalyst can push filters into the scan, prune columns and plan the
shuffles.  Raw ``;``-delimited feeds are turned into typed tables by the ingest
jobs in :mod:`urbanpulse.sources.ingest`, and the arrival analyses also run over
file streams with Structured Streaming (:mod:`urbanpulse.streaming`).
"""

__version__ = "0.1.0"

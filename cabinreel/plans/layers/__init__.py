"""Medallion layers: bronze (raw), silver (cleansed) and gold (aggregated)."""

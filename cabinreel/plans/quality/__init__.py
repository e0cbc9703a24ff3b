"""Data quality checks on the inputs. Ingestion accepts all rows, so issues are reported here."""

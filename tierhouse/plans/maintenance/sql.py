"""DuckDB reference SQL for the export job."""

LANDING_EXPORT_JOB = """
SELECT unnest(['parquet', 'csv']) AS file_format, interaction_id, 2 AS copies, customer_id, interaction_date, note_text
FROM crm_notes
"""

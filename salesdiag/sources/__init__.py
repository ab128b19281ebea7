"""Table sources and sinks: header dictionary, required columns, xlsx codec,
workbook ingest, datasets, run folders and workbook export."""

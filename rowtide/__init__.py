"""rowtide: change-data-capture ingestion and analytics on Spark.

Decodes JSON and Avro change messages, sets invalid ones aside with a reason,
lands valid row images as hourly Parquet (Bronze), reduces them to current-state
and history tables (Silver) and runs data-quality checks and reports over them.
"""

"""Writers: Avro, partitioned JSON lines, single-file Parquet, CSV lines and catalog tables."""

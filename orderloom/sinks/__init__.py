"""Writers: the versioned Parquet order table, CSV extracts and the JDBC merge."""

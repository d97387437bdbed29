"""Writers: Parquet tables, topic folders and Kafka, JDBC databases."""

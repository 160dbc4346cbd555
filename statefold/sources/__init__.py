"""Sources and sinks: the message log (batch, stream, from offsets), uploaded order files and
topic sinks. Kafka is used when its connector is installed; otherwise a folder of Parquet files
with the same envelope columns stands in for a topic."""

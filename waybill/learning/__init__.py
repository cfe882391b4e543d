"""Statistical models over the fact tables. Spark aggregates the data; only bounded-size parameters reach the driver."""

"""Order, delivery and supplier analytics for an online marketplace, on Apache Spark."""

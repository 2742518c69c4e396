"""breadcast: replenishment forecasting for bakery deliveries on Apache Spark."""

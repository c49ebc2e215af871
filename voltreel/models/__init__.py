"""Models fitted with Spark aggregations. Only their few parameters are collected to the driver."""

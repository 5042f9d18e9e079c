"""Gait models. Training runs as Spark aggregations; only their fixed-size results are collected to the driver."""

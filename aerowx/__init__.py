"""Flight delays and hourly weather on Spark.

Start from ``aerowx.plans.jobs`` (one function per job, each taking a Spark
session and the folder of input tables); the building blocks live in
``sources``, ``functions``, ``operators`` and ``streaming``.
"""

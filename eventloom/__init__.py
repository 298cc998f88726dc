"""eventloom: generate, load and analyse transit, web-hit, text and post event data with PySpark.

Jobs live in ``eventloom.plans`` (batch, one function of (spark, data_dir) per
job) and ``eventloom.streaming`` (Structured Streaming); the building blocks
are column expressions in ``eventloom.functions`` and DataFrame operators in
``eventloom.operators``.
"""

__version__ = "0.1.0"

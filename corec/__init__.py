"""corec: co-liked-titles recommendation and offline evaluation as Spark DataFrame jobs.

``corec.plans`` holds the jobs (each a function of a Spark session and a data folder),
``corec.operators`` the DataFrame steps they chain, ``corec.sources`` the readers and
writers of the tables and text layouts, ``corec.functions`` column expressions, and
``corec.streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"

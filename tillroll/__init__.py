"""tillroll: customer and sales analytics as PySpark DataFrame jobs.

Four domains are covered, each as plain functions from DataFrames to a
DataFrame so that Catalyst plans the whole query:

* ``tillroll.plans.loyalty``      restaurant loyalty programme
* ``tillroll.plans.delivery``     pizza delivery operations
* ``tillroll.plans.subscription`` streaming-video subscriptions
* ``tillroll.plans.retail``       outdoor-goods retail baskets

``tillroll.jobs`` wires each analysis to its Parquet inputs, and
``tillroll.streaming`` holds the incremental (Structured Streaming) jobs.
"""

__version__ = "0.2.0"

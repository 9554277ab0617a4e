"""refusalscope: payment-refusal analytics on Spark.

Finds orders whose payment was refused although the fraud check judged it
legitimate, and the data-quality, reporting, streaming and modelling jobs
around that report. Everything is expressed with the DataFrame API so that
Catalyst plans it and executors run it; nothing passes whole through the
driver.
"""

__version__ = "0.1.0"

"""kestrel: reusable PySpark jobs for cleaning, summarising, modelling and text analytics.

Every public function builds a lazy DataFrame from DataFrames or table paths. Work runs
on Spark (SQL, MLlib, Structured Streaming); only scalars and model coefficients ever
return to the Python driver.
"""

__version__ = "0.1.0"

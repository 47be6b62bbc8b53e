"""gridcast: weather-driven electricity demand forecasting on Spark.

Station weather (files and stored web pages) is cleaned into daily observations,
rolled up into weighted area series, joined to load labels, encoded into features,
used to train and score Spark MLlib models, and published into a long-format
indicator table.  Every step is a DataFrame transformation, so the same code runs
on a laptop and on a cluster.
"""

import sys

from pyspark import cloudpickle

# The few Python UDFs (page decoding, character encoding, network scoring) are shipped
# to executors by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["context"]

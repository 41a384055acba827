"""skillgrid: a Spark-native warehouse and analytics engine for job postings.

Raw crawl feeds (JSON and CSV) are parsed, validated and normalised with
transparent rules, merged incrementally into a six-table posting warehouse,
and summarised into skill-demand and salary marts.  Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole flow and the
same code runs on a laptop or on a cluster.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run on executors (the cleaning UDF,
# the streaming state function) are shipped by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"

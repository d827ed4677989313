"""tablescope: profile tables at scale with Spark.

Give it any DataFrame (or the raw lines of uploaded CSV files) and it returns
small result DataFrames: column profiles, exact quantiles, Tukey outliers,
skewness, correlations, outcome drivers, histograms and plain-English findings.
Every operator is built from Spark SQL expressions, grouped by optional dataset
keys, so one job can profile one table or thousands of uploaded files at once.
"""

from tablescope.api import charts, report
from tablescope.operators.dataset import Dataset, from_table
from tablescope.options import ProfileOptions

__all__ = ["ProfileOptions", "Dataset", "from_table", "report", "charts"]

"""kpiloom: monthly portfolio-KPI reporting on Spark.

Raw company submissions, a company master, month-end FX rates and reviewed
correction tables go in; a company x month fact, a fund / portfolio roll-up and
a data-quality report come out. Every step is a DataFrame -> DataFrame function,
so the whole build is one lazy Spark plan that Catalyst optimises end to end.
"""

from kpiloom.config import Params

__all__ = ["Params"]

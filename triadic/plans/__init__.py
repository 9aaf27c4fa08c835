"""Jobs over the input tables of a data folder.

Each job takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per table, and returns a DataFrame.  The jobs compose the operators
of ``triadic.operators`` with the parameters of the standard report:
``k = 10000`` samples per bin, ``tau = 1000``, ``omega = 2``,
``seed = 123456`` and ``delta = 0.01``.
"""

from __future__ import annotations

from pathlib import Path

K = 10000
TAU = 1000
OMEGA = 2
SEED = 123456
DELTA = 0.01

_SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a job's result, kept beside the job as ``<name>.sql``.

    The statements read the input tables as views named after them and serve
    as independent checks of the Spark jobs.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


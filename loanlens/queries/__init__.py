"""Every result of the library by name, as a function of a session and a folder of tables.

Queries that depend on the day take ``as_of``. It defaults to a fixed reporting instant, so that
the same tables always give the same result. Where a query runs a job that stores tables or
exports files, those go to a scratch folder; call the job itself to keep them.
"""

from datetime import UTC, datetime

AS_OF = datetime(2022, 6, 15, 12, tzinfo=UTC)

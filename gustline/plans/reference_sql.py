"""All reference SQL, by job name (DuckDB dialect over the raw tables as views)."""

from gustline.plans.archive_sql import ARCHIVE_SQL
from gustline.plans.gold_sql import GOLD_SQL
from gustline.plans.increment_sql import INCREMENT_SQL
from gustline.plans.siting_sql import SITING_SQL
from gustline.plans.stations_sql import STATION_SQL

REFERENCE_SQL: dict[str, str] = {
    **STATION_SQL,
    **ARCHIVE_SQL,
    **GOLD_SQL,
    **INCREMENT_SQL,
    **SITING_SQL,
}

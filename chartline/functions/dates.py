"""Release dates and chart weeks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekly chart cut-off: Friday 17:00 on the America/Chicago wall clock.
CHART_WEEK_DAY = "FRI"
CHART_WEEK_HOUR = 17
CHART_WEEK_ZONE = "America/Chicago"


def release_date(text: Column) -> Column:
    """Parse a release date of day, month or year precision.

    ``YYYY-MM-DD`` must be a real calendar date, ``YYYY-MM`` gives day 1 and
    ``YYYY`` gives 1 January.  Year 0000, impossible dates and any other text
    give NULL.
    """
    day = F.try_to_date(text, "yyyy-MM-dd")
    month = F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd")
    year = F.try_to_date(F.concat(text, F.lit("-01-01")), "yyyy-MM-dd")
    parsed = (
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day)
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}$"), month)
        .when(text.rlike(r"^[0-9]{4}$"), year)
    )
    return F.when(F.year(parsed) > 0, parsed)


def week_ending(
    ts_utc: Column,
    day: str = CHART_WEEK_DAY,
    hour: int = CHART_WEEK_HOUR,
    zone: str = CHART_WEEK_ZONE,
) -> Column:
    """The chart week a UTC wall-clock timestamp belongs to.

    Weeks end at ``day`` ``hour``:00 on the local clock of ``zone`` (daylight
    saving included).  The label is the date of the first cut-off strictly
    after the timestamp, so a time exactly at a cut-off opens the next week.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc.cast("timestamp_ntz"))
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(hour))
    return F.next_day(F.to_date(shifted), day)

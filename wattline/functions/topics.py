"""Broker topics and MQTT-style subscription filters."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.columns import ColumnOrName, column

# A meter's topic is this prefix followed by the meter id.
METER_TOPIC_PREFIX = "energy/meters/"
METER_SUBSCRIPTION = f"{METER_TOPIC_PREFIX}#"


def meter_topic(meter_id: ColumnOrName) -> Column:
    """Return the topic that a meter publishes to."""
    return F.concat(F.lit(METER_TOPIC_PREFIX), meter_id)


def meter_id_from_topic(topic: ColumnOrName) -> Column:
    """Extract the meter id, or return null unless exactly one non-empty level follows the prefix."""
    meter_id = F.regexp_extract(topic, rf"\A{METER_TOPIC_PREFIX}([^/]+)\z", 1)
    return F.when(meter_id != "", meter_id)


def topic_matches(
    topic: ColumnOrName, topic_filter: str = METER_SUBSCRIPTION
) -> Column:
    """Return whether the topic matches a subscription filter.

    `+` matches one level and a trailing `#` matches zero or more levels. A filter that starts
    with a wildcard does not match the broker's system topics, which start with `$`.
    """
    levels = topic_filter.split("/")
    has_multilevel_wildcard = levels[-1] == "#"
    prefix_levels = levels[:-1] if has_multilevel_wildcard else levels
    if any(level != "+" and re.search(r"[+#]", level) for level in prefix_levels):
        raise ValueError(f"misplaced wildcard in topic filter {topic_filter!r}")

    pattern = r"\A(?!\$)" if levels[0] in ("+", "#") else r"\A"
    if prefix_levels:
        pattern += "/".join(
            "[^/]*" if level == "+" else re.escape(level) for level in prefix_levels
        )
        pattern += r"(?:/|\z)" if has_multilevel_wildcard else r"\z"
    return column(topic).rlike(pattern)

"""Score constants as parameters, with the defaults the analyses use."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoreRules:
    """How readings turn into solar and wind scores.

    Daylight runs from ``daylight_first`` to ``daylight_last`` o'clock, both
    hours included (so up to hh:59:59 of the last hour).  By day the solar
    score is ``temp_weight * temp - cloud_weight * clouds``; at night, and
    when the hour is unknown, it is ``night_solar``.  The wind score is
    ``wind_factor * wind_speed`` at every hour.  Both are rounded half away
    from zero to ``digits`` decimals and never clamped.
    """

    daylight_first: int = 7
    daylight_last: int = 18
    temp_weight: float = 0.8
    cloud_weight: float = 0.2
    wind_factor: float = 10.0
    night_solar: float = 0.0
    digits: int = 2


DEFAULT_RULES = ScoreRules()

# The zone of the lake's clock; calendar columns never follow the session zone.
DEFAULT_ZONE = "UTC"
# Zone for a site that the registry does not know.
FALLBACK_ZONE = "Etc/UTC"
